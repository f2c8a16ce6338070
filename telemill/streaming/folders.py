"""Streaming ingestion of JSON-lines telemetry and device report files from watched folders.

Spark's file source processes each path once. Files are also deduplicated by content, so a renamed,
backdated or re-exported file does not produce duplicate rows. Output tables:

    intake/<family>             parsed rows, with their `file_name` and `line_number`
    quarantine/intake/<family>  rejected lines, with their text, source and reason
    intake/files                manifest of all files seen, with their status and daily line counts
    intake/reports              one event per install and report file
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from telemill.functions.numbers import finite_or_null, metric_value
from telemill.functions.rule import let, quote
from telemill.functions.times import utc_day
from telemill.operators.reports.files import IS_REPORT, parse_reports
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.plans.joins import lookup_join
from telemill.plans.ranking import first_per_group
from telemill.session import cached, configure, materialize_as_table, resolve_output_dir
from telemill.sources.files import StoragePath
from telemill.sources.inputs import stream_folder
from telemill.sources.json_lines import (
    compute_block_offsets,
    select_malformed_lines,
    file_digest,
    line_fault,
    read_lines,
    typed_line,
    with_serials,
)
from telemill.sources.report_folders import read_listed_reports, stream_report_listing
from telemill.sources.schemas import EVENT_TIME_COLUMNS, INPUT_SCHEMAS
from telemill.sources.tables import (
    AppendTable,
    DailyTable,
    KeyedTable,
    Table,
    write_all,
)
from telemill.streaming.runner import start_stream, await_queries

UNKNOWN_FAMILY = "unknown"
# Expression summed in the ingest summary, for families that have a numeric value.
NUMERIC_VALUE_EXPRS = {
    "timings": "duration_ms",
    "metric_captures": metric_value.sql("value_text"),
    "host_readings": "reading",
}
# Target bytes of lines parsed and cached per task, regardless of batch size.
TASK_BYTES = 64 << 20

_LINES_PER_RUN = 1000
# Estimated overhead in bytes per cached line, so that empty lines also count towards the size.
_LINE_OVERHEAD = 32
_FAMILY_PATH_PATTERN = quote(
    f"(?s).*(?<![A-Za-z])({'|'.join(EVENT_TIME_COLUMNS)})(?![A-Za-z])"
)
_DAY_PATH_PATTERN = quote(r"(?s).*([0-9]{4}-[0-9]{2}-[0-9]{2})")
_RECEIVED_AT_PATTERN = quote(r'"received_at"\s*+:\s*+(?:"[^"]*+"|[0-9]++(?=[\s,}]))')
_FILE_COLUMNS = ["file_name", "family", "file_size", "modified_at"]
_REPORT_KEY = ["install_id", "file_path"]


def _arrival_day_sql() -> str:
    """Return SQL for the UTC day of `received_at`, even in a malformed line; fall back to the path date, then `modified_at`."""
    received_at_json = (
        f"concat('{{', regexp_extract(line, {_RECEIVED_AT_PATTERN}, 0), '}}')"
    )
    received_at_expr = f"{typed_line.sql(received_at_json, schema='received_at TIMESTAMP')}.received_at"
    path_date_expr = f"try_cast(concat(regexp_extract(file_name, {_DAY_PATH_PATTERN}), 'T00:00:00Z') AS TIMESTAMP)"
    return let(
        f"coalesce({received_at_expr}, IF(file_name RLIKE {_DAY_PATH_PATTERN}, {path_date_expr}, NULL), modified_at)",
        utc_day.sql,
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add `line_number` and `family` to the output of `with_serials`. The path regex runs once per block, not per line."""
    family_expr = f"coalesce(nullif(regexp_extract(file_name, {_FAMILY_PATH_PATTERN}), ''), '{UNKNOWN_FAMILY}') AS family"
    blocks_df = materialize_as_table(
        compute_block_offsets(lines).selectExpr("*", family_expr)
    )
    return lookup_join(lines, blocks_df, ["file_name", "block"], "inner").selectExpr(
        "*", "serial + shift AS line_number"
    )


def _judge_files(lines: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Compute each file's `line_bytes`, `digest` and `status`: 'taken', 'repeat' (duplicate) or 'refused' (unknown family)."""
    digest_expr = f"{file_digest.sql('line', 'line_number', 'file_size')} AS digest"
    files_df = aggregate(
        lines,
        _FILE_COLUMNS,
        f"sum(octet_length(line) + {_LINE_OVERHEAD}L) AS line_bytes",
        digest_expr,
    )
    ingested_df = files_df.limit(0) if earlier is None else earlier
    first_file_expr = f"min(IF(family = '{UNKNOWN_FAMILY}', NULL, file_name)) OVER (PARTITION BY digest)"
    status_expr = f"""CASE WHEN is_known OR file_name != {first_file_expr} THEN 'repeat'
        WHEN family = '{UNKNOWN_FAMILY}' THEN 'refused' ELSE 'taken' END AS status"""
    joined_df = files_df.join(
        ingested_df.selectExpr("digest", "true AS is_known").distinct(),
        "digest",
        "left",
    )
    return materialize_as_table(joined_df.selectExpr(*files_df.columns, status_expr))


def _repartition_file_lines(files_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Repartition the lines of `files_df`, in small chunks, into partitions of about `TASK_BYTES`.

    Scans are split by compressed size, and lines compress so well that one task could otherwise get gigabytes.
    """
    total_bytes = files_df.selectExpr("coalesce(sum(line_bytes), 0)").first()[0]
    num_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        1 + total_bytes // TASK_BYTES,
    )
    filtered_df = lookup_join(
        lines, files_df.select("file_name"), ["file_name"], "left_semi"
    )
    return filtered_df.repartition(
        num_partitions, "file_name", expr(f"line_number DIV {_LINES_PER_RUN}")
    )


def _count_lines(validated_df: DataFrame) -> DataFrame:
    """Count the valid and quarantined lines per file and day."""
    agg_exprs = (
        "count_if(reason IS NULL) AS stored_count",
        "count(reason) AS quarantined_count",
    )
    return materialize_as_table(
        aggregate(validated_df, ["family", "file_name", "day"], *agg_exprs)
    )


def _build_file_records(
    files_df: DataFrame, counts: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Build manifest rows with each file's daily line counts. Duplicates are not parsed and reuse the original's counts."""
    file_counts_df = files_df.join(counts.drop("family"), "file_name")
    parsed_files_df = file_counts_df.selectExpr(
        "*", "0L AS repeated_count", "string(NULL) AS repeat_of"
    )
    originals_df = parsed_files_df.where("status = 'taken'").unionByName(
        parsed_files_df.limit(0) if earlier is None else earlier
    )
    duplicate_counts_df = first_per_group(
        originals_df, ["digest", "day"], ["file_name"]
    ).selectExpr(
        "digest",
        "family",
        "day",
        "0L AS stored_count",
        "0L AS quarantined_count",
        "stored_count + quarantined_count AS repeated_count",
        "file_name AS repeat_of",
    )
    return parsed_files_df.unionByName(
        lookup_join(
            files_df.where("status = 'repeat'").drop("family"),
            duplicate_counts_df,
            ["digest"],
            "inner",
        )
    )


def _store_lines(
    lines: DataFrame,
    out_dir: str,
    batch_id: int | None = None,
    replace: Collection[str] = (),
) -> None:
    """Store the output of `with_serials`. The manifest is committed last, so a retried batch classifies files the same way."""
    spark = lines.sparkSession
    manifest = AppendTable(spark, f"{out_dir}/intake/files")
    ingested_df = (
        manifest.read().where("status = 'taken'")
        if manifest.exists() and not replace
        else None
    )
    numbered_df = _with_line_numbers(lines)
    files_df = _judge_files(numbered_df, ingested_df)
    new_lines_df = _repartition_file_lines(
        files_df.where("status != 'repeat'"), numbered_df
    )
    reason = expr(
        f"IF(family = '{UNKNOWN_FAMILY}', 'unknown_family', {line_fault.sql('line')})"
    )
    lineage_cols = ["file_name", "line_number", "day"]
    validated_df = with_columns_no_pushdown(
        new_lines_df, reason=reason, day=expr(_arrival_day_sql())
    ).select("family", "line", "reason", *lineage_cols)
    with cached(validated_df):
        counts_df, writes = _count_lines(validated_df), {}
        for family, days in aggregate(
            counts_df, ["family"], "collect_set(string(day))"
        ).collect():
            if replace and (family == UNKNOWN_FAMILY or set(days) - set(replace)):
                raise ValueError(
                    f"Files of the family {family} hold {sorted(days)}; they cannot replace {replace}."
                )
            family_df = validated_df.where(col("family") == family)
            quarantine = DailyTable(
                spark, f"{out_dir}/quarantine/intake/{family}", days if replace else ()
            )
            writes[quarantine] = select_malformed_lines(family_df, *lineage_cols[1:])
            if family != UNKNOWN_FAMILY:
                parsed_df = with_columns_no_pushdown(
                    family_df.where("reason IS NULL"),
                    row=typed_line("line", schema=INPUT_SCHEMAS[family]),
                )
                table = DailyTable(
                    spark, f"{out_dir}/intake/{family}", days if replace else ()
                )
                writes[table] = parsed_df.select("row.*", *lineage_cols)
        write_all(
            writes
            | {
                manifest: _build_file_records(
                    files_df.drop("line_bytes"), counts_df, ingested_df
                )
            },
            batch_id,
        )


def start_file_ingest(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest the JSON-lines files that appear under `folder`, regardless of their order or timestamp.

    A file's family is the last table name in its path, as in `timings/2026-03-02/a.jsonl`. All its JSON
    objects are stored, including duplicates. A file must be complete when it appears; to correct one, see
    `replace_days`. Removing a file from the folder has no effect, and zero-byte files are skipped.
    """
    if f"{StoragePath(spark, out_dir).qualified()}/".startswith(
        f"{StoragePath(spark, folder).qualified()}/"
    ):
        raise ValueError(
            f"{out_dir} lies inside the watched folder, which would take in its own output."
        )
    staging_table = Table(configure(spark), f"{out_dir}/carry/intake_batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A batch replayed after a restart reads from the staging table, because its source files may be gone.
        _store_lines(
            staging_table.write(with_serials(batch_df), batch_id).read(),
            out_dir,
            batch_id,
        )
        staging_table.remove_own_unused_folders()

    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    lines_df = read_lines(
        spark.readStream.options(ignoreMissingFiles=True, **rate_limit_options), folder
    )
    return start_stream(
        lines_df,
        out_dir,
        "intake",
        process_batch,
        every=every,
        lasting_state=False,
        cache=False,
    )


def replace_days(
    spark: SparkSession, folder: str, out_dir: str, days: Collection[date]
) -> None:
    """Overwrite the `days` partitions with the files under `folder`, for each family and day that they contain.

    Use this to load compacted or corrected files. They are recorded as ingested and can then be moved
    into the watched folder. Stop the ingestion stream while this runs. Raises ValueError without
    changing anything if the files contain a line from another day.
    """
    if not days:
        raise ValueError("Name the days to replace.")
    lines_df = materialize_as_table(
        with_serials(read_lines(configure(spark).read, folder))
    )
    _store_lines(lines_df, out_dir, replace=sorted(map(str, days)))


def read_ingest_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return stored, quarantined and duplicate line counts, and the sum of stored values, per family and arrival day."""
    count_cols = ("stored_count", "quarantined_count", "repeated_count")
    schema_exprs = (
        "string(NULL) AS family",
        "date(NULL) AS day",
        *(f"id AS {name}" for name in count_cols),
        "0D AS value",
    )
    dfs = [spark.range(0).selectExpr(*schema_exprs)]

    def add_table_if_exists(path: str, *columns: str) -> None:
        if (table := Table(spark, f"{out_dir}/{path}")).exists():
            dfs.append(table.read().selectExpr("day", *columns))

    add_table_if_exists("intake/files", "family", "repeated_count")
    for family in (*EVENT_TIME_COLUMNS, UNKNOWN_FAMILY):
        value_expr = finite_or_null.sql(NUMERIC_VALUE_EXPRS.get(family, "0D"))
        add_table_if_exists(
            f"intake/{family}",
            f"'{family}' AS family",
            "1L AS stored_count",
            f"{value_expr} AS value",
        )
        add_table_if_exists(
            f"quarantine/intake/{family}",
            f"'{family}' AS family",
            "1L AS quarantined_count",
        )
    return aggregate(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs),
        ["family", "day"],
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols),
        "coalesce(sum(value), 0D) AS value_sum",
    )


def stream_json_lines(
    spark: SparkSession, folder: str, name: str, out_dir: str, every: str | None = None
) -> tuple[DataFrame, StreamingQuery]:
    """Return JSON-lines files as a stream of `name` rows, and the running query that quarantines malformed lines.

    Malformed lines are appended to `quarantine/lines/<name>` with their text and file name.
    """
    validated_df = with_columns_no_pushdown(
        read_lines(configure(spark).readStream, folder), reason=line_fault("line")
    )
    quarantine = AppendTable(spark, f"{out_dir}/quarantine/lines/{name}")
    query = start_stream(
        select_malformed_lines(validated_df),
        out_dir,
        f"lines/{name}",
        quarantine.write,
        every=every,
        lasting_state=False,
    )
    return (
        stream_folder(spark, folder, name, file_format="json", skip_broken=True),
        query,
    )


def start_report_folders(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    every: str | None = None,
    environment: str = "production",
    settle_seconds: float = 0,
) -> StreamingQuery:
    """Ingest each `.json` and `.txt` file in `<folder>/<project_id>/<install_id>/pending/` once, including empty files.

    Files are identified by install and path, never by timestamp, and only new files are opened. Corrupt files
    are also written to `quarantine/intake/reports`. See `stream_report_listing` for `settle_seconds`.
    """
    events_table = KeyedTable(spark, f"{out_dir}/intake/reports", _REPORT_KEY)
    quarantine = KeyedTable(spark, f"{out_dir}/quarantine/intake/reports", _REPORT_KEY)

    def process_batch(listing_df: DataFrame, _: int) -> None:
        # A replayed listing may find more files, so writes are idempotent by key rather than by batch ID.
        new_files_df = first_per_group(listing_df, _REPORT_KEY, ["project_id"])
        if events_table.exists():
            new_files_df = materialize_as_table(
                new_files_df.join(
                    events_table.read(listing_df.select(*_REPORT_KEY)),
                    _REPORT_KEY,
                    "left_anti",
                )
            )
            if new_files_df.isEmpty():
                return
        files_df = read_listed_reports(
            new_files_df, folder, launched_at=col("swept_at"), environment=environment
        )
        with cached(parse_reports(files_df)) as parsed_df:
            corrupt_df = parsed_df.where("report_kind = 'corrupt'").drop("event")
            write_all(
                {quarantine: corrupt_df, events_table: parsed_df.drop("file_text")}
            )

    reports_df = stream_report_listing(
        spark, folder, settle_seconds=settle_seconds
    ).where(IS_REPORT)
    return start_stream(
        reports_df,
        out_dir,
        "intake_reports",
        process_batch,
        every=every,
        lasting_state=False,
    )


def take_in_files(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    days: Collection[date] = (),
    reports: str | None = None,
) -> DataFrame:
    """Ingest new JSON-lines files from `folder`, or overwrite `days` with them, and ingest new files from `reports` if set."""
    output_dir = resolve_output_dir(spark, out_dir)
    if days:
        replace_days(spark, folder, output_dir, days)
    else:
        await_queries(start_file_ingest(spark, folder, output_dir))
    if reports:
        await_queries(start_report_folders(spark, reports, output_dir))
    return read_ingest_summary(spark, output_dir)
