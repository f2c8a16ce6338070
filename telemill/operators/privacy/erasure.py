"""Erase data subjects from stored tables in which they remain identifiable after scrubbing.

A data subject is identified by `project_id` and `user_id`.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.events import user_id_text, user_or_null
from telemill.functions.json_values import member, parse_object
from telemill.functions.text import is_blank
from telemill.operators.errors.users import with_signed_in_user, with_affected_user
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.plans.joins import lookup_join
from telemill.plans.ordered import group_and_sort, preceding
from telemill.plans.ranking import first_per_group
from telemill.session import run_concurrently, materialize_as_table, resolve_output_dir
from telemill.sources.buckets import BucketedTable
from telemill.sources.files import StoragePath
from telemill.sources.inputs import read_input
from telemill.sources.tables import AppendTable, Table

DATA_SUBJECT_KEY = ["project_id", "user_id"]
# Maps each stored table to its id column and the output column that counts its erased rows.
PERSONAL_TABLES = {
    "user_switches": ("switch_id", "switches_erased"),
    "error_captures": ("capture_id", "captures_erased"),
    "breadcrumbs": ("crumb_id", "crumbs_erased"),
    "report_files": ("file_id", "files_erased"),
}


class IncompleteErasureError(RuntimeError):
    """The data subjects were erased from all tables, but `folders` from earlier runs retain their rows until deleted."""

    def __init__(self, folders: list[str], counts: DataFrame):
        super().__init__(
            f"Erasure is incomplete until these folders are deleted: {', '.join(folders)}"
        )
        self.folders, self.counts = folders, counts


def find_signed_out_users(switches: DataFrame) -> DataFrame:
    """Return users whose latest sign-in across all installs was directly followed by a sign-out on that install."""
    order_cols = ["switched_at", "switch_id"]
    flagged = switches.select(
        "install_id", *order_cols, user_or_null("new_user").isNull().alias("signs_out")
    )
    timeline = group_and_sort(flagged, ["install_id"], order_cols).scan(
        before=preceding("max", f"struct({', '.join(order_cols)})")
    )
    signed_out_ids = timeline.rows.where("signs_out").select("before.switch_id")
    sign_ins = switches.selectExpr(
        "project_id", "new_user.id AS user_id", *order_cols
    ).where(~is_blank("user_id"))
    latest_sign_ins = first_per_group(
        sign_ins, DATA_SUBJECT_KEY, [f"{column} DESC" for column in order_cols]
    )
    return latest_sign_ins.join(signed_out_ids, "switch_id", "left_semi").select(
        *DATA_SUBJECT_KEY
    )


def resolve_row_owners(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Map each `table_name` and `row_id` in `PERSONAL_TABLES` to its data subject and install, omitting unowned rows."""
    switches = tables["user_switches"]
    breadcrumbs = (
        tables["breadcrumbs"]
        .where("NOT is_clear")
        .select("crumb_id", "project_id", "install_id", "recorded_at")
    )
    report_user_id = member(
        member(parse_object(limit_json_depth("file_text")), key="user"), key="id"
    )
    owner_sources = {
        "user_switches": (switches, "new_user.id"),
        "error_captures": (
            with_affected_user(tables["error_captures"], switches, "project_id"),
            "user.id",
        ),
        "breadcrumbs": (
            with_signed_in_user(
                breadcrumbs.distinct(), switches, "recorded_at", "crumb_id"
            ),
            "signed_in_user.id",
        ),
        "report_files": (
            with_columns_no_pushdown(
                tables["report_files"], owner=user_id_text(report_user_id)
            ),
            "owner",
        ),
    }
    owner_dfs = [
        df.selectExpr(
            "project_id",
            f"{owner_col} AS user_id",
            "install_id",
            f"'{name}' AS table_name",
            f"{PERSONAL_TABLES[name][0]} AS row_id",
        )
        for name, (df, owner_col) in owner_sources.items()
    ]
    return reduce(DataFrame.union, owner_dfs).where("user_id IS NOT NULL")


def _ids_in(name: str, df: DataFrame) -> DataFrame:
    return df.where(f"table_name = '{name}'").selectExpr(
        f"row_id AS {PERSONAL_TABLES[name][0]}"
    )


class PersonalDataStore:
    """Stores copies of the `PERSONAL_TABLES` in one folder, along with the ids of erased rows.

    The copies are bucketed by install, so an erasure rewrites only the buckets that hold a data subject's rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = {
            name: BucketedTable(spark, f"{folder}/{name}", ["install_id"])
            for name in PERSONAL_TABLES
        }
        self._erased = AppendTable(spark, f"{folder}/erased_ids")
        self._to_delete = Table(spark, f"{folder}/folders_to_delete")

    def add(self, tables: Mapping[str, DataFrame]) -> None:
        """Insert rows with new ids. Previously erased rows are never reinserted."""
        run_concurrently(
            self.spark, [partial(self._add, name, tables[name]) for name in self.tables]
        )

    def erase(self, requests: DataFrame) -> DataFrame:
        """Erase the data subjects in `requests` and return per-subject counts of the rows this call matched.

        A table's old files are removed once its new files are visible, but only if this instance wrote
        them. Files from earlier runs must be deleted by the store's owner. While any remain, they are listed
        in `folders_to_delete` and every call raises `IncompleteErasureError` after completing its own erasure.
        """
        request_keys = requests.selectExpr(
            "bigint(project_id) AS project_id", "string(user_id) AS user_id"
        )
        subjects = materialize_as_table(
            request_keys.where(~is_blank("user_id")).distinct()
        )
        owners = resolve_row_owners(self._within_reach(subjects))
        matched = materialize_as_table(
            lookup_join(owners, subjects, DATA_SUBJECT_KEY, "left_semi")
        )
        if not matched.isEmpty():
            self._erased.write(matched.select("table_name", "row_id"))
        # Erase switches last: after an interruption, a retry needs them to resolve row owners in the other tables.
        run_concurrently(
            self.spark,
            [
                partial(self._erase, name, matched)
                for name in self.tables
                if name != "user_switches"
            ],
        )
        self._erase("user_switches", matched)
        count_exprs = [
            f"count_if(table_name = '{name}') AS {count_col}"
            for name, (_, count_col) in PERSONAL_TABLES.items()
        ]
        counts = aggregate(
            matched.unionByName(subjects, allowMissingColumns=True),
            DATA_SUBJECT_KEY,
            *count_exprs,
        )
        stale = self.stale_folders()
        if stale or self._to_delete.exists():
            self._to_delete.write(
                self.spark.createDataFrame(
                    [(folder,) for folder in stale], "folder STRING"
                )
            )
        if stale:
            raise IncompleteErasureError(stale, counts)
        return counts

    def stale_folders(self) -> list[str]:
        """List folders that no table references any more but that may still contain erased rows."""
        unused = [
            folder
            for table in self.tables.values()
            for folder in table.unused_folders()
        ]
        return [
            folder
            for folder in unused
            if set(StoragePath(self.spark, folder).names()) - {"_SUCCESS"}
        ]

    def _within_reach(self, subjects: DataFrame) -> dict[str, DataFrame]:
        """Read candidate rows for `subjects`: all rows from the installs they used, plus their projects' report files."""

        def find_subject_installs(name: str, user_col: str) -> DataFrame:
            # Match across projects, because a sign-in applies to every project on its install.
            install_users = (
                self.tables[name]
                .read()
                .selectExpr("install_id", f"{user_col}.id AS user_id")
            )
            return install_users.join(subjects, "user_id", "left_semi").select(
                "install_id"
            )

        used = find_subject_installs("user_switches", "new_user").union(
            find_subject_installs("error_captures", "explicit_user")
        )
        installs = materialize_as_table(used.distinct())
        install_tables = {
            name: table for name, table in self.tables.items() if name != "report_files"
        }
        candidates = {
            name: table.read_buckets(table.buckets_of(installs), installs)
            for name, table in install_tables.items()
        }
        return candidates | {
            "report_files": self.tables["report_files"].read(
                subjects.select("project_id")
            )
        }

    def _add(self, name: str, df: DataFrame) -> None:
        table, (id_col, _) = self.tables[name], PERSONAL_TABLES[name]
        if table.exists():
            known_ids = table.read().select(id_col)
            if self._erased.exists():
                known_ids = known_ids.union(_ids_in(name, self._erased.read()))
            df = df.join(known_ids, id_col, "left_anti").select(*df.columns)
            if df.isEmpty():
                return
        table.write(table.with_bucket(df))

    def _erase(self, name: str, matched: DataFrame) -> None:
        table, (id_col, _), ids_to_erase = (
            self.tables[name],
            PERSONAL_TABLES[name],
            _ids_in(name, matched),
        )
        buckets = table.buckets_of(matched.where(f"table_name = '{name}'"))
        if not buckets:
            return
        df = table.read_buckets(buckets)
        if name == "user_switches":
            # Replace the sign-in with a sign-out so that later events are not attributed to the previous user.
            flagged = df.join(
                ids_to_erase.withColumn("erased", lit(True)), id_col, "left"
            )
            retained = flagged.withColumn(
                "new_user", expr("IF(erased, NULL, new_user)")
            )
        else:
            retained = df.join(ids_to_erase, id_col, "left_anti")
        table.replace_buckets(buckets, retained.select(*df.columns))
        table.remove_own_unused_folders()


def user_data_erasure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: DataFrame | str | None = None,
) -> DataFrame:
    """Erase data subjects from stored sign-ins, errors, breadcrumbs and report files; return erased row counts.

    `requests` is a DataFrame or Parquet path of data subjects, and defaults to the result of `find_signed_out_users`.
    The input is copied to the store under `personal` and is never modified.
    """
    tables = {name: read_input(spark, data_dir, name) for name in PERSONAL_TABLES}
    if requests is None:
        requests = find_signed_out_users(tables["user_switches"])
    elif isinstance(requests, str):
        requests = spark.read.parquet(requests)
    store = PersonalDataStore(spark, f"{resolve_output_dir(spark, out_dir)}/personal")
    store.add(tables)
    return store.erase(requests)
