"""Rule-based URL filtering, falling back to boosted trees on lexical URL features when no rule matches.

All logic uses DataFrame or SQL expressions, so rows never leave the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from telemill.llm.boosting import BoostedTrees, fit_boosted_trees
from telemill.llm.corpus import (
    configure_session,
    read_corpus,
    store,
    unwrap_row,
    wrap_row,
)
from telemill.plans.columns import aggregate
from telemill.sources.files import StoragePath

MAX_TRAINING_ROWS = 100_000


class UrlRule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`. `verdict` is 'allow' or 'block'."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Hostname keywords that indicate adult, gambling, drug, piracy and advertising sites.
BLOCKED_HOST_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bet", "bets", "betting", "casino", "gambling", "lottery", "poker"),
    *("pills", "viagra"),
    *("torrent", "warez"),
    *("ads", "adserver", "spam"),
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "parameters": "regexp_count(query, '[^&;]+')",
    "digit_ratio": "(length(url) - length(translate(url, '0123456789', ''))) / greatest(length(url), 1)",
    "entropy": """IF(url = '', 0, aggregate(
        transform(array_distinct(split(url, '')), letter -> 1 - length(replace(url, letter)) / length(url)),
        0D, (bits, share) -> bits - coalesce(share * log2(share), 0)))""",
}
# URL components that are count-encoded and target-encoded (frequency and block rate).
_AFFIXES = {
    "host_suffix": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "site": "substring_index(host, '.', -3)",
    "path_suffix": "regexp_extract(path, '[.]([0-9A-Za-z]{1,8})$', 1)",
    "first_folder": "regexp_extract(path, '^/([^/]*)/', 1)",
}
_FEATURES = [
    *_LEXICAL_FEATURES,
    *(f"{affix}_{metric}" for affix in _AFFIXES for metric in ("urls", "blocked")),
]
# Pseudo-count that smooths each block rate toward the global rate, so rare values have little influence.
_SMOOTHING_WEIGHT = 20
# Features use out-of-fold statistics. Including a URL's own label would leak the target for rare domains.
_NUM_FOLDS = 8
_FOLD_EXPR = f"int(pmod(xxhash64('fold', url), {_NUM_FOLDS})) AS fold"


@dataclass(frozen=True)
class UrlModel:
    """Trained URL classifier.

    For each `affix` and `value`, the `outside` array in `statistics` holds each fold's out-of-fold counts
    of labelled URLs (`urls`) and blocked URLs (`blocked`).
    """

    statistics: DataFrame
    blocked_share: float
    trees: BoostedTrees


def train_url_model(
    labelled: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    trees: int = 10,
    depth: int = 3,
    learning_rate: float = 0.5,
) -> UrlModel:
    """Train a model on rows with a `url` and a boolean `blocked` label. Rows with a null label are ignored.

    Affix statistics are computed out-of-fold over all rows to prevent target leakage.
    The trees are fitted on at most `max_training_rows` distinct rows, sampled by hash. A model trained
    on no rows allows every URL.
    """
    configure_session(labelled.sparkSession)
    examples_df = labelled.where("blocked IS NOT NULL").select(
        *_url_part_columns(), "blocked"
    )
    affix_entries = ", ".join(f"'{name}', {expr}" for name, expr in _AFFIXES.items())
    out_of_fold_counts = ", ".join(
        f"struct(count_if(fold != {fold}) AS urls, count_if(fold != {fold} AND blocked) AS blocked)"
        for fold in range(_NUM_FOLDS)
    )
    affixes_df = examples_df.selectExpr(
        "blocked", _FOLD_EXPR, f"explode(map({affix_entries})) AS (affix, value)"
    )
    stats_df = store(
        aggregate(
            affixes_df, ["affix", "value"], f"array({out_of_fold_counts}) AS outside"
        )
    )
    totals_df = aggregate(
        examples_df, [], "count(*)", "count_if(blocked)", "approx_count_distinct(url)"
    )
    num_urls, num_blocked, num_distinct = totals_df.first()
    block_rate = num_blocked / max(num_urls, 1)

    # Downsample by hash first, so that only about twice the sample size needs to be sorted.
    candidates_df = examples_df.where(
        F.abs(xxhash64("url") / 2.0**63) <= 2 * max_training_rows / (num_distinct + 1)
    )
    sample_df = (
        candidates_df.distinct()
        .orderBy(F.hash("url"), "url", "blocked")
        .limit(max_training_rows)
    )
    sample_df = (
        _with_features(sample_df, stats_df, block_rate)
        .repartition(1)
        .sortWithinPartitions("url", "blocked")
    )
    return UrlModel(
        stats_df,
        block_rate,
        fit_boosted_trees(sample_df, _FEATURES, "blocked", trees, depth, learning_rate),
    )


def assign_weak_labels(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    keywords: Sequence[str] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """Weakly label each `url` as `blocked` if a rule blocks it or its host contains one of `keywords`.

    All other URLs are labelled as allowed. A model trained only on URLs that match a rule would learn
    to block anything not explicitly allowed.
    """
    has_keyword = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(keywords)).cast("ARRAY<STRING>")
    )
    is_blocked = (
        _longest_matching_rule(rules)["verdict"].eqNullSafe("block") | has_keyword
    )
    return pages.select(*_url_part_columns()).select("url", is_blocked.alias("blocked"))


def evaluate_on_holdout(
    labelled: DataFrame, holdout_fraction: float = 0.25, **train_kwargs
) -> DataFrame:
    """Train and evaluate on a train/holdout split by host, simulating the unseen hosts of a new crawl.

    Returns one row: `urls`, `accuracy`, `precision`, `recall`, and the actual (`labelled_share`) and
    predicted (`blocked_share`) block rates. A metric computed over no URLs is null. `train_kwargs` are
    passed to `train_url_model`.
    """
    examples_df = labelled.where("blocked IS NOT NULL").select(
        *_url_part_columns(), "blocked"
    )
    is_holdout = F.abs(xxhash64("host") / 2.0**63) < holdout_fraction
    predictions_df = classify_urls(
        examples_df.where(is_holdout),
        [],
        train_url_model(examples_df.where(~is_holdout), **train_kwargs),
    )
    return aggregate(
        predictions_df.selectExpr("blocked", "verdict = 'block' AS blocks"),
        [],
        "count(*) AS urls",
        "avg(int(blocks = blocked)) AS accuracy",
        "avg(int(blocked)) FILTER (WHERE blocks) AS precision",
        "avg(int(blocks)) FILTER (WHERE blocked) AS recall",
        "avg(int(blocked)) AS labelled_share",
        "avg(int(blocks)) AS blocked_share",
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Allow or block each `url` using the longest matching rule, falling back to `model`.

    Adds `host` (ASCII-lowercased), `path`, `rule` (the matched rule's host and path, or null), `verdict`
    and the model's `block_probability`, overwriting existing columns with these names. Ties between
    rules of equal length go to the longer host, then to the blocking rule.

    Returns one row per input row. A URL that is null or has no '://' gets an empty host and path, and is
    classified by the model. Duplicate rows get the same verdict, and long URLs are never truncated.
    """
    df = _with_features(
        pages.select(wrap_row(), *_url_part_columns()),
        model.statistics,
        model.blocked_share,
    )
    df = df.withColumns(
        {
            "fit": _longest_matching_rule(rules),
            "block_probability": F.expr(model.trees.probability_sql()),
        }
    )
    verdict_expr = f"coalesce(fit.verdict, IF(block_probability > {threshold}, 'block', 'allow')) AS verdict"
    return unwrap_row(
        df.selectExpr("*", "fit.rule", verdict_expr),
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
    )


def page_url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using the site rules, falling back to a model trained on `labelled` URLs.

    `labelled` defaults to the `url_labels` table (`url`, `blocked`) in `data_dir`, or to the output of
    `assign_weak_labels` if that table does not exist.
    """
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    if labelled is None:
        has_labels = StoragePath(spark, f"{data_dir}/url_labels.parquet").exists()
        labelled = (
            read_corpus(spark, data_dir, "url_labels")
            if has_labels
            else assign_weak_labels(pages, SITE_RULES)
        )
    return classify_urls(pages, SITE_RULES, train_url_model(labelled)).drop("url")


def _url_part_columns() -> list[Column]:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [
        url.alias("url"),
        host.alias("host"),
        path.alias("path"),
        query.alias("query"),
    ]


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("STRUCT<rule: STRING, verdict: STRING>"),
    )


def _with_features(
    df: DataFrame, stats_df: DataFrame, global_block_rate: float
) -> DataFrame:
    """Add the `_FEATURES` columns. Spark broadcasts the statistics if small, and otherwise splits skewed join keys."""
    df = df.selectExpr("*", _FOLD_EXPR)
    url_count = "coalesce(outside[fold].urls, 0)"
    blocked_count = "coalesce(outside[fold].blocked, 0)"
    for affix, affix_expr in _AFFIXES.items():
        affix_stats_df = stats_df.where(f"affix = '{affix}'").selectExpr(
            f"value AS {affix}", "outside"
        )
        df = (
            df.withColumn(affix, F.expr(affix_expr))
            .join(affix_stats_df, affix, "left")
            .selectExpr(
                *df.columns,
                f"{url_count} AS {affix}_urls",
                f"({blocked_count} + {_SMOOTHING_WEIGHT * global_block_rate}D) / ({url_count} + {_SMOOTHING_WEIGHT}) AS {affix}_blocked",
            )
        )
    return df.withColumns(
        {name: F.expr(expr) for name, expr in _LEXICAL_FEATURES.items()}
    )
