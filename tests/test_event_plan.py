"""Tests for the helpers that build events without shuffling unused text and reduce them inside the JVM."""

import json

import pytest

from telemill.functions.deep_json import parsable_top_level
from telemill.plans.joins import BLOOM_FILTER_WORDS, bloom_prefilter
from tests.support.data import frame


@pytest.mark.parametrize(
    ("words", "most_others"), [(BLOOM_FILTER_WORDS, 0), (125, 900), (1, 19_000)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_saturation(
    spark, settings, words, most_others
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    filtered_df = bloom_prefilter(
        spark.range(-10_000, 10_000), spark.range(-10_000, 10_000, 20), "id", words
    )
    actual_ids = filtered_df.toArrow()["id"].to_pylist()
    expected_ids = set(range(-10_000, 10_000, 20))
    assert (
        expected_ids <= set(actual_ids)
        and len(actual_ids) - len(expected_ids) <= most_others
    )
    assert (
        "BroadcastHashJoin"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_json_over_the_depth_limit_keeps_only_top_level_scalars(spark):
    scalars = {"a]": 'x{"[', "b": "\\", "long": '[\\"' * 100_000, "c": 1.5, "d": None}
    deep_json = '[{"k":"]}", "v":' * 2000 + "1" + "}]" * 2000
    shallow_json = json.dumps({"many": [[]] * 1000})
    texts = [
        f'{{"deep": {deep_json}, {json.dumps(scalars)[1:-1]},\n"inner": {{"e": 1}}}}',
        shallow_json,
        "{}",
        None,
    ]
    result = (
        frame(spark, "text STRING", [(text,) for text in texts])
        .select(parsable_top_level("text"))
        .collect()
    )
    assert json.loads(result[0][0]) == {"deep": [], **scalars, "inner": {}}
    assert [text for (text,) in result[1:]] == texts[1:]
