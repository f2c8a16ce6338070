"""Tests for the column functions. All addresses, cards, accounts, tokens and keys are synthetic."""

import json
import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit, upper

from telemill.functions.fingerprints import message_fingerprint, normalize_message
from telemill.functions.frames import parse_frames
from telemill.functions.histogram import bucket_label, histogram_percentile
from telemill.functions.json_values import object_text
from telemill.functions.numbers import metric_value, to_hundredths
from telemill.functions.outcomes import delivery_outcome
from telemill.functions.pii import is_sensitive_key, scrub_text
from telemill.functions.pii_json import scrub_json
from telemill.functions.pseudonyms import pseudonym
from telemill.functions.routes import route_name, strict_url, url_host
from telemill.functions.statements import mask_sql, sql_objects
from telemill.functions.text import trim_space
from telemill.functions.times import format_millis, format_seconds, parse_utc, utc_day
from telemill.functions.tracing import parse_traceparent
from tests.plain import rules
from tests.support.data import frame
from tests.support.values import JSON_FRAGMENTS, apply, random_texts

CREDIT_CARD_PLACEHOLDER = "[CREDIT CARD FILTERED]"
TRACE, SPAN = "1f" * 16, "2e" * 8

EXAMPLES_BY_RULE = {
    scrub_text: {
        None: None,
        "write to ada@mail.example.": "write to [EMAIL FILTERED].",
        "order 4111111111111112 stays": "order 4111111111111112 stays",
        "card 4111111111111111 123": f"card {CREDIT_CARD_PLACEHOLDER} 123",
        "3782 822463 10005-5555555555554444": f"{CREDIT_CARD_PLACEHOLDER}-{CREDIT_CARD_PLACEHOLDER}",
        "to GB82 WEST 1234 5698 7654 32!": "to [IBAN FILTERED]!",
        "Authorization: bearer made-up==": "Authorization: [BEARER TOKEN FILTERED]",
    },
    is_sensitive_key: {
        "X-Api-Key": True,
        "tokens_used": True,
        "account_name": False,
        "": False,
    },
    normalize_message: {
        None: "",
        "Couldn't find 'Jo Doe' in row 12 of v2": "Couldn't find <str> in row <n> of v2",
        "at 0xDEADBEEF, flags 0x1c": "at 0x, flags 0x1c",
    },
    route_name: {
        "get /carts/7/items?all": "GET /carts/:path",
        "/7/edit": "/:id/:path",
        "/carts/{id}/items": "/carts/{id}/items",
        "POST https://me:p@ss@pay.example:8443/7": "POST pay.example",
        "CartScreen#load": "CartScreen#load",
    },
    strict_url: {
        "https://me@shop.example:8443": "https://shop.example/",
        "http://a b/u/7#x": "http://a b/u/:path",
    },
    mask_sql: {
        " \n": None,
        "SELECT c1 FROM t2 WHERE a = 'it''s' AND b > -1.5e3": "SELECT c1 FROM t2 WHERE a = ? AND b > -?",
        'SELECT "name", $1, $x$ 7 $x$, \'cut of': 'SELECT "name", $1, ?, ?',
    },
    metric_value: {
        None: 1.0,
        "-2.5E2": -250.0,
        '"3"': None,
        "+3": None,
        "1e999": None,
        "3\n": None,
    },
    parse_utc: {
        "2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        "2026-03-08T02:30:00": None,
    },
    parse_traceparent: {
        f"00-{TRACE}-{SPAN}-01": {"trace_id": TRACE, "span_id": SPAN},
        f"00-{'0' * 32}-{SPAN}-01": None,
        f"00-{TRACE}": None,
        None: None,
    },
}
URL_FRAGMENTS = [
    *"//?#@::.*{}<>[]\n a7",
    "GET ",
    "put\t",
    "https://",
    "localhost",
    ":80",
    "shop",
]
SQL_FRAGMENTS = [
    *"''\"\"\\$$.()`[] \neExU&_01",
    "$a$",
    "1.5",
    "0x",
    " FROM ",
    " join ",
    "SELECT ",
    "CALL ",
    "INTO ",
    "t",
    "TRIM(",
    "only",
]


@pytest.mark.parametrize("rule", EXAMPLES_BY_RULE, ids=lambda rule: rule.__name__)
def test_rule_matches_examples(spark, rule):
    assert apply(spark, rule, EXAMPLES_BY_RULE[rule]) == list(
        EXAMPLES_BY_RULE[rule].values()
    )


@pytest.mark.parametrize(
    ("rule", "plain", "pieces"),
    [
        (trim_space, rules.strip, list(" \t\n\x85\u00a0\u3000\u200ba")),
        (route_name, rules.route, URL_FRAGMENTS),
        (strict_url, rules.strict_url, URL_FRAGMENTS),
        (url_host, rules.url_host, URL_FRAGMENTS),
        (mask_sql, rules.mask, SQL_FRAGMENTS),
        (
            lambda text: mask_sql(text, "'MySQL'"),
            lambda text: rules.mask(text, "mysql"),
            SQL_FRAGMENTS,
        ),
        (
            sql_objects,
            lambda text: dict(
                zip(["operation", "procedures", "relations"], rules.objects(text))
            ),
            SQL_FRAGMENTS,
        ),
        (
            object_text,
            lambda text: None if rules.parse_json(text) is None else text,
            JSON_FRAGMENTS,
        ),
    ],
)
def test_rule_matches_python_reference_on_random_text(spark, rule, plain, pieces):
    texts = random_texts(pieces)
    assert [
        (text, actual)
        for text, actual in zip(texts, apply(spark, rule, texts))
        if actual != plain(text)
    ] == []


def test_scrub_json_preserves_number_literals_and_handles_deep_nesting(spark):
    numbers_json = '{"a":[1.50,1e999,-0,123456789012345678901234567890123456789012]}'
    nested_template = "[" * 3000 + "%s" + "]" * 3000
    results = apply(spark, scrub_json, [numbers_json, nested_template % '{"token":1}'])
    assert [result["json"] for result in results] == [
        numbers_json,
        nested_template % '{"token":"[FILTERED]"}',
    ]


def test_long_strings_are_processed_without_truncation_or_overflow(spark):
    long_prefixes = ["a" * 400_000, "7" * 200_000, "7 " * 30_000 + "x", " " * 400_000]
    scrubbed = apply(
        spark, scrub_text, [f"{text} ada@mail.example" for text in long_prefixes]
    )
    assert scrubbed == [f"{text} [EMAIL FILTERED]" for text in long_prefixes]
    assert apply(spark, mask_sql, ["SELECT '" + "a\\'''" * 100_000 + "' FROM t"]) == [
        "SELECT ? FROM t"
    ]
    assert apply(spark, trim_space, ["a" + " " * 400_000 + "b "]) == [
        "a" + " " * 400_000 + "b"
    ]


def test_pseudonym_matches_hmac_for_any_key_length_and_is_idempotent(spark):
    keys = [None, "", "k", "k" * 63, "k" * 64, "k" * 65, "鍵" * 22]
    pairs = [(user_id, key) for user_id in (None, " ", "u1", " Ü ") for key in keys]
    hashed_ids = apply(spark, pseudonym, pairs, "id STRING, key STRING")
    assert hashed_ids == [rules.pseudonym(*pair) for pair in pairs]
    hashed_pairs = [(hashed_id, key) for hashed_id, (_, key) in zip(hashed_ids, pairs)]
    assert apply(spark, pseudonym, hashed_pairs, "id STRING, key STRING") == hashed_ids


def test_bucket_upper_bounds_are_inclusive(spark):
    durations = [-1.0, 50.0, 50.01, 10000.0, 10000.5, math.nan]
    assert apply(spark, bucket_label, durations, "ms DOUBLE") == [
        "50",
        "50",
        "100",
        "10000",
        "inf",
        "inf",
    ]


def test_histogram_percentile_returns_bucket_bound_capped_at_maximum(spark):
    rows = [
        ([19, 1, 0, 0, 0, 0, 0, 0, 0], 80.0),
        ([18, 2, 0, 0, 0, 0, 0, 0, 0], 80.0),
        ([0] * 8 + [1], 2e4),
    ]
    p95 = apply(
        spark,
        lambda *col_names: histogram_percentile(*col_names, percent=95),
        rows,
        "counts ARRAY<BIGINT>, top DOUBLE",
    )
    assert p95 == [50.0, 80.0, 2e4]


def test_to_hundredths_rounds_binary_floating_point_value(spark):
    assert apply(spark, to_hundredths, [0.125, -0.125, 1.005, 2.675], "ms DOUBLE") == [
        0.13,
        -0.13,
        1.0,
        2.68,
    ]


def test_delivery_outcome_matches_reference_for_all_status_codes(spark):
    assert apply(spark, delivery_outcome, range(700), "status INT") == list(
        map(rules.outcome, range(700))
    )


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 0, 7999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert apply(spark, format_seconds, timestamps, "t TIMESTAMP") == [
        "2026-03-08T02:30:00Z",
        "1969-12-31T23:59:59Z",
    ]
    assert apply(spark, format_millis, timestamps, "t TIMESTAMP") == [
        "2026-03-08T02:30:00.007Z",
        "1969-12-31T23:59:59.500Z",
    ]
    assert apply(spark, utc_day, timestamps, "t TIMESTAMP") == [
        date(2026, 3, 8),
        date(1969, 12, 31),
    ]


def test_frame_limit_applies_after_skipping_unparseable_lines(spark):
    [frames] = apply(
        spark,
        parse_frames,
        [["junk", None, "3 App 0x1f -[A b:] + c + 12"] * 600],
        "lines ARRAY<STRING>",
    )
    assert frames == [{"image": "App", "symbol": "-[A b:] + c"}] * 500


def test_rules_accept_column_expressions(spark):
    assert apply(
        spark, lambda col_name: mask_sql(upper(col_name), lit("mysql")), ['a = "b"']
    ) == ["A = ?"]
