"""Helpers for applying column functions to Python values and generating random text. The email address is fake."""

import random

from tests.support.data import frame

JSON_FRAGMENTS = [
    '{"a":',
    '{"pwd":1,"b":',
    "{}",
    *"}}[],1",
    '"ada@mail.example"',
    "null",
    "NaN",
    *" -e",
]


def apply(spark, column_fn, values, ddl="value STRING") -> list:
    df = frame(
        spark,
        ddl,
        [value if isinstance(value, tuple) else (value,) for value in values],
    )
    return (
        df.select(column_fn(*df.columns).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def random_texts(fragments: list[str], count: int = 6000) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(count)]
