"""Small synthetic corpora with edge-case rows, and shared helpers for the operator tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

TEXT_SCHEMA = "doc_id BIGINT, text STRING"
# Intermediate and output column names used by the operators, plus one name that needs quoting.
CLASHING_COLUMNS = """row row_key key digest node bucket shard marked spans size class stratum chance level weight filter ball
    excerpt sketch component kept score leaks host verdict copies n_words kept_bytes pseudonyms
    start odd.name""".split()

# Two synthetic words with the same polynomial hash modulo 2**64.
HASH_COLLISION_PAIR = ("mmmmmmmmmmmmmmmmmmmm", "lnlorjglommkpnlnoilh")

_SYLLABLES = "ka lo mi ren tu vas ö né zu pa dor ish el qua ny".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def overlapping_documents(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Return shuffled duplicates, near-duplicates, shared passages and periodic texts, then rows with duplicate or null IDs."""
    rng = random.Random(seed)
    originals = [random_text(rng, rng.randint(20, 160)) for _ in range(40)]
    passage = random_text(rng, 60)
    line = random_text(rng, 6)
    texts = [
        *originals,
        *rng.choices(originals[:5], k=25),
        *(
            apply_random_edits(rng, rng.choice(originals[3:12]), rng.randint(1, 6))
            for _ in range(90)
        ),
        *(
            f"{random_text(rng, rng.randint(0, 14))}\n{passage} {random_text(rng, rng.randint(0, 14))}"
            for _ in range(60)
        ),
        *(
            " ".join(passage.split()[rng.randint(0, 25) : rng.randint(35, 60)])
            for _ in range(15)
        ),
        *(f"{random_text(rng, 12)} {line} {random_text(rng, 12)}" for _ in range(150)),
        *("ab " * count + "end" for count in (5, 13, 14, 40, 400)),
        *("a" * count for count in (49, 50, 51, 3000)),
        *("\0" * 60 + suffix for suffix in ("", "\0x")),
        originals[0].upper(),
        originals[1].replace(" ", " \t\r\n\x0b\x0c"),
        originals[2].replace(" ", " "),
        " ".join([random_text(rng, 30)] * 3),
        f"{random_text(rng, 60_000)} {passage} {originals[20]}",
        *(
            None,
            None,
            "",
            "",
            " \n ",
            "one",
            "ONE",
            "two words",
            "two  words",
            "😀" * 30,
            "😀" * 40,
        ),
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 100, text) for i, text in enumerate(texts)]
    unique_text = random_text(rng, 50)
    same_id_rows = [
        (5000, unique_text),
        (5000, unique_text),
        (5000, f"{unique_text} and more"),
        (5000, originals[30]),
    ]
    return [
        *rows,
        *rows[:8],
        *same_id_rows,
        (None, originals[31]),
        (None, random_text(rng, 30)),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"mine: {name}") for name in CLASHING_COLUMNS})


def assert_columns_preserved(rows: list, *overwritten_columns: str) -> None:
    for name in set(CLASHING_COLUMNS) - set(overwritten_columns):
        assert {row[name] for row in rows} == {f"mine: {name}"}
    assert max(Counter(rows[0].__fields__).values()) == 1


def reference_duplicate_spans(
    rows: list[tuple], window_size: int, tokenize
) -> list[list[tuple[int, int]]]:
    """Find, by brute force, each row's maximal token spans covered by windows that also occur in a row with a lower ID."""
    sequences = [tokenize(text) for _, text in rows]
    windows = [
        [sequence[i : i + window_size] for i in range(len(sequence) - window_size + 1)]
        for sequence in sequences
    ]
    min_id_by_window, result = {}, []
    for (doc_id, _), doc_windows in zip(rows, windows):
        for window in doc_windows if doc_id is not None else ():
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    for (doc_id, _), doc_windows in zip(rows, windows):
        covered = bytearray(len(doc_windows) + window_size)
        for i, window in enumerate(doc_windows if doc_id is not None else ()):
            if min_id_by_window[window] < doc_id:
                covered[i : i + window_size] = b"x" * window_size
        result.append([match.span() for match in re.finditer(b"x+", covered)])
    return result


def outside(sequence, spans: list[tuple[int, int]]) -> list:
    removed_positions = {i for start, end in spans for i in range(start, end)}
    return [token for i, token in enumerate(sequence) if i not in removed_positions]


def reference_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component, given edges between row indices."""
    components = [{row_idx} for row_idx in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row_idx in merged:
                components[row_idx] = merged
    return [
        min(
            (ids[row_idx] for row_idx in component if ids[row_idx] is not None),
            default=None,
        )
        for component in components
    ]
