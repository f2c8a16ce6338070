"""Format-preserving pseudonymisation of PII in documents.

Each value is validated and then encrypted with a keyed permutation over the valid values of its
format. The text still reads naturally, and the mapping is one-to-one and consistent across the
corpus. No lookup table is needed, so the job runs in a single pass with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from telemill.llm.corpus import configure_session, read_corpus
from telemill.llm.feistel import Feistel
from telemill.llm.private_values import PII_CANDIDATE_PATTERN, PSEUDONYMISERS, readings
from telemill.llm.texts import as_binary, map_texts

# Spark redacts config values from its logs when the key contains "secret".
SECRET_KEY_CONF = "spark.telemill.pseudonymSecret"
# For demos only. This key is public, so anyone can reverse its pseudonyms.
EXAMPLE_KEY = "telemill example key"

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def pseudonymise(docs: DataFrame, key: bytes, *, undo: bool = False) -> DataFrame:
    """Pseudonymise card numbers, IBANs, SSNs, phone numbers, IP and email addresses, dates and secrets.

    Replaces `text` and adds `pseudonyms`, which lists the `kind`, `start` and `end` of each replacement
    as character offsets into the new text. Matches that fail validation are left unchanged. With `undo`,
    the same key restores the original values, though day padding and month abbreviation or padding may differ.

    Returns one row per input row, so empty input gives empty output. Only `text` is read. Null text stays
    null and has no pseudonyms. An existing `pseudonyms` column is replaced. Runtime is linear in text length.
    """
    if not key:
        raise ValueError("Pseudonyms need a key.")
    configure_session(docs.sparkSession)
    cipher = Feistel(key, backwards=undo)
    result = map_texts(
        lambda texts: _pseudonymise_column(texts, cipher),
        "STRUCT<text: STRING, pseudonyms: ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>>",
    )
    return docs.withColumns({name: result[name] for name in ("text", "pseudonyms")})


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII pseudonymised using the key in `spark.telemill.pseudonymSecret`.

    Falls back to the public `EXAMPLE_KEY`, which offers no protection, if that config is not set.
    """
    key = spark.conf.get(SECRET_KEY_CONF, EXAMPLE_KEY).encode()
    docs = pseudonymise(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    return docs.selectExpr(
        "doc_id", "text", "bigint(size(pseudonyms)) AS n_replaced", "pseudonyms"
    )


def pseudonymise_text(
    text: str, cipher: Feistel
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised text and the (kind, start, end) span of each replacement."""
    parts = []
    spans = []
    copied_until = 0
    search_from = 0
    output_length = 0
    while match := PII_CANDIDATE_PATTERN.search(text, search_from):
        kind = match.lastgroup
        start = match.start(kind)
        for candidate in readings(kind, match[kind]):
            if (pseudonym := PSEUDONYMISERS[kind](candidate, cipher)) is not None:
                break
        else:
            search_from = start + 1
            continue
        parts += [text[copied_until:start], pseudonym]
        output_length += start - copied_until + len(pseudonym)
        spans.append((kind, output_length - len(pseudonym), output_length))
        copied_until = search_from = start + len(candidate)
    return "".join([*parts, text[copied_until:]]), spans


def _pseudonymise_column(texts: pa.Array, cipher: Feistel) -> pa.StructArray:
    raw = texts.cast(pa.binary())
    may_contain_pii = pc.match_substring_regex(as_binary(raw), "[0-9@]")
    spans, rewritten = [[]] * len(raw), []
    for row in np.flatnonzero(may_contain_pii):
        text, spans[row] = pseudonymise_text(
            raw[row].as_py().decode(errors="surrogateescape"), cipher
        )
        rewritten.append(text.encode(errors="surrogateescape"))
    raw = pc.replace_with_mask(raw, may_contain_pii, pa.array(rewritten, pa.binary()))
    return pa.StructArray.from_arrays(
        [raw.view(pa.string()), pa.array(spans, _SPANS_TYPE)], ["text", "pseudonyms"]
    )
