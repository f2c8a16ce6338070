"""Test Merkle manifests against reference trees built one node at a time."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, expr, lit

from telemill.llm.merkle import (
    DOCUMENT_FIELDS,
    audit_manifest,
    build_manifest,
    leaf_digest,
    verify_documents,
)
from tests.llm.samples import (
    assert_columns_preserved,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, rows_of
from tests.support.data import frame

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"
)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes, fanout):
    """Return the root hash and the inclusion proof for each input node."""
    positions = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf_idx, position in enumerate(positions):
            positions[leaf_idx], child_idx = divmod(position, fanout)
            siblings = sibling_groups[positions[leaf_idx]]
            proofs[leaf_idx].append(
                ("".join(siblings[:child_idx]), "".join(siblings[child_idx + 1 :]))
            )
        nodes = [digest(*siblings) for siblings in sibling_groups]
    return nodes[0], proofs


def reference_manifest(rows, fanout=8):
    """Yield each row with its language's subtree root, the overall root and its inclusion proof."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_hash(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subtrees = [
        reference_tree([leaf_hash(row) for row in group], fanout) for group in groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fanout)
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        yield from (
            (row, subroot, root, proof + subroot_proof)
            for row, proof in zip(group, proofs)
        )


def reference_audit(rows, get_presented_text):
    for row, subroot, root, proof in reference_manifest(rows):
        computed_hash = leaf_hash((*row[:-1], get_presented_text(row)))
        for left_siblings, right_siblings in proof:
            computed_hash = digest(left_siblings, computed_hash, right_siblings)
        yield row[0], leaf_hash(row), subroot, root, digest(
            *map("".join, proof)
        ), computed_hash, computed_hash == root


def edge_case_documents():
    rng = random.Random(1)
    counts_by_lang = {
        None: 9,
        "": 1,
        "en": 513,
        "de": 64,
        "é": 65,
        "￿": 8,
        "😀": 2,
        "Z": 7,
        "fr": 1,
        "it": 17,
    }
    ids = iter(rng.sample(range(-1000, 1000), 1000))
    rows = [
        (next(ids), "web", lang, 3, random_text(rng, 4).title())
        for lang, count in counts_by_lang.items()
        for _ in range(count)
    ]
    edge_cases = [
        (None, None, "en", None, None),
        (None, "", "en", 0, ""),
        (5000, "-", "en", -1, "É" * 1_000_000),
    ]
    return [*rows, *edge_cases, *rows[20:23], (5000, "other", "en", 1, "same id")]


@pytest.mark.parametrize(
    "rows", [edge_case_documents(), edge_case_documents()[:1]], ids=["odd", "lone"]
)
def test_audit_matches_brute_force_and_flags_only_modified_rows(spark, rows):
    docs_df = (
        with_clashing_columns(frame(spark, DOCUMENT_SCHEMA, rows))
        .withColumn("presented", lit(1))
        .repartition(5)
    )
    audit_df = audit_manifest(
        docs_df, expr("IF(doc_id % 3 = 0, replace(text, 'K', 'k'), text)")
    )
    modified_texts = {
        row: row[-1].replace("K", "k")
        for row in rows
        if row[0] is not None and row[0] % 3 == 0
    }
    assert_same_rows(
        audit_df, reference_audit(rows, lambda row: modified_texts.get(row, row[-1]))
    )


def test_sample_audit_matches_brute_force(spark, sample):
    rows = rows_of(sample.arrow("documents").select(DOCUMENT_FIELDS))
    audit_df = audit_manifest(
        spark.read.parquet(f"{sample.folder}/documents.parquet"), col("text")
    )
    assert_same_rows(audit_df, reference_audit(rows, lambda row: row[-1]))


def test_manifest_preserves_columns_and_detects_modified_missing_and_added_rows(spark):
    rows = edge_case_documents()[:30]
    rows += rows[-1:]
    leaves_df = with_clashing_columns(frame(spark, DOCUMENT_SCHEMA, rows)).withColumns(
        {"leaf": leaf_digest(), "root": lit(0)}
    )
    manifest_df = build_manifest(leaves_df, fanout=5).checkpoint()
    result = manifest_df.collect()
    assert_columns_preserved(result)
    assert_same_rows(
        [
            (row.leaf, row.subroot, row.root, list(map(tuple, row.proof)))
            for row in result
        ],
        [(leaf_hash(row), *rest) for row, *rest in reference_manifest(rows, fanout=5)],
    )

    modified_row = (*rows[0][:-1], "other")
    tampered_manifest_df = manifest_df.union(manifest_df).replace(
        leaf_hash(rows[0]), leaf_hash(modified_row), "leaf"
    )
    verification_df = verify_documents(
        frame(spark, DOCUMENT_SCHEMA, [modified_row, *rows[2:], rows[2]]),
        tampered_manifest_df,
        result[0].root,
    )
    assert_same_rows(
        verification_df.where("status != 'intact'").select("doc_id", "status"),
        [
            (rows[0][0], "unexpected"),
            (rows[1][0], "missing"),
            (rows[2][0], "unexpected"),
        ],
    )


def test_empty_input_returns_empty_manifest(spark):
    assert (
        audit_manifest(frame(spark, DOCUMENT_SCHEMA, []), col("text")).collect() == []
    )
