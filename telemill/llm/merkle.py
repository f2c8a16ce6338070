"""Build a Merkle manifest of a dataset: one root hash for all rows and an inclusion proof for each row.

Each level is built by pivoting a parent's children into one column per slot with conditional aggregates.
Hashing the concatenation of all slots gives the parent's digest; a child's siblings are the other slots.
Proofs are then propagated top-down. Each parent joins to the single row holding its proof, so no join has
a hot key and the full leaf proofs are never shuffled. Digests are SHA-256 in lowercase hex.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, lit, octet_length, sha2

from telemill.llm.corpus import get_shuffle_partitions, store, unwrap_row, wrap_row
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join

FANOUT = 8
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE_KEYS = ["tree", "position"]
_EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


def leaf_digest(fields: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields, encoding each as `<UTF-8 byte length>:<value>`, or `-` if null."""
    string_cols = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        coalesce(concat(octet_length(col).cast("string"), lit(":"), col), lit("-"))
        for col in string_cols
    ]
    return sha2(concat(*length_prefixed), 256)


def root_from_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def build_manifest(
    leaves: DataFrame,
    group_col: str = "lang",
    order_col: str = "doc_id",
    fanout: int = FANOUT,
) -> DataFrame:
    """Add the group's `subroot`, the overall `root` and an inclusion `proof` to rows that have a `leaf` digest.

    Each group's leaves are sorted by `order_col`. Every `fanout` consecutive nodes (or fewer at the end) are hashed
    into a parent until one node remains. The subroots, sorted by `group_col`, form the root in the same way.
    A proof lists, from the leaf up, the concatenated sibling digests `before` and `after` each node on the path.

    Sorting is ascending with nulls first, and a null `group_col` forms its own group. Ties in `order_col` are broken
    by digest and each duplicate row is a separate leaf, so the root is deterministic. A null `leaf` adds
    nothing to its parent's hash input. A group's only leaf is also its subroot. Empty input returns no rows.
    Other columns are passed through, so keep them narrow; any that share a name with an output are overwritten.
    """
    if fanout < 2:
        raise ValueError("A parent needs room for at least two children.")
    leaf_nodes_df = leaves.select(
        F.col(group_col).alias("tree"),
        F.col(order_col).alias("key"),
        F.col("leaf").alias("digest"),
        wrap_row(),
    )
    lower_levels = _build_levels(store(leaf_nodes_df), fanout)
    groups_df = lower_levels[-1].selectExpr(
        "0 AS tree", "tree AS key", "digest", "struct(tree) AS row"
    )
    upper_levels = _build_levels(groups_df, fanout)

    root_df = upper_levels[-1].selectExpr(
        *_NODE_KEYS, f"{_EMPTY_PROOF} AS proof", "struct(digest AS root) AS tops"
    )
    subroots_df = _propagate_proofs(root_df, upper_levels, fanout).selectExpr(
        "child.row.tree",
        "0L AS position",
        "proof",
        "struct(child.digest AS subroot, tops.root) AS tops",
    )
    proofs_df = _propagate_proofs(subroots_df, lower_levels, fanout).select(
        "child.row", "tops.*", "proof"
    )
    return unwrap_row(proofs_df, "subroot", "root", "proof")


def verify_documents(docs: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Verify documents against a trusted `root`, using proofs from a possibly untrusted manifest.

    Returns one row per `doc_id` and `leaf` on either side. `rows` counts the matching documents, and `proven`
    counts the distinct tree positions with a valid proof. `status` is 'intact' if the counts are equal,
    'missing' if `rows` is lower, and 'unexpected' otherwise, so a modified document produces both a
    'missing' and an 'unexpected' row. Null IDs match each other.
    """
    proof_hash_expr = "sha2(to_json(proof), 256) AS place"
    valid_proofs_df = manifest.where(root_from_proof("leaf") == root).selectExpr(
        "leaf", "doc_id", proof_hash_expr
    )
    expected_df = aggregate(
        valid_proofs_df,
        ["leaf"],
        "min(doc_id) AS listed_id",
        "count(DISTINCT place) AS proven",
    )
    actual_df = aggregate(
        docs.select("doc_id", leaf_digest().alias("leaf")),
        ["leaf", "doc_id"],
        "count(*) AS rows",
    )
    return (
        actual_df.join(expected_df, "leaf", "full")
        .fillna(0, ["rows", "proven"])
        .selectExpr(
            "IF(rows > 0, doc_id, listed_id) AS doc_id",
            "leaf",
            "rows",
            "proven",
            "CASE WHEN rows = proven THEN 'intact' WHEN rows < proven THEN 'missing' ELSE 'unexpected' END AS status",
        )
    )


def audit_manifest(docs: DataFrame, presented_text: Column) -> DataFrame:
    """Build the manifest of `docs` and verify each row's proof with `presented_text` in place of its text.

    Returns `doc_id`, `leaf`, `subroot`, `root`, `proof_sha256` (the digest of the proof's siblings),
    `folded_root` (the root recomputed from the presented row) and `verified`. Texts of any length
    are hashed in full during the scan; null and empty texts hash differently.
    """
    input_df = docs.select(*DOCUMENT_FIELDS, presented_text.alias("presented"))
    presented_digest = leaf_digest([*DOCUMENT_FIELDS[:-1], "presented"])
    manifest = build_manifest(
        input_df.select(
            "doc_id",
            "lang",
            leaf_digest().alias("leaf"),
            presented_digest.alias("presented"),
        )
    )
    siblings_expr = (
        "array_join(transform(proof, step -> concat(step.before, step.after)), '')"
    )
    return manifest.withColumn("folded_root", root_from_proof("presented")).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({siblings_expr}, 256) AS proof_sha256",
        "folded_root",
        "folded_root = root AS verified",
    )


def _with_positions(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Add each node's `position` within its tree and the tree's `width`. Also return the maximum width.

    Nodes are range-partitioned and sorted, so the window functions only run over per-partition counts.
    """
    sort_cols = ["tree", "key", "digest"]
    sorted_df = nodes.repartitionByRange(
        get_shuffle_partitions(nodes.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    indexed_df = store(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    partition_counts_df = aggregate(
        indexed_df, ["tree", "part"], "count(*) AS nodes", "min(serial) AS first"
    )
    offsets_df = store(
        partition_counts_df.selectExpr(
            "tree",
            "part",
            "sum(nodes) OVER (PARTITION BY tree ORDER BY part) - nodes - first AS shift",
            "sum(nodes) OVER (PARTITION BY tree) AS width",
        )
    )
    numbered_df = lookup_join(indexed_df, offsets_df, ["tree", "part"]).withColumn(
        "position", expr("serial + shift")
    )
    return numbered_df, offsets_df.agg(F.max("width")).first()[0] or 0


def _build_levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Return each level's parent nodes with their child slots, bottom-up. The last level has one row per tree.

    Once a tree is reduced to one node, its digest is passed up unchanged with `hashed` set to false.
    """
    numbered_df, max_width = _with_positions(leaves)
    nodes = numbered_df.selectExpr(*_NODE_KEYS, "width", "struct(digest, row) AS child")
    levels = []
    slot_exprs = [
        f"first(child) FILTER (WHERE position % {fanout} = {slot}) AS slot_{slot}"
        for slot in range(fanout)
    ]
    child_digests_expr = (
        f"concat_ws('', {', '.join(f'slot_{slot}.digest' for slot in range(fanout))})"
    )
    while not levels or max_width > 1:
        pivoted_df = aggregate(
            nodes,
            ["tree", "width", expr(f"position DIV {fanout} AS parent")],
            *slot_exprs,
        )
        parents_df = pivoted_df.selectExpr(
            "tree",
            "parent AS position",
            f"(width + {fanout - 1}) DIV {fanout} AS width",
            "width > 1 AS hashed",
            f"IF(width > 1, sha2({child_digests_expr}, 256), slot_0.digest) AS digest",
            *(f"slot_{slot}" for slot in range(fanout)),
        )
        levels.append(store(parents_df))
        nodes = levels[-1].selectExpr(*_NODE_KEYS, "width", "struct(digest) AS child")
        max_width = -(-max_width // fanout)
    return levels


def _propagate_proofs(
    proofs_df: DataFrame, levels: list[DataFrame], fanout: int
) -> DataFrame:
    """Propagate `proof` and `tops` from each tree's root to every `child` of the lowest level, extending the proof."""

    def concat_siblings(operator: str) -> str:
        return f"concat_ws('', {', '.join(f'IF({n} {operator} slot, slot_{n}.digest, NULL)' for n in range(fanout))})"

    explode_slots_expr = f"posexplode(array({', '.join(f'slot_{slot}' for slot in range(fanout))})) AS (slot, child)"
    proof_step_expr = (
        f"struct({concat_siblings('<')} AS before, {concat_siblings('>')} AS after)"
    )
    for parents_df in reversed(levels):
        children_df = lookup_join(
            parents_df, proofs_df.drop("child"), _NODE_KEYS, "inner"
        ).selectExpr("*", explode_slots_expr)
        proofs_df = children_df.where("child IS NOT NULL").selectExpr(
            "tree",
            f"position * {fanout} + slot AS position",
            f"IF(hashed, array_prepend(proof, {proof_step_expr}), proof) AS proof",
            "tops",
            "child",
        )
    return proofs_df
