"""Compute each span's depth, tree root, path and subtree size within its trace.

Both implementations use pointer doubling: each node's ancestor pointer reaches twice as far after
every iteration, so a chain of n spans takes log n iterations. Normal-sized traces are shuffled once
and processed in batches with NumPy. Traces above a row limit are never gathered into a single task;
their iterations run as Spark joins.
"""

import hashlib
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from telemill.plans.columns import aggregate
from telemill.plans.joins import crowded_keys, lookup_join
from telemill.session import materialize_as_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOCAL_TRACE_ROWS_SETTING = "spark.telemill.localTraceRows"
DEFAULT_LOCAL_TRACE_ROWS = 20_000
PATH_SEPARATOR = " > "

_PATH_BYTES_PER_BATCH = 8 << 20
_FIRST_ROOT = "min_by(span_id, IF(is_root, record_id, NULL))"


def resolve_ancestry(
    spans: DataFrame,
    build_nodes: Callable[[DataFrame], DataFrame],
    adopt_orphans: bool,
    with_paths: bool = False,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Resolve each node's ancestors up to the root of its tree.

    `build_nodes` converts complete traces to one row per `trace_id` and `span_id`, with `parent_span_id`
    and a `tag`; other columns pass through. For normal-sized traces its aggregations reuse the single
    shuffle. With `adopt_orphans`, a span whose parent is missing is attached to the first root span of
    its flow (trace and project), unless it is a root span itself; nodes then need `project_id`,
    `is_root` and `record_id`. Added columns:

    - `tree_parent_id`: the resolved parent, null for a tree root
    - `depth` and `top_tag`: the distance to the tree root, and that root's `tag`
    - `subtree_size`: the number of descendants plus the node itself

    All but the first are null for nodes in or below a cycle. `with_paths` drops those nodes and adds a
    `path_id` to the rest: the SHA-256 of the `label`s joined from the root down. The joined string is set
    as `path` on at least one node per `top_tag`, `depth` and `path_id`, and may be null on the others.
    Each BIGINT column in `sums` must be non-null and is replaced by its sum over the node and its ancestors.
    """
    max_local_rows = int(
        spans.sparkSession.conf.get(
            LOCAL_TRACE_ROWS_SETTING, str(DEFAULT_LOCAL_TRACE_ROWS)
        )
    )
    oversized_trace_ids = crowded_keys(spans, ["trace_id"], max_local_rows)
    normal_spans = (
        spans
        if oversized_trace_ids is None
        else lookup_join(spans, oversized_trace_ids, ["trace_id"], "left_anti")
    )
    resolved = _resolve_ancestry_in_partitions(
        build_nodes(normal_spans.repartition("trace_id")),
        adopt_orphans,
        with_paths,
        sums,
    )
    if oversized_trace_ids is not None:
        nodes = materialize_as_table(
            build_nodes(
                lookup_join(spans, oversized_trace_ids, ["trace_id"], "left_semi")
            )
        )
        resolved_oversized = _resolve_ancestry_by_joins(
            nodes, adopt_orphans, "string(NULL)", sums
        ).drop("path")
        if with_paths:
            # Build path strings in a second run, once nodes in or below cycles can be excluded.
            rooted_nodes = materialize_as_table(
                resolved_oversized.where("depth IS NOT NULL").select(nodes.columns)
            )
            nodes_with_paths = _resolve_ancestry_by_joins(
                rooted_nodes, adopt_orphans, "label"
            )
            resolved_oversized = nodes_with_paths.selectExpr(
                "*", "unhex(sha2(path, 256)) AS path_id"
            )
        resolved = resolved.unionByName(resolved_oversized)
    return resolved


def _resolve_ancestry_in_partitions(
    nodes: DataFrame, adopt_orphans: bool, with_paths: bool, sums: Sequence[str]
) -> DataFrame:
    fallback_parent_sql = (
        f"IF(is_root, NULL, {_FIRST_ROOT} OVER (PARTITION BY trace_id, project_id))"
    )
    nodes = nodes.selectExpr(
        "*", f"{fallback_parent_sql if adopt_orphans else 'string(NULL)'} AS _adopter"
    )
    schema = (
        StructType(list(nodes.schema))
        .add("tree_parent_id", "string")
        .add("depth", "integer")
        .add("top_tag", nodes.schema["tag"].dataType)
        .add("subtree_size", "long")
    )
    if with_paths:
        schema.add("path_id", "binary").add("path", "string")

    def resolve_partition(batches):
        for batch in _rebatch_by_trace(batches):
            resolved, parent_indices = _resolve_batch_ancestry(batch, sums)
            yield from (
                _iter_path_batches(resolved, parent_indices)
                if with_paths
                else [resolved]
            )

    return (
        nodes.repartition("trace_id")
        .sortWithinPartitions("trace_id")
        .mapInArrow(resolve_partition, schema)
        .drop("_adopter")
    )


def _rebatch_by_trace(batches):
    """Regroup Arrow batches sorted by `trace_id` so that no trace is split across batches."""
    buffer = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        last_trace_start = pc.index(
            combined["trace_id"], combined["trace_id"][-1]
        ).as_py()
        buffer = [combined.slice(last_trace_start)]
        if last_trace_start:
            yield combined.slice(0, last_trace_start)
    yield from buffer


def _resolve_batch_ancestry(nodes, sums=()):
    trace_codes = (
        nodes["trace_id"].dictionary_encode().indices.cast(nodes["span_id"].type)
    )
    node_keys, parent_keys, fallback_keys = (
        pc.binary_join_element_wise(trace_codes, nodes[name], ":")
        for name in ("span_id", "parent_span_id", "_adopter")
    )
    parent_indices = pc.coalesce(
        pc.index_in(parent_keys, node_keys), pc.index_in(fallback_keys, node_keys)
    )

    pointers = parent_indices.fill_null(-1).to_numpy().copy()
    root_indices = np.arange(len(nodes))
    path_lengths = np.ones(len(nodes), np.int32)
    subtree_sizes = np.ones(len(nodes), np.int64)
    path_sums = {name: nodes[name].to_numpy().copy() for name in sums}
    active = np.flatnonzero(pointers >= 0)
    while len(active):
        ancestors = pointers[active]
        np.add.at(subtree_sizes, ancestors, subtree_sizes[active])
        for totals in (path_lengths, *path_sums.values()):
            totals[active] += totals[ancestors]
        root_indices[active] = root_indices[ancestors]
        pointers[active] = pointers[ancestors]
        if (pointers[active] >= 0).all():
            break
        active = active[pointers[active] >= 0]

    rooted_indices = pa.array(np.arange(len(nodes)), mask=pointers >= 0)
    ancestry_columns = (
        pa.array(path_lengths - 1),
        nodes["tag"].take(root_indices),
        pa.array(subtree_sizes),
    )
    columns = [
        (
            pa.array(path_sums[name]).take(rooted_indices)
            if name in path_sums
            else nodes[name]
        )
        for name in nodes.schema.names
    ]
    resolved = pa.record_batch(
        [
            *columns,
            nodes["span_id"].take(parent_indices),
            *(column.take(rooted_indices) for column in ancestry_columns),
        ],
        names=[
            *nodes.schema.names,
            "tree_parent_id",
            "depth",
            "top_tag",
            "subtree_size",
        ],
    )
    return resolved, parent_indices.to_pylist()


def _iter_path_batches(nodes, parent_indices):
    """Traverse each tree depth-first with a single path buffer, yielding batches of bounded size."""
    labels, tags, depths = (
        nodes[name].to_pylist() for name in ("label", "top_tag", "depth")
    )
    children = defaultdict(list)
    for index, parent in enumerate(parent_indices):
        children[parent].append(index)
    path_buffer = bytearray()
    seen_keys = set()
    pending_rows = []
    pending_bytes = 0
    stack = [(root, 0, hashlib.sha256()) for root in children[None]]
    while stack:
        index, prefix_length, parent_hash = stack.pop()
        path_buffer[prefix_length:] = segment = (
            f"{PATH_SEPARATOR if depths[index] else ''}{labels[index]}".encode()
        )
        path_hash = parent_hash.copy()
        path_hash.update(segment)
        stack += [
            (child, len(path_buffer), path_hash) for child in children.get(index, ())
        ]

        key = (tags[index], depths[index], path_hash.digest())
        path = None if key in seen_keys else path_buffer.decode()
        seen_keys.add(key)
        pending_rows.append((index, key[2], path))
        pending_bytes += len(path or "")
        if pending_bytes >= _PATH_BYTES_PER_BATCH or not stack:
            indices, path_ids, paths = zip(*pending_rows)
            batch = nodes.take(pa.array(indices)).append_column(
                "path_id", pa.array(path_ids, pa.binary())
            )
            yield batch.append_column("path", pa.array(paths, pa.string()))
            pending_rows, pending_bytes = [], 0


def _resolve_parents_by_joins(nodes: DataFrame, adopt_orphans: bool) -> DataFrame:
    parent_lookup = nodes.selectExpr(
        "trace_id", "span_id AS parent_span_id", "true AS _has_parent"
    )
    joined = lookup_join(nodes, parent_lookup, ["parent_span_id", "trace_id"])
    fallback_parent_sql = "NULL"
    if adopt_orphans:
        flow_key = ["trace_id", "project_id"]
        joined = lookup_join(
            joined, aggregate(nodes, flow_key, f"{_FIRST_ROOT} AS _root"), flow_key
        )
        fallback_parent_sql = "IF(is_root, NULL, _root)"
    return joined.selectExpr(
        *nodes.columns,
        f"IF(_has_parent, parent_span_id, {fallback_parent_sql}) AS tree_parent_id",
    )


def _resolve_ancestry_by_joins(
    nodes: DataFrame, adopt_orphans: bool, label_sql: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Resolve ancestry with iterative joins. Only unresolved nodes are advanced, so iterations shrink quickly."""
    nodes_with_parents = _resolve_parents_by_joins(nodes, adopt_orphans)
    initial_state_sql = f"""struct(tree_parent_id AS above, 1 AS length, tag AS top_tag, {label_sql} AS path,
        CAST(array({", ".join(sums)}) AS ARRAY<BIGINT>) AS sums) AS _reach"""
    state = materialize_as_table(
        nodes_with_parents.selectExpr("*", initial_state_sql, "1L AS _size")
    )
    resolved_dfs = []
    size_contribution_dfs = []
    previous_count = None
    while True:
        active_nodes = state.where("_reach.above IS NOT NULL")
        resolved_dfs.append(state.where("_reach.above IS NULL"))
        size_contribution_dfs.append(
            active_nodes.selectExpr("trace_id", "_reach.above AS span_id", "_size")
        )
        # If no node reached its root in an iteration, all remaining nodes are in or below cycles.
        if (active_count := active_nodes.count()) in (0, previous_count):
            break
        all_nodes = reduce(DataFrame.union, [*resolved_dfs[:-1], state])
        state = materialize_as_table(
            _pointer_jump(active_nodes, all_nodes, size_contribution_dfs[-1])
        )
        previous_count = active_count

    output_exprs = {
        "depth": "_reach.length - 1",
        "top_tag": "_reach.top_tag",
        "path": "_reach.path",
        "subtree_size": "1 + coalesce(_below, 0)",
        **{name: f"_reach.sums[{index}]" for index, name in enumerate(sums)},
    }
    all_nodes = reduce(DataFrame.union, [*resolved_dfs, active_nodes])
    return _with_descendant_counts(
        all_nodes, reduce(DataFrame.union, size_contribution_dfs)
    ).selectExpr(
        *nodes_with_parents.drop(*sums).columns,
        *(
            f"IF(_reach.above IS NULL, {expr}, NULL) AS {name}"
            for name, expr in output_exprs.items()
        ),
    )


def _with_descendant_counts(
    nodes: DataFrame, size_contributions: DataFrame
) -> DataFrame:
    node_key = ["span_id", "trace_id"]
    return nodes.join(
        aggregate(size_contributions, node_key, "sum(_size) AS _below"),
        node_key,
        "left",
    )


def _pointer_jump(
    active_nodes: DataFrame, all_nodes: DataFrame, size_contributions: DataFrame
) -> DataFrame:
    ancestors = all_nodes.selectExpr("span_id AS _above", "trace_id", "_reach AS _next")
    active_with_counts = _with_descendant_counts(
        active_nodes, size_contributions
    ).selectExpr("*", "_reach.above AS _above")
    return lookup_join(
        active_with_counts, ancestors, ["_above", "trace_id"], "inner"
    ).selectExpr(
        *active_nodes.drop("_reach", "_size").columns,
        f"""struct(_next.above, _reach.length + _next.length AS length, _next.top_tag,
            concat(_next.path, '{PATH_SEPARATOR}', _reach.path) AS path,
            zip_with(_reach.sums, _next.sums, (own, above) -> own + above) AS sums) AS _reach""",
        "_size + coalesce(_below, 0) AS _size",
    )
