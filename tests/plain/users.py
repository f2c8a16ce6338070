"""Reference logic for resolving signed-in users and the users affected by errors."""

from __future__ import annotations

from tests.plain.rules import by, groups, parse_json, string, strip


def signed_in_user_at(switches, timestamp) -> dict:
    prior_switches = [switch for switch in switches if switch.switched_at <= timestamp]
    return (
        prior_switches
        and max(prior_switches, key=by("switched_at switch_id")).new_user
        or {}
    )


def merge_overlapping(nodes, linked_sets) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for linked_nodes in linked_sets:
        merged = set().union(*(components[node] for node in linked_nodes))
        components.update(dict.fromkeys(merged, merged))
    return components
