"""Reference logic for error events, issues and stack traces."""

from __future__ import annotations

import itertools
from fractions import Fraction
from tests.plain.rules import by, distinct, fingerprint, groups, normalize, scrub


def issue_key(error) -> tuple:
    return error.project_id, error.exception_class, fingerprint(error.message)


def first_seen(errors):
    return min(error.occurred_at for error in errors)


def similar_pairs(
    stacks: dict[int, tuple], threshold: Fraction
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each same-group (lower ID, higher ID) stack pair that meets the threshold."""
    similarities = {}
    for stack_ids in groups(
        sorted(stacks), lambda stack_id: stacks[stack_id][0]
    ).values():
        for pair in itertools.combinations(stack_ids, 2):
            left, right = (stacks[stack_id][1] for stack_id in pair)
            if len(left & right) >= threshold * len(left | right):
                similarities[pair] = len(left & right) / len(left | right)
    return similarities
