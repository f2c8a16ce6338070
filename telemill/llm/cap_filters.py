"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction, and a unit vector passes it if their inner product reaches a cutoff. A code's
directions are all concatenations of one codeword from each of a few small random codebooks, so the
filters that a vector passes can be enumerated without testing every filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from telemill.llm.hashing import mix64

# Expected number of filters that a vector passes per code, and of unrelated vectors it collides with per filter.
FILTERS_PER_CODE = 2
RANDOM_COLLISION_RATE = 0.02

_MIN_DIMENSION = 64
_MIN_VECTORS = 1000
_MAX_CODEWORDS = 512
_TRIAL_PAIRS = 2000


def padded_dimension(dimension: int) -> int:
    return max(_MIN_DIMENSION, 1 << (dimension - 1).bit_length())


@dataclass(frozen=True)
class CapFilters:
    """A set of `codes` independent product codes, each with `blocks` codebooks of `words` codewords."""

    dimension: int
    blocks: int
    words: int
    cutoff: float
    codes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        dimension: int,
        num_vectors: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> CapFilters:
        """Build filters in which a pair with cosine similarity `threshold` collides with probability `recall`.

        Caps shrink as `num_vectors` grows, keeping random collisions per filter constant. The number of
        codes is estimated from random pairs, which are representative because the codes are also random.
        """
        cap_area = RANDOM_COLLISION_RATE / max(num_vectors, _MIN_VECTORS)
        num_filters = FILTERS_PER_CODE / cap_area
        blocks = math.ceil(math.log(num_filters, _MAX_CODEWORDS))
        single_code = cls(
            dimension,
            blocks,
            math.ceil(num_filters ** (1 / blocks)),
            _cap_threshold(dimension, cap_area),
            1,
            seed,
        )
        matches = [
            set(zip(*single_code.decode(side)))
            for side in _sample_vector_pairs(dimension, threshold, seed)
        ]
        num_collisions = len({pair for pair, _ in matches[0] & matches[1]})
        if not num_collisions:
            raise ValueError(
                f"Pairs with a cosine of {threshold} are too far apart to meet in a filter."
            )
        return replace(
            single_code,
            codes=math.ceil(
                math.log(1 - recall) / math.log(1 - num_collisions / (_TRIAL_PAIRS + 1))
            ),
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every (row, filter) match for the unit `vectors`. Vectors of different dimensions share no filters."""
        rows, filters = [], []
        for code, scores in enumerate(self.block_scores(vectors)):
            row, direction = list_decode(scores, self.cutoff)
            rows.append(row)
            filters.append(
                mix64(mix64(direction * self.codes + code) + vectors.shape[1])
            )
        return np.concatenate(rows), np.concatenate(filters).view(np.int64)

    def block_scores(self, vectors: np.ndarray) -> Iterator[list[np.ndarray]]:
        """For each code, yield the inner products of the vectors with each block's codewords."""
        rng = np.random.default_rng(self.seed)
        # Random sign flips plus a Hartley transform form a rotation that spreads any vector across all blocks.
        spectrum = np.fft.fft(
            vectors * rng.choice((-1, 1), self.dimension)[: vectors.shape[1]],
            self.dimension,
        )
        rotated = ((spectrum.real - spectrum.imag) / math.sqrt(self.dimension)).astype(
            np.float32
        )
        for _ in range(self.codes):
            blocks = np.array_split(rng.permutation(self.dimension), self.blocks)
            codebooks = [
                l2_normalize(rng.standard_normal((self.words, len(block)), np.float32))
                for block in blocks
            ]
            yield [
                rotated[:, block] @ (codebook.T / math.sqrt(self.blocks))
                for block, codebook in zip(blocks, codebooks)
            ]


def list_decode(
    scores: list[np.ndarray], cutoff: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, combination index) for each combination of one codeword per block that scores at least `cutoff`.

    A partial combination is pruned once even the best codewords of the remaining blocks cannot reach the cutoff.
    """
    max_scores = [block.max(axis=1) for block in scores]
    slack = sum(max_scores) - cutoff
    row = np.flatnonzero(slack >= 0)
    slack = slack[row]
    direction = np.zeros(len(row), np.int64)
    for block, max_score in zip(scores, max_scores):
        loss = max_score[row, None] - block[row]
        idx, codeword = np.nonzero(loss <= slack[:, None])
        row = row[idx]
        slack = slack[idx] - loss[idx, codeword]
        direction = direction[idx] * block.shape[1] + codeword
    return row, direction


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cap_threshold(dimension: int, cap_area: float) -> float:
    """Return the inner product cutoff whose spherical cap covers the fraction `cap_area` of the unit sphere."""
    heights = np.linspace(1, 0, 100_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, 2 * cap_area * cumulative_area[-1])]
    )


def _sample_vector_pairs(
    dimension: int, cosine: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    base, noise = np.random.default_rng([seed, 1]).standard_normal(
        (2, _TRIAL_PAIRS, dimension)
    )
    base = l2_normalize(base)
    orthogonal = l2_normalize(noise - base * (noise * base).sum(axis=1, keepdims=True))
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal
