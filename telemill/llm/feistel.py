"""Keyed permutations of finite domains: a Feistel network with cycle walking (Black and Rogaway)."""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10
# Longer sequences are permuted block by block to keep the runtime linear.
_BLOCK_SYMBOLS = 128


@dataclass(frozen=True)
class Feistel:
    """A family of permutations keyed by `key`, one per tweak and domain. Set `backwards` to apply the inverse."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Map `value` through a permutation of the integers in [0, `domain_size`)."""
        modulus = math.isqrt(domain_size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}|{domain_size}|".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{round_index}|{half}".encode())
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16))

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_ROUNDS):
                if self.backwards:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value

    def symbols(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Map `values` to another sequence, keeping each symbol within the alphabet for its position."""
        permuted = []
        for block_index, block in enumerate(
            itertools.batched(zip(values, alphabets), _BLOCK_SYMBOLS)
        ):
            rank, domain_size = 0, 1
            for value, alphabet in block:
                rank = rank + alphabet.index(value) * domain_size
                domain_size = domain_size * len(alphabet)
            rank = self.number(rank, domain_size, f"{tweak}|{block_index}")
            for _, alphabet in block:
                rank, symbol_index = divmod(rank, len(alphabet))
                permuted.append(alphabet[symbol_index])
        return permuted
