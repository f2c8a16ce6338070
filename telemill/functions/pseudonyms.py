"""Pseudonymize user IDs with HMAC-SHA256 (RFC 2104), hiding the raw IDs while preserving distinct counts."""

from __future__ import annotations

from telemill.functions.rule import let, quote, rule
from telemill.functions.text import is_blank

PREFIX = "h1:"

_PSEUDONYM_PATTERN = quote(rf"\A{PREFIX}[0-9a-f]{{32}}\z")
_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


@rule
def key_pads(key: str) -> str:
    """Return the HMAC inner and outer padded key blocks, or null if the key is null or empty.

    Jobs precompute these once per project, so each user ID only needs two SHA-256 calls.
    """

    def build_pads(key_block: str) -> str:
        def xor_with_pad(pad: int) -> str:
            xored_byte = f"lpad(hex(int(conv(_byte, 16, 10)) ^ {pad}), 2, '0')"
            return f"unhex(array_join(transform(regexp_extract_all({key_block}, '..', 0), _byte -> {xored_byte}), ''))"

        return f"struct({xor_with_pad(_INNER_PAD)} AS inner_block, {xor_with_pad(_OUTER_PAD)} AS outer_block)"

    key_hex = f"IF(octet_length({key}) > {_BLOCK_BYTES}, sha2({key}, 256), hex({key}))"
    key_block = f"rpad({key_hex}, {2 * _BLOCK_BYTES}, '0')"
    return f"IF({key} != '', {let(key_block, build_pads)}, NULL)"


@rule
def pseudonym_from_pads(user_id: str, pads: str) -> str:
    """Compute `pseudonym` from precomputed `key_pads` instead of the raw key."""
    inner_hash = f"unhex(sha2(concat({pads}.inner_block, binary({user_id})), 256))"
    return f"""CASE
        WHEN {pads} IS NULL OR {is_blank.sql(user_id)} THEN NULL
        WHEN {user_id} RLIKE {_PSEUDONYM_PATTERN} THEN {user_id}
        ELSE concat('{PREFIX}', substr(sha2(concat({pads}.outer_block, {inner_hash}), 256), 1, 32)) END"""


@rule
def pseudonym(user_id: str, key: str) -> str:
    """Return the ID's HMAC, or null for a missing key or blank ID. Existing pseudonyms are unchanged."""
    return let(key_pads.sql(key), lambda pads: pseudonym_from_pads.sql(user_id, pads))
