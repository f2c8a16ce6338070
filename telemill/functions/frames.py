"""Parsing of stack trace lines in the format `index image 0xaddress symbol + offset`."""

from __future__ import annotations

from telemill.functions.rule import sql_lambda, quote, rule

MAX_FRAMES = 500

_OFFSET_PATTERN = r"\s++\+\s++\d++\s*+\z"
# Backtrack into whitespace only if the symbol would otherwise be empty, which keeps matching linear.
_FRAME_PATTERN = rf"(?U)\A\s*+\d++\s++(\S++)\s++0x[0-9a-fA-F]++(?:\s++|(?={_OFFSET_PATTERN})\s+)(.*\S|.){_OFFSET_PATTERN}"
# Matches every line once, so a single pass reduces frames to "image symbol" and other lines to " ".
_FRAME_OR_FALLBACK_PATTERN = quote(f"{_FRAME_PATTERN}|(?s:.+)")


@rule
def parse_frames(lines: str) -> str:
    """Extract the `image` and `symbol` of the first 500 frames of a stack, skipping lines in any other format."""
    extract_fields = sql_lambda(
        lambda line: f"regexp_replace({line}, {_FRAME_OR_FALLBACK_PATTERN}, '$1 $2')"
    )
    is_frame = sql_lambda(lambda line: f"octet_length({line}) > 1")
    to_struct = sql_lambda(
        lambda line: f"""struct(substring_index({line}, ' ', 1) AS image,
            substr({line}, instr({line}, ' ') + 1) AS symbol)"""
    )
    return f"transform(slice(filter(transform({lines}, {extract_fields}), {is_frame}), 1, {MAX_FRAMES}), {to_struct})"


@rule
def in_app(image: str, executable_name: str) -> str:
    """Check whether a frame belongs to the app's own binary."""
    return f"coalesce({image} = {executable_name}, false)"


@rule
def app_frames(frames: str, executable_name: str) -> str:
    """Filter parsed frames to those in the app's own binary, preserving stack order."""
    return f"filter({frames}, {sql_lambda(lambda frame: in_app.sql(f'{frame}.image', executable_name))})"
