"""Reference logic for report files."""

from __future__ import annotations

from datetime import datetime

import regex
from tests.plain.rules import by, groups, parse_json


def is_report(file, extensions=(".json", ".txt")) -> bool:
    return file.file_path.startswith("pending/") and file.file_path.endswith(extensions)


def _is_corrupt(file) -> bool:
    return (
        file.file_text is None
        or is_report(file, ".json")
        and parse_json(file.file_text) is None
    )
