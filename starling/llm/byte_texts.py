"""Reading texts of any length as UTF-8 bytes in parts of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator

PART_BYTES = 1 << 20


def parts(text: bytes | None, edge: re.Pattern[bytes], limit: int = PART_BYTES) -> Iterator[bytes]:
    """Consecutive parts of a text that end with a match of ``edge``; together they are the whole text.

    A part is longer than ``limit`` only by what lies before the next edge.
    """
    text, start = text or b"", 0
    while len(text) - start > limit:
        found = edge.search(text, start + limit)
        if not found:
            break
        yield text[start : found.end()]
        start = found.end()
    yield text[start:]
