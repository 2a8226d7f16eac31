"""Words of texts, for the operators that count or match them."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
PIECE = 1 << 20  # bytes of text split at once
BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")  # a single space; no tokenizer used here joins what stands around it


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def translate_table(kept: str) -> bytes:
    """For ``bytes.translate``: lowers A-Z, keeps the characters of ``kept`` and all bytes beyond ASCII, blanks the rest."""
    keep = set(kept.encode())
    return bytes(b + 32 if 65 <= b <= 90 and b + 32 in keep else b if b > 127 or b in keep else 32 for b in range(256))


def split_words(data: bytes) -> Iterator[list[bytes]]:
    """The words of translated text in order, a piece of a long text at a time."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def sections(text: str, size: int = PIECE) -> Iterator[tuple[int, int]]:
    """Where the parts of a text begin and end; one longer than ``size`` characters is cut at single spaces, which stay out."""
    start = 0
    while start <= len(text):
        cut = BETWEEN_WORDS.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield start, end
        start = end + 1
