"""Words of a text, compared without regard to case and ASCII punctuation."""

from __future__ import annotations

import string

_BLANKED = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def plain_words(text: str) -> list[bytes]:
    """Lower-cased words in UTF-8; ASCII punctuation separates words like white space."""
    return text.lower().encode("utf-8", "replace").translate(_BLANKED).split()


def shingles(words: list, size: int) -> set[tuple]:
    """Every run of ``size`` consecutive words; of fewer words, the whole sequence."""
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}
