"""Periodic runs against plain definitions of Lyndon words and runs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tableload.llm import periodic_runs


def longest_lyndon_words(symbols: list[int]) -> list[int]:
    """By definition: a Lyndon word is less than each of its own ends."""

    def is_lyndon(word: list[int]) -> bool:
        return all(word < word[i:] for i in range(1, len(word)))

    n = len(symbols)
    return [max(k for k in range(1, n - i + 1) if is_lyndon(symbols[i : i + k])) for i in range(n)]


def plain_runs(words: list, min_copies: int, min_length: int) -> set[tuple[int, int, int]]:
    """Every stretch with its smallest period that neither neighbour extends."""
    found = set()
    for period in range(1, len(words) // min_copies + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : start + length]
            smaller = any(stretch[:-p] == stretch[p:] for p in range(1, period))
            if length >= max(min_length, min_copies * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return found


def made_up_words(rng: random.Random, letters: int, size: int) -> list[int]:
    """Random symbols with repeated stretches in between."""
    out: list[int] = []
    while len(out) < size:
        part = [rng.randrange(letters) for _ in range(rng.randint(1, 5))]
        out += part * rng.choice([1, 1, 2, 4, 5])
    return out[:size]


@pytest.mark.parametrize("letters", [1, 2, 3, 8])
def test_groups_give_the_longest_lyndon_words(letters):
    rng = random.Random(letters)
    for size in [0, 1, 2, 3, *range(5, 45)]:
        symbols = made_up_words(rng, letters, size)
        lengths, rows = periodic_runs.lyndon_groups(symbols)
        assert lengths == longest_lyndon_words(symbols)
        for start, length, count in rows:
            assert symbols[start : start + length] * count == symbols[start : start + length * count]


@pytest.mark.parametrize("min_copies,min_length", [(2, 2), (3, 5), (4, 6)])
def test_runs_equal_their_definition(min_copies, min_length):
    rng = random.Random(min_copies)
    for size in [0, 1, 5, 6, *range(7, 90)]:
        for letters in (1, 2, 3, 6):
            words = made_up_words(rng, letters, size)
            text = " ".join(map(str, words)).encode()
            count, runs, collapsed = periodic_runs.text_runs(text, min_copies, min_length)
            expected = plain_runs(words, min_copies, min_length)
            assert count == size and set(runs) == expected and len(runs) == len(expected)
            dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert collapsed.decode().split() == [str(w) for i, w in enumerate(words) if i not in dropped]


def test_long_texts_of_few_words():
    words = np.array([0, 1, 0] * 60_000 + [2] * 50_000)
    text = b" ".join(b"abc"[w : w + 1] for w in words)
    _, runs, collapsed = periodic_runs.text_runs(text, 4, 6)
    assert runs == [(0, 180_000, 3), (180_000, 50_000, 1)] and collapsed == b"a b a c"


def test_odd_documents(documents, odd_documents):
    found = periodic_runs.periodic_runs(odd_documents, result_col="row")
    assert found.columns == [*odd_documents.columns, "row_"]
    rows = found.collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        assert r.row_.words == len((r.text or "").encode().split()) and r.row_.runs == []
        assert r.row_.collapsed.encode() == b" ".join((r.text or "").encode().split())
    text = "x y \x1fa b\tc " * 2 + "no no no no no no\x0bno"
    one = periodic_runs.periodic_runs(documents([(1, text)])).first().periodic
    assert one.words == 13 and [tuple(r) for r in one.runs] == [(6, 7, 1)] and one.collapsed.endswith("c no")
    assert periodic_runs.periodic_runs(odd_documents.limit(0)).count() == 0
