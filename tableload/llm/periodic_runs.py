"""Periodic runs of words: stretches that repeat one sequence of words several times.

A run is a stretch whose words equal those ``period`` places on, with the smallest
such period, that no neighbouring word extends.  Runs are found by their Lyndon
roots.  The first phase of a grouping suffix sorter takes the greatest group of
equal factors, appends each row of them to the factor on its left, and goes on with
the next group.  When its turn comes, a factor is the longest Lyndon word at its
place, and factors of one group are equal, so rows of them are repeated roots.
Every run shows a root under the order of the words or under its reverse.  Common
extensions to both sides then give the run's ends.

Words are the parts of a text between ASCII white space.

Defined results: null, empty and blank texts have no words and no runs; their
collapsed text is empty.  Repeated rows and ids keep one result per row, and all
columns of the input stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.llm.tables import free_name

NARROWINGS = 4
RESULT = "struct<words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def lyndon_groups(symbols: list[int], copies: int = 1) -> tuple[list[int], list[tuple[int, int, int]]]:
    """The length of the longest Lyndon word at every place, and the rows of equal ones.

    ``symbols`` are numbers from 0; the text's end counts as less than all of
    them.  A row is (start, length of the word, number of words in it); those of
    fewer than ``copies`` words are left out.
    """
    length = [1] * len(symbols)
    ending = list(range(len(symbols)))  # the start of the factor that ends at a place, or -1
    group = list(symbols)
    members: list[list[int]] = [[] for _ in range(max(symbols, default=-1) + 1)]
    for place, symbol in enumerate(symbols):
        members[symbol].append(place)
    below = list(range(-1, len(members) - 1))  # groups in ascending order, as a linked list
    above = list(range(1, len(members) + 1))
    top = len(members) - 1
    if members:
        above[top] = -1
    rows = []
    while top >= 0:
        moves: dict[tuple[int, int], list[int]] = {}
        for start in members[top]:
            left = ending[start - 1] if start else -1
            if group[start] != top or (left >= 0 and group[left] == top):
                continue  # moved on to another group, or inside a row
            size, end = length[start], start + length[start]
            while end < len(symbols) and group[end] == top:
                end += size
            count = (end - start) // size
            if count >= copies:
                rows.append((start, size, count))
            ending[end - 1] = left
            if left >= 0:  # else nothing before it is less
                length[left] += end - start
                moves.setdefault((-count, group[left]), []).append(left)
        members[top] = []
        for (_, old), moved in sorted(moves.items()):  # more copies make a greater factor: its group lies higher
            new = len(members)
            members.append(moved)
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for place in moved:
                group[place] = new
        top = below[top]
    return length, rows


def common_length(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading elements are equal, looking at ever longer blocks."""
    longest, start, size = min(len(one), len(other)), 0, 16
    while start < longest:
        stop = min(start + size, longest)
        different = np.flatnonzero(one[start:stop] != other[start:stop])
        if len(different):
            return start + int(different[0])
        start, size = stop, 2 * size
    return longest


def runs_of(symbols: np.ndarray, min_copies: int, min_length: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_length`` symbols and ``min_copies`` periods."""
    found = set()
    for order in (symbols, symbols.max(initial=0) - symbols):
        # A run of n periods holds at least n - 1 whole roots, whichever rotation of the period they are.
        for start, period, count in lyndon_groups(order.tolist(), max(1, min_copies - 1))[1]:
            end = start + period * count
            end += common_length(symbols[end:], symbols[end - period :])
            first = start - common_length(symbols[:start][::-1], symbols[: start + period][::-1])
            if end - first >= max(min_length, min_copies * period):
                found.add((first, end - first, period))
    return found


def frequent_stretches(symbols: np.ndarray, min_copies: int, min_length: int) -> list[tuple[int, np.ndarray]]:
    """The stretches that can hold runs, with their starts: a word of a run occurs there once per period.

    Words that are too rare in a stretch end it.  Its parts are looked at again,
    a few times over, as words become rarer in shorter parts.
    """
    parts = [(0, symbols)]
    for _ in range(NARROWINGS):
        narrower = []
        for start, part in parts:
            rare = np.flatnonzero(np.bincount(part)[part] < min_copies)
            edges = np.concatenate([[-1], rare, [len(part)]])
            for i in np.flatnonzero(np.diff(edges) > min_length):
                inside = part[edges[i] + 1 : edges[i + 1]]
                if len(rare):
                    inside = np.unique(inside, return_inverse=True)[1]
                narrower.append((start + int(edges[i]) + 1, inside))
        parts = narrower
    return parts


def text_runs(text: bytes, min_copies: int, min_length: int) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """Number of words, runs by start and period, and the text without what repeats in them."""
    words = text.split()
    numbers: dict[bytes, int] = {}
    symbols = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    runs = []
    if len(numbers) <= len(words) - (min_copies - 1):  # else no word occurs often enough
        for first, part in frequent_stretches(symbols, min_copies, min_length):
            runs.extend((first + start, length, period) for start, length, period in runs_of(part, min_copies, min_length))
    runs.sort(key=lambda run: (run[0], run[2]))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return len(symbols), runs, b" ".join(words)


def periodic_runs(
    docs: DataFrame, *, text_col: str = "text", min_copies: int = 4, min_length: int = 6, result_col: str = "periodic"
) -> DataFrame:
    """Add a struct: the number of ``words``, the ``runs``, and the ``collapsed`` text.

    ``runs`` are (start, length, period), counted in words from 0 and sorted by
    start and period.  They have at least ``min_length`` words and ``min_copies``
    (2 or more) periods.  The collapsed text keeps of each run its first period,
    unless another run drops that, and joins the words by single spaces.  The
    struct's name gets underscores appended if the input has such a column.
    """
    if min_copies < 2:
        raise ValueError("min_copies must be at least 2")

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [text_runs(text or b"", min_copies, min_length) for text in texts]
            yield pd.DataFrame({
                "words": [n for n, _, _ in rows],
                "runs": pd.Series([runs for _, runs, _ in rows], dtype=object),
                "collapsed": [text.decode("utf-8", "replace") for _, _, text in rows],
            })

    found = F.pandas_udf(find, RESULT)(F.col(text_col).cast("binary"))
    return docs.withColumn(free_name(docs, result_col), found)
