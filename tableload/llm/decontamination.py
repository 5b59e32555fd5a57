"""Benchmark items that stand in training texts, by BM25 search and an exact check.

The benchmark items are indexed: for each word, the items that hold it with the
word's BM25 weight there, divided by the item's own total, so an item found whole
scores 1.  Every passage of every text is a query.  Passages overlap and are
twice as long as the longest item, so each copy lies whole within one of them.

A passage is answered with block-max WAND.  First the largest weights of its
words are summed: below the threshold no item can qualify.  Then the sums of the
largest weights per block of items leave out whole blocks, and only postings of
the remaining blocks are scored.  Each item found is verified: both its question
and its answer must have enough of their five-word shingles in the passage.

Defined results: null and empty texts and items match nothing; repeated items are
reported each; an empty benchmark leaves all texts clean.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.llm.tables import free_name
from tableload.llm.words import plain_words, shingles

K1, B = 1.2, 0.75
BLOCK = 4
ITEMS_PER_INDEX = 1024
MATCH_TYPE = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last line, or else its last sentence, is the answer; a single sentence is both."""
    text = text.strip()
    lines = text.rsplit("\n", 1)
    if len(lines) < 2:
        lines = re.split(r"(?<=[.?!])\s+(?=\S+[^.?!]*[.?!]*$)", text, maxsplit=1)
    return (lines[0], lines[-1])


@dataclass(frozen=True)
class ItemIndex:
    """An inverted index of at most ``ITEMS_PER_INDEX`` items."""

    item_ids: list[int]
    parts: list[tuple[set, set]]
    longest: int
    vocabulary: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    word_max: np.ndarray
    block_max: np.ndarray

    @staticmethod
    def build(rows: list[tuple[int, str]], shingle: int) -> ItemIndex | None:
        rows = [(key, text, words) for key, text in rows if text and (words := plain_words(text))]
        if not rows:
            return None
        lengths = np.array([len(words) for _, _, words in rows], float)
        vocabulary: dict[bytes, int] = {}
        postings: list[list[tuple[int, int]]] = []
        for item, (_, _, words) in enumerate(rows):
            for word, n in Counter(words).items():
                if vocabulary.setdefault(word, len(postings)) == len(postings):
                    postings.append([])
                postings[vocabulary[word]].append((item, n))
        held = np.array([len(p) for p in postings])
        word = np.repeat(np.arange(len(postings)), held)
        items, n = np.array([entry for p in postings for entry in p]).T
        rarity = np.log1p((len(rows) - held + 0.5) / (held + 0.5))
        saturation = n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[items] / lengths.mean()))
        weights = rarity[word] * saturation
        weights /= np.bincount(items, weights)[items]
        block_max = np.zeros((len(postings), -(-len(rows) // BLOCK)), np.float32)
        np.maximum.at(block_max, (word, items // BLOCK), weights)
        parts = [
            tuple(shingles(plain_words(part), shingle) for part in question_and_answer(text)) for _, text, _ in rows
        ]
        return ItemIndex(
            [key for key, _, _ in rows], parts, int(lengths.max()), vocabulary,
            np.concatenate([[0], np.cumsum(held)]), items, weights, block_max.max(axis=1), block_max,
        )

    def search(self, words: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Items whose weights over the distinct ``words`` sum up to ``threshold`` or more."""
        blocks = self.block_max[words].sum(axis=0) >= threshold
        if not blocks.any():
            return []
        held = self.starts[words + 1] - self.starts[words]
        at = np.arange(held.sum()) + np.repeat(self.starts[words] - np.cumsum(held) + held, held)
        at = at[blocks[self.items[at] // BLOCK]]
        scores = np.bincount(self.items[at], self.weights[at])
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= threshold)]

    def matches(self, text: str, threshold: float, overlap: float, shingle: int) -> list[dict]:
        """The verified items in ``text``, each with its best passage's figures."""
        words = plain_words(text)
        known = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        sums = np.concatenate([[0.0], np.cumsum(np.where(known >= 0, self.word_max[known], 0.0))])
        starts = np.arange(0, max(1, len(words) - self.longest), self.longest)
        ends = np.minimum(starts + 2 * self.longest, len(words))
        best: dict[int, dict] = {}
        slack = 1e-6  # the block maxima are rounded
        for k in np.flatnonzero(sums[ends] - sums[starts] >= threshold - slack):
            passage = known[starts[k] : ends[k]]
            distinct = np.unique(passage[passage >= 0])
            if self.word_max[distinct].sum() < threshold - slack:
                continue
            for item, score in self.search(distinct, threshold - slack):
                present = shingles_present(words[starts[k] : ends[k]], self.parts[item], shingle)
                if min(present) >= overlap and score > best.get(item, {"score": 0.0})["score"]:
                    best[item] = {
                        "item_id": self.item_ids[item],
                        "score": score,
                        "question_overlap": present[0],
                        "answer_overlap": present[1],
                    }
        return list(best.values())


def shingles_present(words: list[bytes], parts: tuple[set, set], size: int) -> tuple[float, ...]:
    """For each part, the share of its shingles that stand in ``words``."""
    by_size: dict[int, set] = {}
    shares = []
    for part in parts:
        n = len(next(iter(part))) if part else size
        if n not in by_size:
            by_size[n] = shingles(words, n)
        shares.append(len(part & by_size[n]) / len(part) if part else 1.0)
    return tuple(shares)


def benchmark_indexes(
    benchmark: DataFrame, *, item_col: str = "item_id", text_col: str = "text", shingle: int = 5
) -> list[ItemIndex]:
    """Index the items in groups of bounded size, so that each index fits in any task."""
    items = benchmark.select(F.col(item_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    groups = -(-items.count() * 5 // (4 * ITEMS_PER_INDEX)) or 1
    group = F.pmod(F.xxhash64("id", "text"), F.lit(groups))
    found = (
        ItemIndex.build([tuple(r) for r in items.where(group == k).orderBy("id").collect()], shingle)
        for k in range(groups)
    )
    return [index for index in found if index]


def benchmark_matches(
    text: str | Column, indexes: list[ItemIndex], *, threshold: float = 0.5, overlap: float = 0.8, shingle: int = 5
) -> Column:
    """An array of the benchmark items found in a text column; empty for clean texts."""
    found = [
        F.pandas_udf(
            lambda texts, index=index: pd.Series(
                [index.matches(t, threshold, overlap, shingle) if t else [] for t in texts], dtype=object
            ),
            MATCH_TYPE,
        )(text)
        for index in indexes
    ]
    return F.concat(*found) if found else F.array().cast(MATCH_TYPE)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per text and benchmark item found in it, with the BM25 score and both overlaps."""
    matches = benchmark_matches(F.col(text_col), benchmark_indexes(benchmark))
    return docs.select(F.col(id_col), F.inline(matches))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that hold a benchmark item."""
    found = free_name(docs, "found")
    matches = benchmark_matches(F.col(text_col), benchmark_indexes(benchmark))
    return docs.withColumn(found, F.size(matches)).where(F.col(found) == 0).drop(found)
