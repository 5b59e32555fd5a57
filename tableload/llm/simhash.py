"""Near-duplicate texts by SimHash fingerprints of 64 bits.

Two fingerprints are linked when they differ in at most ``max_bits`` bits.  To
find the links without comparing all pairs, each fingerprint is embedded as the
vector of its set bits per segment of two bits.  The Manhattan distance of two
such vectors never exceeds the number of differing bits, so it is a lower bound.

The embedding has one axis per segment, and its axes are grouped in blocks.  Two
vectors within a distance of ``max_bits`` differ in at most that many blocks, so
they meet in a cell of the grid spanned by some choice of the other blocks.
Inside a cell the Manhattan distance is checked first, then the exact bits.

Work is done on distinct fingerprints.  A cell is compared in bounded squares,
and each square returns links that join what it found, not every pair.

Defined results: null and empty texts, and texts of white space only, have the
fingerprint zero, which is linked like any other.  Repeated ids keep their rows;
null ids never become the id of a group that has another one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.llm.components import component_roots
from tableload.llm.tables import free_name, numbered, stored

BLOCKS = 6
SQUARE = 2048
_LOW_BITS = 0x5555555555555555
_SEED = 42


def text_fingerprint(text: str, size: int = 3) -> int:
    """The fingerprint, as a signed 64-bit number, over shingles of ``size`` words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), _SEED) for run in runs], ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: str | Column, size: int = 3) -> Column:
    """The SimHash fingerprint of a text column as a bigint."""
    return F.pandas_udf(
        lambda texts: pd.Series([text_fingerprint(t or "", size) for t in texts], dtype="int64"), "bigint"
    )(text)


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """Set bits per segment of two bits, each count in unary: 00, 01 or 11.

    The Manhattan distance of two embedded vectors is the number of differing
    bits of these codes.
    """
    low = np.uint64(_LOW_BITS)
    high = (bits >> np.uint64(1)) & low
    return ((bits & low) | high) | (((bits & low) & high) << np.uint64(1))


def grid_masks(max_bits: int, blocks: int = BLOCKS) -> list[int]:
    """One mask for each choice of ``blocks - max_bits`` blocks of segments."""
    edges = [2 * round(32 * i / blocks) for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, blocks - max_bits)]


def _links_within(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within ``max_bits`` between two lists, as few as needed."""
    nodes = np.unique(np.concatenate([left, right]))
    counts = segment_counts(nodes)
    parent = np.arange(len(nodes))
    inside_left, inside_right = np.isin(nodes, left), np.isin(nodes, right)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i in np.flatnonzero(inside_left):
        near = np.flatnonzero(inside_right & (np.bitwise_count(counts ^ counts[i]) <= max_bits))
        near = near[np.bitwise_count(nodes[near] ^ nodes[i]) <= max_bits]
        for j in near:
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((int(nodes[i].view(np.int64)), int(nodes[j].view(np.int64))))
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct ``bits`` within ``max_bits`` of each other."""
    embed = F.pandas_udf(
        lambda s: pd.Series(segment_counts(s.to_numpy("int64").view(np.uint64)).view(np.int64)), "bigint"
    )
    masks = np.array(grid_masks(max_bits, max(BLOCKS, max_bits + 1)), np.uint64).view(np.int64)
    counts = fingerprints.select("bits", embed("bits").alias("counts"))
    members = counts.select(
        "bits",
        F.explode(
            F.array(*(F.xxhash64(F.lit(k), F.col("counts").bitwiseAND(F.lit(int(m)))) for k, m in enumerate(masks)))
        ).alias("cell"),
    )
    shared = members.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / SQUARE).cast("int")
    side = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    squares = (
        members.join(shared, "cell")
        .select("cell", "bits", parts.alias("parts"))
        .select("cell", "bits", side.alias("side"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .groupBy("cell", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
        .agg(
            F.collect_list(F.when(F.col("side") == F.least("side", "other"), F.col("bits"))).alias("left"),
            F.collect_list(F.when(F.col("side") == F.greatest("side", "other"), F.col("bits"))).alias("right"),
        )
    )

    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"a": a, "b": b} for a, b in _links_within(x.view(np.uint64), y.view(np.uint64), max_bits)]
                for x, y in zip(left, right)
            ]
        )

    linked = F.pandas_udf(compare, "array<struct<a:bigint,b:bigint>>")
    return squares.select(F.inline(linked("left", "right")))


def fingerprint_groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """(bits, root) for every distinct value of column ``bits``; one root per connected group."""
    distinct = stored(rows.select("bits").distinct(), "fingerprints")
    roots = component_roots(fingerprint_links(distinct, max_bits))
    return distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", F.coalesce("root", "bits").alias("root")
    )


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row (id, fingerprint, component_id) per document.

    ``component_id`` is the smallest id that links lead to, the own id included.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, size).alias("bits")), "simhash")
    groups = fingerprint_groups(rows, max_bits)
    firsts = rows.groupBy("bits").agg(F.min("id").alias("first")).join(groups, "bits")
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = firsts.join(smallest, "root").select("bits", "component_id")
    return rows.join(classes, "bits").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def keep_one_per_group(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest id, then the first stored."""
    row = free_name(docs, "row")
    table = numbered(docs, row)
    rows = stored(
        table.select(
            fingerprint(text_col, size).alias("bits"),
            F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(row).alias("row")).alias("place"),
        ),
        "simhash",
    )
    groups = fingerprint_groups(rows, max_bits)
    kept = (
        rows.groupBy("bits").agg(F.min("place").alias("place"))
        .join(groups, "bits")
        .groupBy("root").agg(F.min("place").alias("place"))
        .select(F.col("place.row").alias(row))
    )
    return table.join(kept, row, "left_semi").select(docs.columns)
