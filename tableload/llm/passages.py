"""Repeated passages inside texts: every stretch of ``min_bytes`` bytes that stands earlier in the corpus.

Each such window of a text is named by its anchor, the shorter gram in it with the
least hash.  Equal windows have equal anchors, so a window whose anchor stands
nowhere else is not repeated.  Where an anchor stands earlier with the same bytes
around it, all its windows do too.  Only the windows of anchors that stand elsewhere
with other bytes around them, as near the ends of repeated passages, are compared one
by one.  Windows that touch or overlap form a passage.

Documents are read in blocks.  Each block sends its distinct anchors, and then the
windows left to compare, to buckets chosen by hash, at most once however often it
holds them.  Each bucket tells the blocks what stands in an earlier block.

Defined results: null and empty texts have no passage.  Ids must be integers; of
texts with the same id, or none, the one stored first counts as earlier.  A window
that overlaps its own first occurrence, as in a text of one repeated word, is no
repeat.  Passages hold whole characters.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.llm.tables import free_name, numbered, stored
from tableload.sources.storage import Folder
from tableload.workspace import new_folder

#: A random 64-bit number for each byte value.
BYTE_HASHES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)
PLACE_BITS = 7
PLACES = (1 << PLACE_BITS) - 1
BLOCK_BYTES = 4 * 1024 * 1024
BUCKET_BYTES = 16 * 1024 * 1024
NO_ID = np.iinfo(np.int64).min
NONE = np.zeros(0, np.int64)
ALONE, EARLIER, UNCLEAR = 0, 1, 2

_TEXTS = "block bigint, bucket int, lengths binary, text binary, digests binary, contexts binary, ids binary"
_WINDOWS = (
    "block bigint, bucket int, doc int, id bigint, known binary, runs binary, windows binary, inner binary, "
    "digests binary, ids binary"
)
WINDOW_COLUMNS = [column.split()[0] for column in _WINDOWS.split(", ")]


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two stretches taken together."""
    both = left * np.uint64(0x9E3779B97F4A7C15) + right
    both ^= both >> np.uint64(32)
    both *= np.uint64(0xD6E8FEB86659FD93)
    return both


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` bytes."""
    hashes, span = BYTE_HASHES[data], 1
    while span < size:
        step = min(span, size - span)
        hashes = joined(hashes[:-step], hashes[step:])
        span += step
    return hashes


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every run of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


@dataclass(frozen=True)
class Anchors:
    """The windows of a text and, for each run of them with the same anchor, the anchor.

    ``contexts`` are hashes of all bytes that the windows around an anchor can hold.
    """

    windows: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    digests: np.ndarray
    contexts: np.ndarray

    @staticmethod
    def of(raw: bytes, size: int) -> Anchors:
        data = np.frombuffer(raw, np.uint8)
        n = len(data) - size + 1
        if n <= 0:
            return Anchors(NONE.astype(np.uint64), NONE, NONE, NONE.astype(np.uint64), NONE.astype(np.uint32))
        width = min(size // 2, PLACES) + 1
        grams = gram_hashes(data, size - width + 1)
        windows = joined(grams[:n], grams[width - 1 :])
        at = np.arange(len(grams), dtype=np.uint64)
        least = sliding_least(grams & np.uint64(~PLACES & (1 << 64) - 1) | at & np.uint64(PLACES), width)
        places = (at[:n] + ((least - at[:n]) & np.uint64(PLACES))).astype(np.int64)
        starts = np.flatnonzero(np.diff(places, prepend=-1))
        places = places[starts]
        low, high = np.maximum(places - width + 1, 0), np.minimum(places + size, len(data))
        around = joined(windows[low], windows[high - size])
        around = joined(around, ((places - low) << 32 | (high - places)).astype(np.uint64))
        # The least hashes are small numbers; multiplied, they spread over all buckets.
        digests = (least[starts] >> np.uint64(PLACE_BITS)) * np.uint64(0x9E3779B97F4A7C15)
        return Anchors(windows, starts, places, digests, (around >> np.uint64(32)).astype(np.uint32))


def by_bucket(digests: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The parts of ascending digests that belong to each bucket."""
    edges = np.searchsorted(digests, np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64))
    edges = [0, *edges.tolist(), len(digests)]
    return ((k, slice(a, b)) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all their second ones and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def unpacked(raw: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(raw, np.uint8).reshape(size, -1).T.copy().view(kind).reshape(-1)


def distinct_pairs(digests: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct (digest, context) stands first, in ascending order, and each pair's place among them."""
    order = np.lexsort((contexts, digests))
    d, c = digests[order], contexts[order]
    new = np.append(True, (d[1:] != d[:-1]) | (c[1:] != c[:-1]))[: len(order)]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return order[new], place


class Block:
    """Some documents and the distinct anchors in them, by digest and context in ascending order."""

    def __init__(self, texts: list[tuple[int, bytes]], size: int) -> None:
        self.texts, self.size = texts, size
        self.anchors = [Anchors.of(raw, size) for _, raw in texts]
        self.keys = np.array([key for key, _ in texts], np.int64)
        self.document = np.repeat(np.arange(len(texts)), [len(a.digests) for a in self.anchors])
        self.digests = np.concatenate([a.digests for a in self.anchors])
        self.contexts = np.concatenate([a.contexts for a in self.anchors])
        self.first, self.place = distinct_pairs(self.digests, self.contexts)

    def rows(self, block: int, buckets: int) -> Iterator[pd.DataFrame]:
        digests, contexts = self.digests[self.first], self.contexts[self.first]
        ids = self.keys[self.document[self.first]]
        rows = [
            {
                "block": block, "bucket": k, "digests": digests[part].tobytes(),
                "contexts": contexts[part].tobytes(), "ids": packed(ids[part]),
            }
            for k, part in by_bucket(digests, buckets)
        ]
        lengths = np.array([len(raw) for _, raw in self.texts], np.int64)
        text = zlib.compress(b"".join(raw for _, raw in self.texts), 1)
        rows.append({"block": block, "lengths": packed(lengths), "text": text, "ids": packed(self.keys)})
        yield pd.DataFrame(rows, columns=["block", "bucket", "lengths", "text", "digests", "contexts", "ids"]).astype(
            {"bucket": "Int32"}
        )

    @staticmethod
    def read(row, size: int) -> Block:
        ends = np.cumsum(unpacked(row.lengths, np.int64)).tolist()
        text = zlib.decompress(row.text)
        return Block([(key, text[a:b]) for key, a, b in zip(unpacked(row.ids, np.int64).tolist(), [0, *ends], ends)], size)

    def overlapping(self) -> np.ndarray:
        """Whether each distinct anchor has two places so close that their windows overlap."""
        places = np.concatenate([a.places for a in self.anchors])
        order = np.argsort(self.place, kind="stable")
        here, after = order[:-1], order[1:]
        near = (self.place[here] == self.place[after]) & (self.document[here] == self.document[after])
        found = np.zeros(len(self.first), bool)
        found[self.place[here[near & (np.abs(places[after] - places[here]) < self.size)]]] = True
        return found

    def window_rows(self, block: int, buckets: int, states: np.ndarray, sources: np.ndarray) -> Iterator[pd.DataFrame]:
        """The windows known to be repeats, as (start, end, source), and those left to compare."""
        close, first = self.overlapping()[self.place], self.first[self.place]
        states, sources = states[self.place], sources[self.place]
        again = (states != EARLIER) & ~close & (first < np.arange(len(first)))
        sources = np.where(again, self.keys[self.document[first]], sources)
        known = again | (states == EARLIER)
        unclear = ~known & (close | (states == UNCLEAR))
        ends = np.cumsum([len(a.digests) for a in self.anchors])
        rows, left = [], []
        for n in np.unique(self.document[known | unclear]).tolist():
            (key, raw), anchors = self.texts[n], self.anchors[n]
            part = slice(ends[n] - len(anchors.digests), ends[n])
            stops = np.append(anchors.starts[1:], len(anchors.windows))
            spans = np.stack([anchors.starts, stops - 1 + self.size, sources[part]], axis=1)[known[part]]
            runs = np.stack([anchors.starts, stops], axis=1)[unclear[part]]
            left.append(anchors.windows[run_places(runs)])
            inner = (np.frombuffer(raw, np.uint8) & 0xC0) == 0x80
            rows.append(
                {
                    "block": block, "doc": n, "id": key, "known": np.array(merged_spans(spans), np.int64).tobytes(), "runs": runs.tobytes(),
                    "inner": np.packbits(inner).tobytes() if inner.any() else b"",
                }
            )
        if not rows:
            return
        digests, first, place = np.unique(np.concatenate(left), return_index=True, return_inverse=True)
        lengths = [len(windows) for windows in left]
        ids = np.repeat([row["id"] for row in rows], lengths)[first]
        for row, end, length in zip(rows, np.cumsum(lengths), lengths):
            row["windows"] = packed(place[end - length : end].astype(np.uint32))
        asks = [
            {"block": block, "bucket": k, "digests": digests[part].tobytes(), "ids": packed(ids[part])}
            for k, part in by_bucket(digests, buckets)
        ]
        yield pd.DataFrame(asks, columns=WINDOW_COLUMNS)
        yield pd.DataFrame(rows, columns=WINDOW_COLUMNS)


def run_places(runs: np.ndarray) -> np.ndarray:
    """Every place of some (start, stop) runs."""
    lengths = runs[:, 1] - runs[:, 0]
    return np.repeat(runs[:, 0] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def compare_anchors(asks: pd.DataFrame) -> pd.DataFrame:
    """For each block that asked a bucket, the state of its anchors and the ids of earlier documents with them."""
    asks = asks.sort_values("block")
    ends = np.cumsum([len(raw) // 8 for raw in asks["digests"]])
    digests = np.frombuffer(b"".join(asks["digests"]), np.uint64)
    contexts = np.frombuffer(b"".join(asks["contexts"]), np.uint32)
    ids = np.concatenate([unpacked(raw, np.int64) for raw in asks["ids"]])
    first, place = distinct_pairs(digests, contexts)
    same = np.diff(digests[first]) == 0
    elsewhere = np.append(same, False) | np.append(False, same)
    states = np.where(first[place] < np.arange(len(place)), EARLIER, np.where(elsewhere[place], UNCLEAR, ALONE)).astype(np.uint8)
    answers = []
    for block, start, end in zip(asks["block"], [0, *ends], ends):
        earlier = start + np.flatnonzero(states[start:end] == EARLIER)
        answers.append((block, states[start:end].tobytes(), packed(ids[first[place[earlier]]])))
    found = pd.DataFrame(answers, columns=["block", "states", "ids"])
    found.insert(1, "bucket", asks["bucket"].iloc[0])
    return found


def find_earlier(asks: pd.DataFrame) -> pd.DataFrame:
    """For each block that asked a bucket, the places of digests that an earlier block holds, and the ids there."""
    asks = asks.sort_values("block")
    digests = [np.frombuffer(raw, np.uint64) for raw in asks["digests"]]
    ids = np.concatenate([unpacked(raw, np.int64) for raw in asks["ids"]])
    _, first, place = np.unique(np.concatenate(digests), return_index=True, return_inverse=True)
    first = first[place]
    answers = []
    ends = np.cumsum([len(d) for d in digests])
    for block, end, asked in zip(asks["block"], ends, digests):
        start = end - len(asked)
        earlier = np.flatnonzero(first[start:end] < start)
        answers.append((block, len(asked), earlier.astype(np.uint32).tobytes(), ids[first[start + earlier]].tobytes()))
    found = pd.DataFrame(answers, columns=["block", "asked", "earlier", "ids"])
    found.insert(1, "bucket", asks["bucket"].iloc[0])
    return found


def merged_spans(spans: np.ndarray, inner: np.ndarray = NONE, size: int = 0) -> list[tuple[int, int, int]]:
    """(start, end, source) of the passages that (start, end, source) spans form, in whole characters.

    ``inner`` tells the bytes that continue a character; it is empty if there are none.
    """
    if not len(spans):
        return []
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    firsts = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    found = []
    for first, last in zip(firsts.tolist(), np.append(firsts[1:], len(spans)).tolist()):
        start, end = int(spans[first, 0]), int(reach[last - 1])
        while start < len(inner) and inner[start]:
            start += 1
        while end < len(inner) and inner[end]:
            end -= 1
        if end - start >= size:
            found.append((start, end, int(spans[first, 2])))
    return found


def repeated_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 128
) -> DataFrame:
    """One row (id, start_byte, end_byte, first_id) per passage that stands earlier in the corpus.

    The places are bytes of the UTF-8 text; ``first_id`` is a document that holds
    the passage's first ``min_bytes`` bytes earlier, which may be the same one.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = int(size // BUCKET_BYTES) + 1

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, texts, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for key, text in zip(batch["id"].astype(object), batch["text"]):
                raw = (text or "").encode("utf-8", "replace")
                if len(raw) >= min_bytes:
                    texts.append((NO_ID if pd.isna(key) else int(key), raw))
                    held += len(raw)
                if held >= BLOCK_BYTES:
                    yield from Block(texts, min_bytes).rows(number, n_buckets)
                    number, texts, held = number + 1, [], 0
        if texts:
            yield from Block(texts, min_bytes).rows(number, n_buckets)

    def windows(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("bucket")
        states = np.frombuffer(b"".join(answers["states"]), np.uint8)
        sources = np.zeros(len(states), np.int64)
        sources[states == EARLIER] = np.concatenate([unpacked(raw, np.int64) for raw in answers["ids"]])
        (row,) = texts.itertuples(index=False)
        rows = list(Block.read(row, min_bytes).window_rows(row.block, n_buckets, states, sources))
        return pd.concat(rows) if rows else pd.DataFrame(columns=WINDOW_COLUMNS)

    def passages(documents: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        documents, answers = documents.sort_values("doc"), answers.sort_values("bucket")
        begins = np.cumsum([0, *answers["asked"]])
        earlier = np.zeros(begins[-1], bool)
        source_ids = np.zeros(begins[-1], np.int64)
        for begin, raw, ids in zip(begins, answers["earlier"], answers["ids"]):
            at = begin + np.frombuffer(raw, np.uint32).astype(np.int64)
            earlier[at] = True
            source_ids[at] = np.frombuffer(ids, np.int64)
        first_doc, first_start = np.full(begins[-1], -1), np.zeros(begins[-1], np.int64)
        found = []
        for doc, key, known, runs, places, inner in documents[
            ["doc", "id", "known", "runs", "windows", "inner"]
        ].itertuples(index=False):
            starts = run_places(np.frombuffer(runs, np.int64).reshape(-1, 2))
            places = unpacked(places, np.uint32).astype(np.int64)
            distinct, first = np.unique(places, return_index=True)
            new = first_doc[distinct] < 0
            first_doc[distinct[new]], first_start[distinct[new]] = doc, starts[first[new]]
            source_ids[distinct[new & ~earlier[distinct]]] = key
            apart = (first_doc[places] != doc) | (starts - first_start[places] >= min_bytes)
            repeats = earlier[places] | apart
            spans = np.stack([starts, starts + min_bytes, source_ids[places]], axis=1)[repeats]
            spans = np.concatenate([np.frombuffer(known, np.int64).reshape(-1, 3), spans])
            if len(spans):
                inner = np.unpackbits(np.frombuffer(inner, np.uint8))
                found.extend((key, *passage) for passage in merged_spans(spans, inner, min_bytes))
        result = pd.DataFrame(found, columns=["id", "start_byte", "end_byte", "first_id"]).astype("Int64")
        return result.replace({"id": {NO_ID: pd.NA}, "first_id": {NO_ID: pd.NA}})

    used_up = new_folder(docs.sparkSession, "texts")
    texts = stored(source.mapInPandas(read, _TEXTS), "texts", used_up)
    states = (
        texts.where("bucket IS NOT NULL")
        .select("block", "bucket", "digests", "contexts", "ids")
        .groupBy("bucket")
        .applyInPandas(compare_anchors, "block bigint, bucket int, states binary, ids binary")
    )
    compared = stored(
        texts.where("bucket IS NULL")
        .select("block", "lengths", "text", "ids")
        .groupBy("block")
        .cogroup(states.groupBy("block"))
        .applyInPandas(windows, _WINDOWS),
        "windows",
    )
    Folder(docs.sparkSession, used_up).delete()  # everything after this reads the windows
    answers = (
        compared.where("bucket IS NOT NULL")
        .select("block", "bucket", "digests", "ids")
        .groupBy("bucket")
        .applyInPandas(find_earlier, "block bigint, bucket int, asked bigint, earlier binary, ids binary")
    )
    return (
        compared.where("bucket IS NULL")
        .select("block", "doc", "id", "known", "runs", "windows", "inner")
        .groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(passages, "id bigint, start_byte bigint, end_byte bigint, first_id bigint")
        .withColumnRenamed("id", id_col)
    )


def cut_bytes(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given byte spans of its UTF-8 form."""
    raw, kept, last = text.encode("utf-8", "replace"), [], 0
    for start, end in sorted(spans):
        kept.append(raw[last:start])
        last = end
    return b"".join([*kept, raw[last:]]).decode("utf-8")


def remove_repeated_passages(docs: DataFrame, *, text_col: str = "text", min_bytes: int = 128) -> DataFrame:
    """``docs`` with every repeated passage cut out of the text; its first occurrence stays."""
    row, spans = free_name(docs, "row"), free_name(docs, "spans")
    table = numbered(docs, row)
    found = repeated_passages(table, id_col=row, text_col=text_col, min_bytes=min_bytes)
    by_row = found.groupBy(row).agg(F.collect_list(F.struct("start_byte", "end_byte")).alias(spans))
    cut = F.pandas_udf(
        lambda texts, all_spans: pd.Series(
            [t if s is None else cut_bytes(t, [(x["start_byte"], x["end_byte"]) for x in s]) for t, s in zip(texts, all_spans)],
            dtype=object,
        ),
        "string",
    )
    return table.join(by_row, row, "left").select(
        *(cut(text_col, spans).alias(c) if c == text_col else F.col(c) for c in docs.columns)
    )
