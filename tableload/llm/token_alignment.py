"""Alignment of two tokenizers over the same texts.

A text is encoded by a byte-level vocabulary (a) and by a vocabulary of pieces (b).
Both cover the same bytes: a space and the text.  A byte offset where tokens of both
end is a shared cut.  The text is divided at a shared cut near its middle, found by
bisecting the ends of b for an end of a, then both halves are divided again.  What
has no shared cut inside is a group: the shortest stretch that both tokenize whole.
All texts of a lot are divided side by side, level by level.

The last two tokens of a group end together; they are linked.  The bytes of one end
with those of the other, so there are never more pairs to count than the tokens of
both vocabularies have ends, whatever the size of the corpus.

Defined results: null and empty texts have no tokens, and neither has a text that
one vocabulary does not give back byte for byte.  Repeated rows and ids keep one
result per row.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableload.llm.packing import byte_pair_encoder

LOT_BYTES = 1 << 18
GROUPS = "array<struct<a:array<int>,b:array<int>>>"


def near_middle(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each range of ``a_ends``, the place nearest its middle whose end is also in ``b_ends``; -1 if none is."""
    middle = (low + high) // 2
    cuts = np.full(len(low), -1)
    waiting, near, far = np.arange(len(low)), 0, 1
    while len(waiting):
        steps = np.arange(near, far)
        steps = np.stack([steps, -steps], axis=1).ravel()
        places = middle[waiting, None] + steps
        inside = (places >= low[waiting, None]) & (places < high[waiting, None])
        ends = a_ends[places[inside]]
        shared = np.zeros(places.shape, bool)
        shared[inside] = b_ends[np.searchsorted(b_ends, ends)] == ends
        found = shared.any(axis=1)
        cuts[waiting[found]] = places[found, shared[found].argmax(axis=1)]
        further = (middle[waiting] - far >= low[waiting]) | (middle[waiting] + far < high[waiting])
        waiting = waiting[further & ~found]
        near, far = far, 2 * far
    return cuts


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All places in ``a_ends`` whose end is also in ``b_ends``, ascending.

    Each text has the places from its start to its stop, and its last end is shared.
    """
    some = stops > starts
    found = [stops[some] - 1]
    low, high = starts[some], stops[some] - 1
    while len(low):
        cuts = near_middle(a_ends, b_ends, low, high)
        divided = cuts >= 0
        low, high, cuts = low[divided], high[divided], cuts[divided]
        found.append(cuts)
        low, high = np.stack([low, cuts + 1], axis=1).ravel(), np.stack([cuts, high], axis=1).ravel()
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


class TokenizerPair:
    """The two vocabularies: encoders, and every token's bytes."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece

        self.a = byte_pair_encoder(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_sizes = np.array([len(token) for token in self.a_bytes])
        self.b_sizes = np.array([len(token) for token in self.b_bytes])

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[bytes | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both token lists of every text; empty where a text has none."""
        decoded = [(text or b"").decode("utf-8", "replace") for text in texts]
        a_lists, b_lists = [], []
        for text, b in zip(decoded, self.b.encode(decoded, num_threads=1)):
            a = self.a.encode_ordinary(" " + text)
            whole = b" " + text.encode()
            same = text and whole == b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b])
            a_lists.append(np.array(a if same else [], np.int32))
            b_lists.append(np.array(b if same else [], np.int32))
        return a_lists, b_lists

    def align(self, texts: list[bytes | None]) -> pa.ListArray:
        """The groups of every text."""
        a_lists, b_lists = self.encode(texts)
        a, b = np.concatenate(a_lists), np.concatenate(b_lists)
        stops = np.cumsum([len(ids) for ids in a_lists])
        a_ends, b_ends = np.cumsum(self.a_sizes[a], dtype=np.int32), np.cumsum(self.b_sizes[b], dtype=np.int32)
        cuts = shared_cuts(a_ends, b_ends, np.concatenate([[0], stops[:-1]]), stops)
        b_cuts = np.searchsorted(b_ends, a_ends[cuts])

        def lists(places: np.ndarray, values) -> pa.ListArray:
            return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], places]), pa.int32()), values)

        groups = pa.StructArray.from_arrays([lists(cuts + 1, pa.array(a)), lists(b_cuts + 1, pa.array(b))], names=["a", "b"])
        return lists(np.searchsorted(cuts, stops), groups)


def written(groups: pa.ListArray) -> pa.StringArray:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: the ids of both vocabularies, group by group."""

    def joined(lists: pa.ListArray, values: pa.Array, separator: str) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, values), separator)

    sides = [joined(side, side.values.cast(pa.string()), ",") for side in groups.values.flatten()]
    return joined(groups, pc.binary_join_element_wise(*sides, "|"), ";")


def lots(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about LOT_BYTES bytes each, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text.as_buffer()) if text.is_valid else 0
        if size and size + length > LOT_BYTES:
            yield start, i
            start, size = i, 0
        size += length
    if len(texts):
        yield start, len(texts)


def align_tokens(
    docs: DataFrame,
    *,
    byte_vocabulary: str | None = None,
    piece_model: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    summary: Callable[[pa.ListArray], pa.StructArray] | None = None,
    summary_type: str = GROUPS,
) -> DataFrame:
    """Per text its id and its ``groups``: the token ids of both vocabularies between neighbouring shared cuts.

    A ``summary`` is taken of the groups where they are made, and returned in their
    place; for callers that do not need all ids, as these take more room than the text.
    ``byte_vocabulary`` is a file of byte-pair ranks and ``piece_model`` a file of
    sentence pieces; by default ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names.
    """
    files = []
    for path, name in ((byte_vocabulary, "byte_bpe_50k.tiktoken"), (piece_model, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:  # under 1 MB each
            files.append(file.read())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*files)
        for batch in batches:
            for start, stop in lots(batch[1]):
                groups = pair.align(batch[1][start:stop].to_pylist())
                groups = summary(groups) if summary else groups
                yield pa.RecordBatch.from_arrays([batch[0][start:stop], groups], names=[id_col, "groups"])

    texts = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    return texts.mapInArrow(align, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, groups {summary_type}")


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids ``a`` and ``b`` is linked, and whether no other ``a`` is linked to ``b`` more often.

    Pairs are bounded by the vocabularies; see the module notes.
    """
    counts = links.groupBy("a", "b").agg(F.count("*").alias("count"))
    most = F.max("count").over(Window.partitionBy("b"))
    return counts.withColumn("best", F.col("count") == most)
