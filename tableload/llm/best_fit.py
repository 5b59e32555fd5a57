"""Packing of whole tokenized texts into few sequences, in one pass over the pieces.

Each text becomes its token ids followed by an end id.  Only a text longer than a
sequence is cut: from its end, into pieces that fill a sequence, so that its first
piece may be shorter.  The pieces are dealt into random groups of bounded size,
and each group is packed in one pass.  A fixed number of sequences
is open.  A bitset tells which amounts of free space they have: a piece goes where
it leaves the least, and when a new sequence is needed and none may be opened, the
fullest one closes.  A short window of pieces is looked at together, so that the
longest go first and the short ones fill what they leave.

Defined results: a null or empty text gives one piece, the end id.  Null and
repeated ids and repeated rows are packed like any others, once per row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.llm.packing import byte_pair_encoder
from tableload.llm.tables import stored

GROUP_PIECES = 20_000
OPEN_SEQUENCES = 1024
WINDOW = 1000
END_ID = 2
_PIECES = "array<struct<piece:int,start:bigint,ids:binary>>"


class OpenSequences:
    """At most ``limit`` open sequences of ``capacity`` tokens, found by their free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set while an open sequence has r tokens free
        self.open = self.made = 0

    def _take(self, room: int) -> int:
        sequence = self.with_room[room].pop()
        if not self.with_room[room]:
            self.rooms ^= 1 << room
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The number of the sequence that takes the next piece, and the piece's offset there."""
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.open == self.limit:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            room, sequence = self.capacity, self.made
            self.made += 1
        left = room - size
        if left:
            self.with_room[left].append(sequence)
            self.rooms |= 1 << left
            self.open += 1
        return sequence, self.capacity - room

    def place_all(self, sizes: np.ndarray) -> np.ndarray:
        """Sequence and offset of each piece in turn, the longest of every window first."""
        places = np.zeros((len(sizes), 2), np.int64)
        for start in range(0, len(sizes), WINDOW):
            for i in start + np.argsort(-sizes[start : start + WINDOW], kind="stable"):
                places[i] = self.place(int(sizes[i]))
        return places


def token_pieces(docs: DataFrame, vocabulary: str, *, id_col: str, text_col: str, length: int) -> DataFrame:
    """Every piece of every text: its number, its start in the text's ids, and its ids as little-endian 32-bit numbers."""
    with open(vocabulary, "rb") as file:  # under 1 MB; shipped with the tasks
        ranks = file.read()

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = byte_pair_encoder(ranks)
        for texts in batches:
            found = []
            for text in texts:
                ids = np.array([*encoder.encode(text or "", allowed_special="all"), END_ID], "<u4")
                first = len(ids) % length or length
                starts = [0, *range(first, len(ids), length)]
                ends = [*starts[1:], len(ids)]
                found.append([(n, a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(starts, ends))])
            yield pd.Series(found, dtype=object)

    pieces = F.pandas_udf(cut, _PIECES)
    return docs.select(F.col(id_col), F.inline(pieces(text_col)))


def pack_whole_texts(
    docs: DataFrame,
    *,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """One row per piece: the id, piece, start, ids, sequence_id and offset.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers.  The
    pieces of a sequence, joined by offset, are its tokens.  ``vocabulary`` is a
    file of byte-pair ranks; by default ``byte_bpe_50k.tiktoken`` in the folder
    that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, vocabulary, id_col=id_col, text_col=text_col, length=length)
    pieces = stored(pieces.toDF("id", "piece", "start", "ids").withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    names = [id_col, "piece", "start", "ids", "sequence_id", "offset"]

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("row")  # a task that runs again sees the same order
        sequences = OpenSequences(length, open_sequences)
        places = sequences.place_all(pc.binary_length(group["ids"]).to_numpy() // 4)
        first = key[0].as_py() << 32
        placed = [pa.array(places[:, 0] + first), pa.array(places[:, 1])]
        return pa.Table.from_arrays([*group.select(["id", "piece", "start", "ids"]).columns, *placed], names=names)

    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(
            pack,
            f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, piece int, start bigint, ids binary, "
            "sequence_id bigint, offset bigint",
        )
    )
