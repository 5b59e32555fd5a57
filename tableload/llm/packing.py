"""Packing of tokenized texts into sequences of fixed length with little padding.

Each text becomes its token ids followed by an end id, and is cut into pieces no
longer than a sequence.  The pieces are dealt into random groups of bounded size.
Within a group they are packed first-fit decreasing: from the longest to the
shortest, each goes into the first sequence with room for it, found in a
tournament tree over the room left.

Defined results: a null text counts as empty and gives one piece, the end id.
Repeated ids and rows are packed once per row.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.llm.tables import stored

GROUP_PIECES = 20_000
END_ID = 0
SPECIAL = {"<|endoftext|>": 50256}
#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = "array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>"


def byte_pair_encoder(ranks: bytes):
    """An encoder from the lines of a rank file: a token in base 64 and its id."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each size, the number of its bin and its offset there."""
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # room[1] is the largest room left, room[leaves + k] that of bin k
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def token_pieces(docs: DataFrame, vocabulary: str, *, id_col: str, text_col: str, length: int) -> DataFrame:
    """Every piece of every text: its place, a checksum of its ids and its text's token count."""
    with open(vocabulary, "rb") as file:  # under 1 MB; shipped with the tasks
        ranks = file.read()

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = byte_pair_encoder(ranks)
        for texts in batches:
            found = []
            for text in texts:
                ids = np.array([*encoder.encode(text or "", allowed_special="all"), END_ID], "<u4")
                found.append(
                    [
                        (start, min(length, len(ids) - start), zlib.crc32(ids[start : start + length]), len(ids))
                        for start in range(0, len(ids), length)
                    ]
                )
            yield pd.Series(found, dtype=object)

    pieces = F.pandas_udf(cut, _PIECES)
    return docs.select(F.col(id_col), F.inline(pieces(text_col)))


def pack_sequences(
    docs: DataFrame,
    *,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
) -> DataFrame:
    """One row per piece: the id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    ``vocabulary`` is a file of byte-pair ranks; by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, vocabulary, id_col=id_col, text_col=text_col, length=length)
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        return group.assign(sequence_id=group["group"] * 2**32 + bins, offset=offsets).drop(columns=["group", "piece"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(
            pack,
            f"`{id_col}` {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
            "sequence_id bigint, offset bigint",
        )
    )
