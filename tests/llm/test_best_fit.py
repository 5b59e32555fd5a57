"""Whole texts packed by best fit: every token once, sequences without gaps, cuts only in long texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tableload.llm import best_fit, jobs


def plain_place(sizes: list[int], capacity: int, limit: int) -> list[tuple[int, int]]:
    """Best fit over a plain list of the open sequences."""
    free, places, made = {}, [], 0
    for size in sizes:
        fits = [(room, number) for number, room in free.items() if room >= size]
        if fits:
            room = min(fits)[0]
            number = max(n for r, n in fits if r == room)
        else:
            if len(free) == limit:
                fullest = min(free.values())
                del free[max(n for n, r in free.items() if r == fullest)]
            number, room, made = made, capacity, made + 1
        places.append((room, capacity - room))
        free.pop(number, None)
        if room > size:
            free[number] = room - size
    return places


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_each_piece_goes_where_it_leaves_least(limit):
    rng = random.Random(limit)
    sizes = [rng.randint(1, 40) for _ in range(600)]
    sequences = best_fit.OpenSequences(40, limit)
    placed = [sequences.place(size) for size in sizes]
    assert [(40 - offset, offset) for _, offset in placed] == plain_place(sizes, 40, limit)
    assert sequences.open <= limit


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_sequences_hold_every_text(odd_documents, tokenizer):
    rows = best_fit.pack_whole_texts(odd_documents, length=128).collect()
    sequences, texts = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
        texts.setdefault(r.doc_id, []).append((r.piece, r.start, ids))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 128
    expected = {}
    for r in odd_documents.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, best_fit.END_ID]
        first = len(ids) % 128 or 128
        cuts = [0, *range(first, len(ids), 128)]
        expected.setdefault(r.doc_id, []).extend((n, a, ids[a:b]) for n, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(ids)])))
    assert {k: sorted(v) for k, v in texts.items()} == {k: sorted(v) for k, v in expected.items()}


def test_no_documents(odd_documents):
    assert best_fit.pack_whole_texts(odd_documents.limit(0)).count() == 0


def test_the_job_leaves_little_padding(spark, sf001, tokenizer):
    import zlib

    found = jobs.whole_text_sequences(spark, sf001)
    assert dict(found.dtypes) == {
        "doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint",
        "sequence_id": "bigint", "offset": "bigint",
    }
    rows = found.collect()
    tokens = sum(r.length for r in rows)
    assert len({r.sequence_id for r in rows}) <= 1.01 * tokens / 1024 + 1
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in rows[::50]:
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
