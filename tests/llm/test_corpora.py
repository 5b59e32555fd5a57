"""Sharding, packing, language-model scores and the pipeline."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from tableload.llm import language_model, packing, sharding

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_shards_fit_their_limit(documents, odd_documents, prose):
    rows = [(k, prose(k, 20 + k % 40)) for k in range(300)] + [(7, prose(7, 27))] * 60 + [(None, "x" * 50)] * 40 + [(999, "y" * 9000)]
    found = sharding.assign_shards(documents(rows), max_bytes=4000).collect()
    assert Counter(r.doc_id for r in found) == Counter(key for key, _ in rows)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    for members in shards.values():
        total = sum(r.n_bytes for r in members)
        assert {r.shard_bytes for r in members} == {total}
        assert total <= 4000 or [r.doc_id for r in members] == [999]
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name, members in shards.items():  # a shard is only split when it has to be
        both = [r for r in found if r.shard.startswith(name[:-1])]
        assert not name or sum(r.n_bytes for r in both) > 4000
    assert sharding.assign_shards(odd_documents.limit(0)).count() == 0
    assert sharding.assign_shards(odd_documents).count() == 9


def test_written_shards_hold_all_columns(documents, prose, scratch):
    docs = documents([(k, prose(k, 30)) for k in range(50)])
    table = sharding.write_shards(docs, scratch, max_bytes=2000)
    assert table.columns == [*docs.columns, "shard"]
    assert sorted(table.select(docs.columns).collect(), key=lambda r: r.doc_id) == docs.orderBy("doc_id").collect()
    assert table.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("n")).where("n > 2000").isEmpty()


@needs_tokenizer
def test_packed_pieces_restore_every_text(documents, odd_documents, prose):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = odd_documents.union(documents([(100 + k, prose(k, 5 + 7 * k)) for k in range(60)]))
    pieces = packing.pack_sequences(docs).collect()
    expected = Counter()
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 1024):
            part = np.array(ids[start : start + 1024], "<u4")
            expected[(row.doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids))] += 1
    assert Counter((p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces) == expected
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack_sequences(docs.limit(0)).count() == 0


def test_first_fit_decreasing_equals_a_plain_search():
    rng = np.random.default_rng(4)
    for n in (1, 2, 7, 200):
        sizes = rng.integers(1, 101, n)
        room, expected = [], {}
        for i in np.argsort(-sizes, kind="stable"):
            k = next((k for k, left in enumerate(room) if left >= sizes[i]), len(room))
            room[k:k] = [100] if k == len(room) else []
            expected[i] = (k, 100 - room[k])
            room[k] -= sizes[i]
        bins, offsets = packing.first_fit_decreasing(sizes, 100)
        assert {i: (bins[i], offsets[i]) for i in range(n)} == expected


def test_base_scores_and_gain_of_the_model(documents, odd_documents, prose, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 8000)
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 1500)
    rows = [(k, prose(k, 100)) for k in range(80)]
    docs = odd_documents.where("doc_id <> 5 OR doc_id IS NULL").union(documents(rows))
    found = language_model.score_texts(docs, F.col("doc_id") % 10 == 0).collect()
    all_rows = [(r.doc_id, (r.text or "").encode().lower().split() + [b""]) for r in docs.collect()]
    counts = Counter(w for key, words in all_rows if key is None or key % 10 for w in words)
    total, distinct = sum(counts.values()), len(counts)

    def base(words):
        return sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)

    expected = Counter((key, key is not None and key % 10 == 0, len(w), sum(x in counts for x in w), total, round(base(w), 6)) for key, w in all_rows)
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    held = [r for r in found if r.held_out]
    assert all(r.score < 0 for r in found) and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_model_without_training_texts(odd_documents):
    scores = language_model.score_texts(odd_documents, F.lit(True)).collect()
    assert len(scores) == 9 and all(r.score == 0 and r.train_tokens == 0 for r in scores)
    assert language_model.score_texts(odd_documents.limit(0), F.lit(False)).count() == 0


def test_model_probabilities_sum_to_one():
    """Over all known words and the event of a new one, in each context."""
    names = np.array([32, 64, 101], np.uint64)  # the first two have the same ending
    counts = np.array([[9, 0, 3], [4, 1, 0], [1, 30, 1], [0, 2, 7], [500, 1, 64], [0, 0, 0]])
    asks = {
        "block": 0, "bucket": 0, "words": language_model.packed(np.repeat(np.arange(6), 3), np.uint64),
        "names": language_model.packed(names, np.uint64),
        "contexts": language_model.dumped(np.tile(np.arange(3), 6).astype(np.uint32)),
        "counts": language_model.dumped(counts.ravel().astype(np.uint32)),
    }
    (row,) = language_model.merge_bucket(pd.DataFrame([asks])).itertuples()
    parent = language_model.loaded(row.pair_parents, np.uint32)
    pairs = counts.ravel(), np.tile(np.arange(3), 6), parent

    seated = language_model.Restaurants(row.bucket, row.n_words, row.seated)
    for _ in range(4):
        for customers, tables in (
            (seated.customers, seated.tables),
            (seated.parent_customers(), seated.parent_tables),
        ):
            assert (tables <= customers).all() and (tables[customers > 0] >= 1).all()
        customers, tables = counts.sum(axis=0), (counts == 1).sum(axis=0) + seated.context_tables()
        weights = language_model.seating_weights(customers, tables, 0.5)
        totals = language_model.Totals.of(seated.sums(), weights).among(customers, tables)
        p = seated.probabilities(totals, *pairs)
        assert (p > 0).all() and np.allclose(p.reshape(6, 3).sum(axis=0), 1)
        seated.reseat(totals)


def test_log_gamma():
    for x in (1e-3, 0.5, 1.0, 7.25, 1e3, 1e12):
        assert math.isclose(language_model.log_gamma(x), math.lgamma(x), rel_tol=1e-9, abs_tol=1e-9)


def test_context_tells_the_word_before(documents):
    """The same words in an order that was learnt are likelier than in another one."""
    rows = [(k, "red fox blue sky green tree " * 20) for k in range(1, 9)]
    tests = [(10, "red fox blue sky green tree"), (20, "fox red sky blue tree green")]
    docs = documents(rows + tests)
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 10 == 0).collect()}
    assert scores[10] > scores[20] + 3


def test_every_word_is_a_context_of_its_own(documents, monkeypatch):
    """Also two words whose last letters and last hash bits are the same."""
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 200)
    alike = defaultdict(list)
    for word in (f"w{k}a" for k in range(4000)):
        alike[xxhash.xxh3_64_intdigest(word.encode()) & 0x7FF].append(word)
    one, other = max(alike.values(), key=len)[:2]
    rows = [(k, f"{one} fox {other} sky " * 20) for k in range(1, 9)]
    docs = documents([*rows, (10, f"{one} fox " * 5), (20, f"{one} sky " * 5)])
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 10 == 0).collect()}
    assert scores[10] > scores[20] + 3


@needs_tokenizer
def test_pipeline_keeps_clean_documents(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sf0001).cache()
        assert result.columns == columns and 0 < result.count() <= docs.count()
        assert stage(spark, docs.limit(0), sf0001).count() == 0
        docs = result
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}
