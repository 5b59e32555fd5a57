"""Token alignment against a walk through both token lists, with the vocabularies' own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tableload.llm import jobs, token_alignment


def test_cuts_are_all_shared_ends():
    rng = random.Random(1)
    for density in (0.02, 0.3, 0.9):
        a_ends, b_ends, starts, stops, base = [], [], [], [], 0
        for size in [0, 1, 2, 3, 700, *(rng.randint(0, 60) for _ in range(60))]:
            starts.append(len(a_ends))
            if size:
                for ends in (a_ends, b_ends):
                    ends.extend([base + e for e in range(1, size) if rng.random() < density] + [base + size])
            stops.append(len(a_ends))
            base += size
        cuts = token_alignment.shared_cuts(*map(np.array, (a_ends, b_ends, starts, stops)))
        assert [a_ends[i] for i in cuts] == sorted(set(a_ends) & set(b_ends))


@pytest.fixture(scope="module")
def groups_of():
    """The groups of a text, found by walking through both token lists at once."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(n): n for n in printable}  # how byte-level vocabularies write bytes: the others follow from 256 on
    byte_of |= {chr(256 + i): n for i, n in enumerate(n for n in range(256) if n not in printable)}

    def groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        a_bytes = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b_ids for p in [b.id_to_piece(i)]]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            return []
        found, i, j, a_end, b_end = [([], [])], 0, 0, 0, 0
        while i < len(a_ids) or j < len(b_ids):
            if a_end <= b_end:
                a_end += len(a_bytes[i])
                found[-1][0].append(a_ids[i])
                i += 1
            else:
                b_end += len(b_bytes[j])
                found[-1][1].append(b_ids[j])
                j += 1
            if a_end == b_end:
                found.append(([], []))
        return found[:-1]

    return groups


TEXTS = [
    None, "", " ", "  two  spaces ", "<|endoftext|> <s> <0x41>", "▁ is a mark", "tabs\tand\r\nlines\n\n", "\x00",
    "Fluß, naïveté and ภาษาไทย \U0001f469‍\U0001f680", "x" * 3000, "antidisestablishmentarianism " * 400,
]


def test_groups_of_odd_texts(documents, groups_of):
    docs = documents([(None if i == 5 else i, text) for i, text in enumerate([*TEXTS, TEXTS[3]])])
    found = token_alignment.align_tokens(docs)
    assert found.columns == ["doc_id", "groups"]
    got = sorted(repr((r.doc_id, [(list(g.a), list(g.b)) for g in r.groups])) for r in found.collect())
    expected = [(r.doc_id, groups_of(r.text)) for r in docs.collect()]
    assert got == sorted(map(repr, expected))
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0


def test_the_job_counts_links_over_all_documents(spark, sf0001, groups_of):
    found = jobs.tokenizer_alignment(spark, sf0001)
    assert [t for _, t in found.dtypes] == ["bigint"] * 7 + ["string"]
    groups = {r.doc_id: groups_of(r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    counts = Counter((a[-1], b[-1]) for found_groups in groups.values() for a, b in found_groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = set()
    for key, parts in groups.items():
        links = [(a[-1], b[-1]) for a, b in parts]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in parts)
        expected.add((
            key, sum(len(a) for a, _ in parts), sum(len(b) for _, b in parts), len(parts), len(links),
            sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(text.encode()).hexdigest() if parts else "",
        ))
    rows = found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    ).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
