"""Near-duplicate groups, repeated lines and repeated passages, against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tableload.llm import line_windows, passages, simhash
from tableload.llm.components import component_roots


def reference_fingerprint(text: str | None) -> int:
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reference_groups(rows: list[tuple[int, int]], max_bits: int) -> dict[int, int]:
    """Smallest id reachable from each id, by comparing all pairs."""
    group = {key: key for key, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, x in rows:
            for b, y in rows:
                if (x ^ y).bit_count() <= max_bits and group[b] < group[a]:
                    group[a] = group[b]
                    changed = True
    return group


def test_groups_equal_all_pairs(documents, prose):
    rng = random.Random(5)
    rows = []
    for base in range(12):
        words = prose(base, 150).split(" ")
        for copy in range(5):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = "other"
            rows.append((len(rows), " ".join(changed)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, "one"), (len(rows) + 3, "ONE")]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    prints = [(key, reference_fingerprint(text)) for key, text in rows]
    assert {k: r.fingerprint for k, r in found.items()} == {k: f"{x:016x}" for k, x in prints}
    expected = reference_groups(prints, 3)
    assert {k: r.component_id for k, r in found.items()} == expected
    assert len(set(expected.values())) < len(rows) - 10


def test_dense_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SQUARE", 16)
    rng = random.Random(8)
    prints = {0}
    while len(prints) < 150:
        base = rng.choice([0, (1 << 63) | 12345, rng.getrandbits(64)])
        for _ in range(rng.randint(0, 5)):
            base ^= 1 << rng.randrange(64)
        prints.add(base)
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    groups = simhash.fingerprint_groups(spark.createDataFrame([(x,) for x in signed], "bits bigint"), 3).collect()
    rows = [(s, s & (2**64 - 1)) for s in signed]
    assert {r.bits: r.root for r in groups} == reference_groups(rows, 3)


@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=3))
@settings(max_examples=200, deadline=None)
def test_close_fingerprints_share_a_cell(bits, flipped):
    other = bits
    for b in flipped:
        other ^= 1 << b
    codes = simhash.segment_counts(np.array([bits, other], np.uint64))
    distance = int(codes[0] ^ codes[1]).bit_count()
    assert distance <= len(flipped)
    assert any(int(codes[0]) & m == int(codes[1]) & m for m in simhash.grid_masks(3))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (102, 101), (7, 7)]
    found = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100, 102: 100}
    assert component_roots(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_one_of_each_group_stays(documents, odd_documents, prose):
    rows = [(9, prose(1, 80)), (3, prose(1, 80)), (None, prose(1, 80)), (3, prose(1, 80)), (5, prose(2, 80))]
    kept = simhash.keep_one_per_group(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5]
    odd = simhash.keep_one_per_group(odd_documents).collect()
    assert sorted(r.doc_id for r in odd) == [1, 4, 4, 5, 6]
    assert simhash.keep_one_per_group(odd_documents.limit(0)).count() == 0
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def reference_lines(rows: list[tuple[int, str]], size: int) -> dict[int, str]:
    seen, result = set(), {}
    for key, text in rows:
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        cut = set()
        for k in range(len(full) - size + 1):
            window = tuple(lines[i] for i in full[k : k + size])
            if window in seen:
                cut.update(full[k : k + size])
            seen.add(window)
        result[key] = "\n".join(line for i, line in enumerate(lines) if i not in cut)
    return result


def test_line_windows_equal_brute_force(documents):
    rng = random.Random(2)
    rows = [(k, "\n".join(rng.choice(["a", "b", "", "c d", "e"]) for _ in range(rng.randint(0, 14)))) for k in range(60)]
    rows.append((60, "x\nx\nx\nx\nx"))
    shuffled = rng.sample(rows, len(rows))
    found = line_windows.remove_repeated_lines(documents(shuffled), count_col="cut").collect()
    expected = reference_lines(rows, 3)
    assert {r.doc_id: r.text for r in found} == expected
    texts = dict(rows)
    for r in found:
        before = [line for line in texts[r.doc_id].split("\n") if line.strip()]
        after = [line for line in r.text.split("\n") if line.strip()]
        assert len(before) - len(after) == r.cut


def test_line_windows_on_odd_rows(odd_documents):
    found = line_windows.remove_repeated_lines(odd_documents)
    assert found.columns == odd_documents.columns and found.count() == odd_documents.count()
    by_id = defaultdict(list)
    for r in found.collect():
        by_id[r.doc_id].append(r.text)
    assert by_id[1] == [None] and by_id[2] == [""] and by_id[3] == [" \n\t \n"]
    assert by_id[None] == [""]  # a text with an id counts as earlier
    assert sorted(map(bool, by_id[4])) == [False, True, True]
    assert line_windows.remove_repeated_lines(odd_documents.limit(0)).count() == 0


def test_anchors_resist_insertions(prose):
    text = prose(4, 2000)
    raw, longer = text.encode(), ("ünd " + text[:3000] + "inserted" + text[3000:]).encode()

    def anchors(data: bytes) -> set[int]:
        found = passages.Anchors.of(data, 128)
        assert len(found.windows) == len(data) - 127 and found.starts[0] == 0
        assert max(np.diff(found.starts)) <= 65
        return set(found.digests.tolist())

    assert len(anchors(raw) - anchors(longer)) <= 4
    assert len(passages.Anchors.of(b"", 128).digests) == 0


def reference_passages(rows: list[tuple[int, str]], size: int) -> set[tuple[int, int, int]]:
    """Every run of bytes covered by windows that stand earlier, in whole characters."""
    first, found = {}, set()
    for key, text in rows:
        raw = text.encode()
        covered = [False] * len(raw)
        for i in range(len(raw) - size + 1):
            source, at = first.setdefault(raw[i : i + size], (key, i))
            if source != key or i - at >= size:
                covered[i : i + size] = [True] * size
        edges = [i for i in range(len(raw) + 1) if (i > 0 and covered[i - 1]) != (i < len(raw) and covered[i])]
        for a, b in zip(edges[::2], edges[1::2]):
            while raw[a] & 0xC0 == 0x80:
                a += 1
            while b < len(raw) and raw[b] & 0xC0 == 0x80:
                b -= 1
            if b - a >= size:
                found.add((key, a, b))
    return found


def test_repeated_passages_equal_brute_force(documents, prose, monkeypatch):
    """Made-up texts with passages just over the least length, one repeated word, and near copies."""
    monkeypatch.setattr(passages, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 30_000)
    rng = random.Random(6)
    texts = [prose(k, 60) for k in range(60)]
    for k in range(100):
        raw = prose(100 + k % 70, 60)
        start, length = rng.randrange(20), rng.randint(120, 150)
        texts.append(prose(300 + k, 10) + raw[start : start + length] + prose(500 + k, 10))
    texts += ["junk " * 90, "x" + "junk " * 40, "a" * 300, "漢字かな交じり文" * 3 + prose(7, 60), "字" + prose(7, 60)]
    for k in range(20):
        words = prose(k % 3, 60).split(" ")
        words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    texts.append("".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(200)))
    texts.append("é" + texts[-1][30:90] + "é")
    rows = list(enumerate(texts))
    found = passages.repeated_passages(documents(rows).coalesce(1)).collect()
    expected = reference_passages(rows, 128)
    assert len(expected) > 50
    assert sorted((r.doc_id, r.start_byte, r.end_byte) for r in found) == sorted(expected)
    for r in found:
        assert texts[r.doc_id].encode()[r.start_byte : r.end_byte][:128] in texts[r.first_id].encode()


def test_repeated_passages_are_found_once(documents, prose):
    shared = prose(50, 60)
    rows = [(k, prose(k, 100)) for k in range(8)]
    rows[2] = (2, prose(2, 50) + shared + prose(22, 50))
    rows[5] = (5, "short start. " + shared + prose(55, 50))
    rows[6] = (6, shared + prose(66, 50) + shared)
    found = passages.repeated_passages(documents(rows).coalesce(1)).collect()
    by_doc = defaultdict(list)
    texts = dict(rows)
    for r in found:
        by_doc[r.doc_id].append(r)
        repeated = texts[r.doc_id].encode()[r.start_byte : r.end_byte]
        assert repeated in texts[r.first_id].encode()
    assert {k: len(v) for k, v in by_doc.items()} == {5: 1, 6: 2}
    assert all(r.end_byte - r.start_byte > 0.6 * len(shared.encode()) for r in found)


def test_repeated_passages_leave_the_first_copy(odd_documents):
    cut = passages.remove_repeated_passages(odd_documents)
    assert cut.columns == odd_documents.columns
    texts = [(r.doc_id, r.text) for r in cut.collect()]
    assert len(texts) == 9 and (1, None) in texts and (2, "") in texts
    assert sum(bool(t) for k, t in texts if k in (None, 4)) == 2
    assert passages.repeated_passages(odd_documents.limit(0)).count() == 0
    found = passages.repeated_passages(odd_documents).collect()
    assert len(found) == 2
