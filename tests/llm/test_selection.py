"""Quality scores, benchmark leaks, licence notices and nearest neighbours."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tableload.llm import decontamination, licenses, nearest, quality
from tableload.llm.words import plain_words


def test_quality_on_held_out_documents(documents, odd_documents, spark, prose):
    rows = []
    for k in range(240):
        text = prose(k, 40 + k % 50)
        rows.append((k, text if k % 3 else " ".join(w.upper() + "!!" for w in text.split())))
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(180)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    model = quality.fit_quality(documents(rows), labels)
    scored = documents(rows).where("doc_id >= 180").select("doc_id", quality.quality_score(model, "text").alias("s")).collect()
    assert all(0 <= r.s <= 1 and (r.s >= 0.7) == (r.doc_id % 3 > 0) for r in scored)
    odd = odd_documents.select(quality.quality_score(model, "text").alias("s")).collect()
    assert len(odd) == 9 and all(0 <= r.s <= 1 for r in odd)


def test_quality_without_labels(documents, odd_documents, spark):
    empty = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.fit_quality(odd_documents, empty) is None
    assert odd_documents.select(quality.quality_score(None, "text").alias("s")).distinct().collect()[0].s == 1.0
    one = spark.createDataFrame([(4, 1)], "doc_id bigint, quality int")
    model = quality.fit_quality(odd_documents, one)
    assert odd_documents.limit(0).select(quality.quality_score(model, "text")).count() == 0


def test_isotonic_levels_never_fall():
    levels = quality.isotonic_levels(np.array([1, 0, 2, 1, 5]), np.array([2, 2, 2, 2, 5]))
    assert np.allclose(levels, [0.25, 0.25, 0.75, 0.75, 1.0])


def test_leaks_are_found_and_clean_texts_stay(documents, odd_documents, spark, prose):
    items = [(k, prose(500 + k, 20 + k).replace("\n", " ")) for k in range(30)] + [(30, None), (31, "")]
    rows = [(k, prose(k, 300)) for k in range(40)]
    rows[3] = (3, prose(3, 97) + " " + items[5][1].upper() + " " + prose(33, 40))
    rows[7] = (7, items[9][1])
    rows[8] = (8, prose(8, 50) + items[2][1] + "\n" + items[29][1])
    rows[9] = (9, prose(9, 50) + " ".join(items[11][1].split()[:12]))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.contaminated(documents(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 5), (7, 9), (8, 2), (8, 29)}
    clean = decontamination.without_contaminated(documents(rows), benchmark)
    assert clean.columns == documents(rows).columns
    assert {r.doc_id for r in clean.collect()} == set(range(40)) - {3, 7, 8}
    assert decontamination.without_contaminated(odd_documents, benchmark).count() == 9
    assert decontamination.without_contaminated(odd_documents, benchmark.limit(0)).count() == 9
    assert decontamination.contaminated(odd_documents.limit(0), benchmark).count() == 0


def test_block_bounds_lose_no_item(prose, monkeypatch):
    items = [(k, prose(k % 20, 25)) for k in range(50)]
    index = decontamination.ItemIndex.build(items, 5)
    for k in range(25):
        words = plain_words(prose(k, 25) + prose(k + 1, 12))
        known = np.unique([index.vocabulary[w] for w in words if w in index.vocabulary])
        scores = np.zeros(50)
        for w in known:
            part = slice(index.starts[w], index.starts[w + 1])
            scores[index.items[part]] += index.weights[part]
        assert dict(index.search(known, 0.4)).keys() == set(np.flatnonzero(scores >= 0.4))


def test_license_notices(documents, odd_documents, prose):
    apache, mit = licenses.NOTICES[0][1], licenses.NOTICES[2][1]
    rows = [
        (1, prose(1, 40) + "\n" + apache.upper() + "\n" + prose(2, 40)),
        (2, f"{mit} {mit}\n{mit}"),
        (3, "Released under the terms agreed. The license is under review."),
        (4, licenses.NOTICES[1][1].replace("compliance", "accordance")),
        (5, prose(5, 400)),
    ]
    found = licenses.scan_licenses(documents(rows)).orderBy("doc_id", "first_word").collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "Apache-2.0"), (2, "MIT"), (2, "MIT"), (2, "MIT"), (4, "Apache-2.0")]
    assert found[0].words == "licensed under the apache license version 2 0" and found[0].coverage == 1
    assert [r.first_word for r in found[1:4]] == [0, 5, 10]
    assert 0.9 < found[4].coverage < 1
    assert licenses.scan_licenses(odd_documents).count() == 0


def licenses_of(text: str) -> list[str]:
    known = [(name, plain_words(notice)) for name, notice in licenses.NOTICES]
    return [match["license"] for match in licenses.notices_in(plain_words(text), known, 0.9)]


def test_neighbouring_licenses_are_told_apart(prose):
    header = (
        "This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public "
        "License as published by the Free Software Foundation; either version {version} of the License, or (at your "
        "option) any later version."
    )
    for what, name, version, expected in [
        ("program", "General", "2", "GPL-2.0-or-later"), ("program", "General", "3", "GPL-3.0-or-later"),
        ("library", "Lesser General", "2.1", "LGPL-2.1-or-later"), ("program", "Lesser General", "3", "LGPL-3.0-or-later"),
        ("program", "Affero General", "3", "AGPL-3.0-or-later"),
    ]:
        text = header.format(what=what, name=name, version=version)
        assert licenses_of(f"{prose(1, 30)} {text} {prose(2, 30)}") == [expected]
    short = "This work is licensed under the GNU General Public License, version"
    assert [licenses_of(f"{short} {v}. {prose(3, 20)}") for v in ("2", "3", "3 or later", "7")] == [
        ["GPL-2.0-only"], ["GPL-3.0-only"], ["GPL-3.0-or-later"], [],
    ]


def test_bsd_clauses_are_counted(prose):
    opening = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    )
    two = (
        "\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
    )
    third = (
        "\n3. Neither the name of the University nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    )
    assert licenses_of(opening + prose(1, 30)) == ["BSD-2-Clause OR BSD-3-Clause"]
    assert licenses_of(opening + two + prose(1, 30)) == ["BSD-2-Clause"]
    assert licenses_of(opening + two + third + prose(1, 30)) == ["BSD-3-Clause"]


def test_common_licenses_are_known(prose):
    for text, expected in [
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
         "provided that the above copyright notice and this permission notice appear in all copies.", "ISC"),
        ("this is free and unencumbered software released into the public domain", "Unlicense"),
        ("To the extent possible under law, the authors have waived all copyright and related or neighboring rights to this "
         "work", "CC0-1.0"),
        ("The text is dedicated under CC0 1.0 Universal", "CC0-1.0"),
        ("Text available under the Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
        ("under a Creative Commons Attribution-ShareAlike 3.0 Unported License", "CC-BY-SA-3.0"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "CC-BY-NC-SA-4.0"),
        ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
         "EPL-2.0"),
        ("Eclipse Public License - v 1.0", "EPL-1.0"),
        ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
         "alter it and redistribute it freely, subject to the following restrictions:", "Zlib"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"),
        ("GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", "LGPL-3.0"),
    ]:
        assert licenses_of(f"{prose(1, 30)}\n{text}\n{prose(2, 30)}") == [expected], text


def test_usual_wordings_of_the_mit_notice(prose):
    for text in (
        "This project is licensed under the MIT license.", "Distributed under the terms of the MIT License",
        "Made available under the MIT License", "Released under the MIT License",
    ):
        assert licenses_of(f"{prose(1, 30)}\n{text}\n{prose(2, 30)}") == ["MIT"], text
    assert licenses_of("Studies under the MIT professor need no license.") == []


def test_patience_alignment_keeps_order():
    assert licenses.longest_increasing([3, 1, 4, 2, 5]) in ([0, 2, 4], [1, 2, 4], [1, 3, 4])
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.choices("abcdefgh", k=rng.randint(0, 12)) for _ in range(2))
        pairs = licenses.patience_alignment(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
        assert len(licenses.patience_alignment(a, a)) == len(a)


def test_nearest_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:160] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(3000, None), (3050, [0.0] * 16), (3100, [float("nan")] * 16), (3150, [None] * 16), (3200, [1.0]), (None, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0"), leaf_rows=100)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    answers: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        answers.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(float)
    norms = np.sqrt((exact * exact).sum(axis=1))
    hits = 0
    assert set(answers) == set(range(0, 3000, 50))
    for query, got in answers.items():
        scores = (exact * exact[query]).sum(axis=1) / (norms * norms[query])
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5]
        hits += len({key for key, _ in got} & set(best.tolist()))
        assert len(got) == 5 and all(abs(scores[key] - score) < 1e-12 for key, score in got)
    assert hits >= 0.9 * 5 * len(answers)
    assert [key for key, _ in answers[100]] == [50, 101, 102, 103, 104]


def test_parts_of_leaves_lose_no_neighbour(spark, monkeypatch):
    """With all leaves visited the answer is exact; repeated rows change nothing."""
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(400, 8))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:60] + [rows[50]] * 9, "vec_id bigint, embedding array<double>")
    monkeypatch.setattr(nearest, "PART_ROWS", 40)
    found = nearest.nearest_neighbours(table, table.where("vec_id % 10 = 0"), leaf_rows=100, visited_share=1.0)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -2)
    expected = {(q, r + 1, int(k)) for q in range(0, 400, 10) for r, k in enumerate(np.argsort(-cosines[q])[:5])}
    got = [(r.query_id, r.rank, r.vec_id) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_nearest_neighbours_of_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (7, [1.0, 1.0]), (50, [2.0, 0.0])], "vec_id bigint, embedding array<float>")
    found = nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 50), (0, 2, 7), (50, 1, 0), (50, 2, 7)]
    for few in (table.limit(0), table.where("vec_id = 0")):
        assert nearest.nearest_neighbours(few, few).count() == 0
    assert table.where(F.lit(False)).count() == 0
