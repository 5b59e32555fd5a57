"""Folder trees: export with path checks, import with hidden/empty skipping, UTF-8 decoding."""

from __future__ import annotations

import os

import pytest

from tableload.sources.files import (
    list_tree,
    BadExportPath,
    export_files,
    export_text_files,
    read_all_files,
    read_binary_tree,
    read_text_tree,
)

# Made-up file tree for this test: odd names, hidden markers, empty and non-UTF-8 files.
FILES = [
    ("inbound/batch_1/notes/a.txt", b"first\n"),
    ("inbound/batch_1/notes/A.txt", b"case differs\r\n"),
    ("inbound/batch_1/raw/café menu.txt", "﻿café 拉面\n".encode("utf-8")),
    ("inbound/batch_1/raw/latin1.txt", "café".encode("latin-1")),
    ("inbound/batch_1/raw/blob.bin", bytes(range(256)) * 3),
    ("inbound/batch_1/misc/_SUCCESS", b""),
    ("inbound/batch_1/misc/.part.crc", b"\x00\x01"),
    ("inbound/batch_1/misc/empty.txt", b""),
    ("inbound/batch_1/misc/space name.txt", b"x"),
]


@pytest.fixture()
def tree(spark, scratch):
    df = spark.createDataFrame(FILES, "path string, content binary")
    assert export_files(df, scratch) == len(FILES)
    return scratch


def test_export_writes_exact_bytes(tree):
    for path, content in FILES:
        with open(os.path.join(tree, path), "rb") as f:
            assert f.read() == content
    # nothing but the exported files, and no staging leftovers beside the base
    parent, base = os.path.split(tree)
    assert not [n for n in os.listdir(parent) if n.startswith(base + ".staging")]


def test_read_all_files_lists_hidden_and_empty(spark, tree):
    got = {r.path: bytes(r.content) for r in read_all_files(spark, tree).collect()}
    assert got == dict(FILES)


def test_binary_scan_skips_hidden_and_empty(spark, tree):
    got = {r.path: (r.length, bytes(r.content)) for r in read_binary_tree(spark, tree).collect()}
    expected = {
        p: (len(c), c)
        for p, c in FILES
        if c and not os.path.basename(p).startswith(("_", "."))
    }
    assert got == expected


def test_text_scan_decodes_utf8_with_replacement(spark, tree):
    got = {r.path: r.text for r in read_text_tree(spark, tree).collect()}
    for path, content in FILES:
        if path in got:
            assert got[path] == content.decode("utf-8", "replace")
    assert got["inbound/batch_1/raw/café menu.txt"].startswith("﻿")
    assert got["inbound/batch_1/notes/A.txt"].endswith("\r\n")


def test_export_overwrites_existing(spark, tree):
    df = spark.createDataFrame([("inbound/batch_1/notes/a.txt", "second\n")], "path string, text string")
    export_text_files(df, tree)
    with open(os.path.join(tree, "inbound/batch_1/notes/a.txt"), "rb") as f:
        assert f.read() == b"second\n"


@pytest.mark.parametrize(
    "paths",
    [["/etc/passwd"], ["a/../../b"], ["dup/x", "dup/x"], ["file:/tmp/x"], ["a/b", "a//b"], ["a/b", "./a/b"], ["./"]],
)
def test_bad_paths_fail_before_writing(spark, scratch, paths):
    df = spark.createDataFrame([(p, b"x") for p in paths] + [("ok/file", b"y")], "path string, content binary")
    with pytest.raises(BadExportPath):
        export_files(df, scratch)
    assert not os.path.exists(os.path.join(scratch, "ok", "file"))


def test_files_are_read_in_bounded_batches(spark, tree):
    got = {r.path: bytes(r.content) for r in read_all_files(spark, tree, files_per_task=2, max_bytes=10).collect()}
    assert got == dict(FILES)


def test_unsupported_addresses_fail_before_writing(spark):
    df = spark.createDataFrame([("a", b"x")], "path string, content binary")
    with pytest.raises(Exception, match="nosuchscheme"):
        export_files(df, "nosuchscheme://bucket/folder")


def test_trees_are_listed_level_by_level(spark, scratch):
    files = {f"{a}/{b}/f{n}": b"x" * n for a in ("p", "q r") for b in ("_h", ".i", "ü") for n in range(3)} | {"top": b""}
    for path, content in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "wb") as f:
            f.write(content)
    os.makedirs(f"{scratch}/empty/folder")
    listed = list_tree(spark, scratch, folders_per_task=2)
    assert {r.path: r.length for r in listed.collect()} == {path: len(content) for path, content in files.items()}
    assert {r.path: bytes(r.content) for r in read_all_files(spark, scratch).collect()} == files
    assert list_tree(spark, f"{scratch}/missing").count() == 0
