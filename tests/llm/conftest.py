"""Small made-up documents that hold the awkward cases: nulls, repeats, empty and long texts."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, starts int"


def made_up_prose(seed: int, words: int) -> str:
    """Invented words in short lines."""
    rng = random.Random(seed)
    made = ["".join(rng.choice(["ba", "do", "ki", "lu", "me", "ré", "su"]) for _ in range(rng.randint(1, 5))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + 8]) + "." for i in range(0, words, 8))


@pytest.fixture(scope="session")
def prose():
    return made_up_prose


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with two extra columns whose names the operators also use."""

    def make(rows: list[tuple]):
        full = [(key, text, "en", "s", None if text is None else len(text), "x", 1) for key, text in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null, empty and blank texts, a null id, a repeated row, a repeated id and one very long text."""
    return documents(
        [
            (1, None), (2, ""), (3, " \n\t \n"), (None, made_up_prose(1, 60)), (4, made_up_prose(1, 60)),
            (4, made_up_prose(1, 60)), (4, made_up_prose(2, 60)), (5, made_up_prose(3, 30_000)), (6, "ß <|endoftext|> é"),
        ]
    )
