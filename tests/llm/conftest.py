"""Small tables with odd rows for the training-text operators.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, start int, label string"


def texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 8))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    long = prose(400)
    changed = long.split(" ")
    changed[200] = "other"
    shared = prose(30)
    return [
        None, "", " ", "\n\t\x0b", "one", "two words", "ONE two Three four", "one two three four", long, long,
        " ".join(changed), " ".join(changed[:390]), prose(60) + " " + shared, prose(60) + "\n" + shared, shared,
        "a b c " * 40, "line one here\nline one here\n\nx y\nline one here", "Größe ÉTÉ naïve 東京 タワー " * 5,
        "word  two spaces \n and　wide <|endoftext|> end ", "\x1fctrl \x00 nul", prose(9_000),
        "!!! ### $$$ |||", "12 34 56", *[prose(rng.randint(5, 80)) for _ in range(40)],
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a repeated row, a null id, null columns, and columns whose names operators use themselves."""
    rows = [(i, t, ["en", "xx", None][i % 3], ["s1", None][i % 2], None, "r", 7, "l") for i, t in enumerate(texts())]
    rows += [rows[8], (None, "a text without an id", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
