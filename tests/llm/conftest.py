"""Small made-up documents with the odd rows that every corpus operator must take."""

from __future__ import annotations

import pytest

# Made up for the tests: no text, address or number here belongs to anyone.
GERMAN = "Der Hund und die Katze liegen unter dem Tisch und schlafen bis zum Abend."
ENGLISH = "The dog and the cat are lying under the table and sleep until the evening comes."
SCHEMA = "doc_id long, text string, lang string, source string, id long, found string, print long, row long, word string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and long texts, repeated rows, and columns named like inner ones."""
    rows = [(i, f"{ENGLISH} Number {i} is here.\nMenu | Home | Help" if i % 2 else f"{GERMAN} Nummer {i} ist da.\nMenu | Home | Help", "en" if i % 2 else "de", "a.example")
            for i in range(1, 21)]
    rows += [(30, None, None, None), (31, "", "en", "a.example"), (32, " \n\t ", "en", None), (33, "12 34 !?", "de", "b.example"),
             (34, f"{ENGLISH} " * 3000, "en", "b.example"), (35, "x" * 100_000, "en", "b.example"), (None, GERMAN, "de", "b.example"), (36, ENGLISH, None, "b.example"), (36, ENGLISH, None, "b.example")]
    return spark.createDataFrame([(*r, 1, "x", 2, 3, "y") for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
