"""Shared helpers: a table of invented documents with odd rows, and plain Python words and shingles."""

import random
import re

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, chunk string, owner string, keys string, component string, "
          "rank string, label string, n string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def documents(spark):
    """``documents([(doc_id, text), ...])`` with further columns whose names the operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), *["x"] * 7) for i, t in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd(documents):
    """Null, empty and blank texts, a repeated row, a null id, characters beyond ASCII and a very long word."""
    return documents([(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, prose(1, 60)), (5, "ÀÉ – 漢字   x"),
                      (6, "y" * 100_000), (7, prose(2, 3000)), (8, prose(2, 3000)), (9, "123 456")])
