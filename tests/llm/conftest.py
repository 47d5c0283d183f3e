"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, langs=None):
        rows = [(i, t, langs[i] if langs else None, "made up", len(t) if t else None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)
    return make


@pytest.fixture(scope="session")
def sentences():
    """Invented texts, with copies, near copies and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(30, 120))) for _ in range(60)]
    for k in range(40):  # near copies with a few changed words
        copy = texts[k % 7].split()
        for _ in range(k % 12):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    return texts + [texts[0], texts[0].upper(), None, "", " \n\t ", "two words", "TWO WORDS", "one", "x " * 5000]
