"""Made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import os

import pytest

ODD_TEXTS = [None, "", " ", "\n\t", "a", "12", "É", "x" * 50_000, "word " * 20_000, "tab\tand\x0bline\x1cbreaks here"]


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents of the given (text, lang, source) or texts, with odd and repeated rows and clashing extra columns."""

    def make(rows=()):
        rows = [r if isinstance(r, tuple) else (r, "en", "s") for r in rows]
        rows = [(i, *r) for i, r in enumerate([*rows, *((t, None, None) for t in ODD_TEXTS)])]
        rows += [rows[0], rows[0], (None, *rows[1][1:])]
        columns = "doc_id long, text string, lang string, source string"
        extra = ", size string, key int, ids string, start int, spans int, n_words int, component_id string, word int"
        return spark.createDataFrame([(*r, "x", 1, "y", 2, 3, 4, "z", 5) for r in rows], columns + extra)

    return make


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs(["x"]).where("false")
