from __future__ import annotations

import pytest

ODD_TEXTS = [None, "", " \n\n ", "One", "é" * 50_000, "no end " * 20_000, "\u3000日本語\n\ttabs"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with ids from 1, and further columns whose names the operators use inside."""

    def make(texts):
        rows = [(k, text, k, "x", None) for k, text in enumerate(texts, 1)]
        return spark.createDataFrame(rows, "doc_id long, text string, id long, doc string, row string")

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs([*ODD_TEXTS, *ODD_TEXTS])
