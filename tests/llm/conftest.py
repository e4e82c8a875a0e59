"""Helpers of the corpus tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, component string"


@pytest.fixture()
def make_docs(spark):
    """Documents with a column whose name an operator also uses inside."""
    def make(texts, langs=None, sources=None, first_id=0):
        rows = [(first_id + i, t, (langs or {}).get(i, "en"), (sources or {}).get(i, f"s{i % 3}"), None if t is None else len(t), "x")
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return make


@pytest.fixture()
def tokenizers_dir():
    import os

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
