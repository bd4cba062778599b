from __future__ import annotations

import os

import pytest

# Made up for the tests: texts that are null, empty, blank, very long, repeated, or not in Latin script.
ODD_TEXTS = [None, "", " \n\t ", "word", "two words", "x" * 5000, "long text of words " * 3000, "тест 中文 ½ é", "two words"]


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a row without an id, a repeated row, and extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", 7, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, None, None), (4, "two words", "en", 7, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, part int, length string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")
