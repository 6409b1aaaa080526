"""Small tables that the tests of these operators share."""

from __future__ import annotations

import pytest

LONG = "word and another one " * 20_000


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts that trip careless code, made up for the tests."""
    return [None, "", " ", "\n", "\n\n \t\n", "one", "One two", "a\r\nb\n", "été 中文 \U0001f600", "x" * 5000, LONG, "a b c\x1cd", "one", "\x00null\x00"]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """Odd texts under ids with a null and a repeat, beside columns whose names the operators use themselves."""
    rows = [(None if i == 5 else min(i, 11), text, "mine", 1, True) for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, statistics string, n_tokens int, kept boolean")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
