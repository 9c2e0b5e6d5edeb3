"""Small tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

from timecard.llm.token_ids import tokenizer_path

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "vel") for b in ("ra", "no", "dis", "pe", "gol", "u")]


def prose(seed: int, words: int) -> str:
    """Invented text; the same seed gives the same words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, repeated, very short, very long and non-Latin texts, a null id, and columns with odd names."""
    texts = [None, "", " \n\t", "One", prose(1, 60), prose(1, 60), prose(1, 59) + " end", prose(2, 9000), "=" * 5000,
             "日本語 テキスト 😀é  x", "don't  we'll\n\n 12 3's <|endoftext|> a\n <|endoftext|>"]
    rows = [(i, t, "x", i, "y") for i, t in enumerate(texts)] + [(None, prose(3, 30), None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, part int, component_id string")
