"""Small tables of odd documents, made up for the tests."""

import random

SCHEMA = "doc_id long, text string, source string, score string, id string, mix string"


def words(seed: int, n: int) -> list[str]:
    """``n`` words that hardly repeat in sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def sentence(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, repeated rows, one very long text and columns with clashing names."""
    texts = [None, "", " \t\n", "one", "two words", sentence(1, 12), sentence(1, 12), sentence(2, 30_000), "ß é 日本 語", "123 456"]
    rows = [(i, text, None if i % 3 == 0 else f"s{i % 3}", "x", "y", "z") for i, text in enumerate(texts)]
    return rows + [rows[5], (None, sentence(1, 12), None, None, None, None), (None, None, None, None, None, None)]


def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
