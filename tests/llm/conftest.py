import os

import pytest

#: Texts made up for these tests: nulls, empty and odd texts, repeats, other scripts.
ODD_TEXTS = [None, "", " \n\t ", "a", "One two", "one TWO", "x" * 5000, "1 2 3", "日本語の文章です。" * 30,
             "  spaced   out \n\n lines \r\n", "it's they'll 123abc !!! <|endoftext|>", "é \x1c\x85 ü" * 7,
             "the quick brown fox jumps over the lazy dog near the river bank today " * 300]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 0, "extra") for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, bits string")


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
