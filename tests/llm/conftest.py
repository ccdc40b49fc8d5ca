import os
from pathlib import Path

import pytest

from pricetide.llm.tokenizer import read_spec


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def tokenizer_spec() -> str:
    return read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs. The extra columns
    have names that operators also use for their own results."""

    def build(rows):
        return spark.createDataFrame(
            [(i, text, None, "made up", 0, "old") for i, text in rows],
            "doc_id long, text string, lang string, source string, n_chars long, content string")

    return build
