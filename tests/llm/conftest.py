import os

import pytest

TEXT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents from texts, numbered from 0; a second column clashes with no operator's own."""

    def build(texts):
        return spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)], TEXT_COLUMNS)

    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
