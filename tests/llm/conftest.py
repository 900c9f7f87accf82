import os

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def docs(spark):
    """Builds documents of (doc_id, text), with columns named like the operators' results."""

    def build(rows):
        rows = [(i, t, "en", "src0", 0, 1, "x", True) for i, t in rows]
        return spark.createDataFrame(rows, DOCS + ", keep_id int, fingerprint string, kept boolean")

    return build


@pytest.fixture
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
