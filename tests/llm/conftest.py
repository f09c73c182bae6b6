import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def library_on_workers():
    """Python workers import the library from this checkout."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture
def documents(spark):
    """A function from rows of (doc_id, text) to documents whose other columns clash with result names."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "a", -1, -1.0) for i, t in rows],
                                     "doc_id bigint, text string, lang string, source string, n bigint, score double")
    return make
