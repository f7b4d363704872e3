import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    """The folder of public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs_of(spark):
    """A documents table from (doc_id, text, source) rows, with a column name that operators also use."""
    def make(rows):
        rows = [(*row, "x", "clash") if len(row) == 2 else (*row, "clash") for row in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, name string").repartition(3)

    return make
