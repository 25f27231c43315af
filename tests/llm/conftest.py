import os
from pathlib import Path

import pytest

from brookmill.llm.tables import SCHEMAS
from brookmill.session import create_literal_df
from tests.llm.support import Corpus


@pytest.fixture(scope="session")
def corpus():
    return Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that writes a corpus from the given rows per table. Omitted tables are written empty."""

    def write_corpus(**rows_by_table) -> Corpus:
        for name, schema in SCHEMAS.items():
            create_literal_df(spark, rows_by_table.get(name, []), schema).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return Corpus(tmp_path)

    return write_corpus


@pytest.fixture
def documents(spark):
    """Return a function that builds a documents DataFrame from ``(doc_id, text)`` pairs."""
    return lambda pairs: create_literal_df(spark, pairs, "doc_id bigint, text string")
