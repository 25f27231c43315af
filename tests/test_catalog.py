"""Tests for loading tables in the Spark session catalog. All contacts are synthetic."""

from pathlib import Path

import pytest

from brookmill.jobs.contacts import BadLinesError, load_contacts
from brookmill.sinks.tables import MissingTableError
from tests.support import assert_rows


def test_load_overwrites_existing_table(spark, path):
    def load_csv(text):
        Path(path("in.csv")).write_text(text)
        load_contacts(spark, path("in.csv"), "catalog:default.people", path("cells"))

    with pytest.raises(MissingTableError):
        load_csv("ann,ann@example.com,5")
    spark.sql(
        "CREATE TABLE people (count int, email string, name string) USING parquet PARTITIONED BY (name)"
    )
    spark.sql("INSERT INTO people VALUES (1, 'old@example.com', 'old')")
    load_csv("ann,ann@example.com,5")
    with pytest.raises(BadLinesError):
        load_csv("bob,bob@example.com,many")
    with pytest.raises(Exception, match="OVERFLOW"):
        load_csv("bob,bob@example.com,99999999999")
    assert_rows(spark.table("people"), [(5, "ann@example.com", "ann")])
