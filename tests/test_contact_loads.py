import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from brookmill.jobs.contacts import (
    BadLinesError,
    load_contacts,
    load_enriched_contacts,
    merge_contacts,
    init_merge_table,
)
from brookmill.operators.contacts import CONTACT_SCHEMA
from brookmill.session import create_literal_df
from brookmill.sinks.cells import CellStore
from brookmill.sinks.tables import (
    KeyedTable,
    MissingTableError,
    SnapshotTable,
    read_table,
)
from brookmill.sinks.text_files import write_landing_files
from brookmill.sources.dataset import SCHEMAS
from brookmill.sources.lookup import create_table_service
from brookmill.streaming.contacts import append_contact_files, watch_landing_folder
from tests.support import assert_rows, inject_failure

# All contacts in this module are synthetic.
ANN = "ann,ann@example.com,5"
BOB = "bob,bob@example.com"
BAD = "hal,hal@example.com,many"
ANN_ROW = ("ann", "ann@example.com", 5)
BOB_ROW = ("bob", "bob@example.com", None)


def _write_lines(file_path: str, *lines: str) -> str:
    Path(file_path).parent.mkdir(parents=True, exist_ok=True)
    Path(file_path).write_text("".join(f"{line}\n" for line in lines))
    return file_path


def _assert_cells(spark, store_path: str, *lines: str) -> None:
    cells_df = (
        CellStore(spark, store_path)
        .visible()
        .select("row_key", "column_family", "qualifier")
    )
    assert_rows(cells_df, [(line.encode(), "cf", "qualifier") for line in lines])


def test_loads_fail_before_writing_when_table_is_missing(spark, tmp_path, path):
    source = _write_lines(path("a.csv"), ANN)
    with pytest.raises(MissingTableError):
        load_contacts(spark, source, path("table"), path("cells"))
    with pytest.raises(MissingTableError):
        load_enriched_contacts(
            spark,
            source,
            lambda keys: keys,
            path("table"),
            path("cells"),
            path("rejects"),
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["a.csv"]


def test_malformed_line_fails_table_load_but_cells_are_written(spark, path):
    table = SnapshotTable.open_or_create(
        spark, path("table"), "name string, email string, count smallint"
    )
    load_contacts(
        spark, _write_lines(path("a.csv"), ANN, ANN, ""), path("table"), path("cells")
    )
    with pytest.raises(BadLinesError, match="1 bad line.*many.*bad_count"):
        load_contacts(
            spark, _write_lines(path("b.csv"), BOB, BAD), path("table"), path("cells")
        )
    assert_rows(table.read(), [ANN_ROW, ANN_ROW, ("", None, None)])
    assert dict(table.read().dtypes)["count"] == "smallint"
    _assert_cells(spark, path("cells"), ANN, BOB, BAD)


def test_enriched_load_rerun_recovers_from_failure_between_sink_writes(spark, path):
    table = SnapshotTable.open_or_create(
        spark, path("table"), f"uuid string, {CONTACT_SCHEMA}"
    )
    lookup = create_table_service(
        create_literal_df(spark, [(ANN, "u1")], "line string, uuid string")
    )
    args = (
        spark,
        _write_lines(path("a.csv"), ANN, BOB, BAD),
        lookup,
        path("table"),
        path("cells"),
        path("rejects"),
    )
    with inject_failure(SnapshotTable, "replace"):
        load_enriched_contacts(*args)
    assert_rows(table.read(), [])
    load_enriched_contacts(*args)
    assert_rows(table.read(), [("u1", *ANN_ROW), ("ERROR", *BOB_ROW)])
    assert_rows(read_table(spark, path("rejects")), [(BAD, "bad_count")])
    _assert_cells(spark, path("cells"), ANN, BOB, BAD)


def test_replayed_or_failed_merge_leaves_table_unchanged(spark, path):
    def make_batch(day, *lines):
        rows = [(date(2024, 3, day), *entry) for entry in enumerate(lines)]
        return create_literal_df(
            spark, rows, "load_date date, line_id long, line string"
        )

    init_merge_table(
        create_literal_df(spark, [ANN_ROW, ANN_ROW, (None, None, 1)], CONTACT_SCHEMA),
        path("table"),
    )
    older_df = make_batch(6, "ann,ann@example.com,6", "rob,bob@example.com,1")
    newer_df = make_batch(7, BOB)
    for batch_df in (older_df, newer_df, older_df):
        merge_contacts(batch_df, path("table"))
    with pytest.raises(Exception, match="unreadable"):
        merge_contacts(
            make_batch(8, ANN).withColumn(
                "line", raise_error("unreadable").cast("string")
            ),
            path("table"),
        )
    assert_rows(
        read_table(spark, path("table")).drop("load_date", "line_id"),
        [
            ("ann", "ann@example.com", 6, "updated"),
            (*BOB_ROW, "inserted"),
            (None, None, 1, "kept"),
        ],
    )


def test_out_of_order_landing_files_are_loaded_exactly_once_across_restarts(
    spark, path
):
    def run_ingest():
        source = watch_landing_folder(
            spark, path("landing"), path("checkpoint"), drain=True
        )
        append_contact_files(
            source, path("table"), path("rejects"), path("cells")
        ).awaitTermination()

    march_6 = date(2024, 3, 6)
    march_7 = date(2024, 3, 7)
    _write_lines(path("landing/load_date=2024-03-07/a b+%41.csv"), ANN, BAD)
    with inject_failure(KeyedTable, "_commit"):
        run_ingest()
    run_ingest()
    os.utime(
        _write_lines(path("landing/load_date=2024-03-06/old.csv"), ANN), (1e9, 1e9)
    )
    run_ingest()
    run_ingest()
    assert_rows(
        read_table(spark, path("table")),
        [(march_7, "a b+%41.csv", *ANN_ROW), (march_6, "old.csv", *ANN_ROW)],
    )
    assert_rows(
        read_table(spark, path("rejects")), [(march_7, "a b+%41.csv", BAD, "bad_count")]
    )
    cells_df = CellStore(spark, path("cells")).visible().select("row_key", "cell_value")
    assert_rows(
        cells_df,
        [(ANN.encode(), b"value_2024-03-07"), (BAD.encode(), b"value_2024-03-07")],
    )


def test_landing_files_are_read_regardless_of_source_file_name(spark, path):
    file_names = ["a.csv.gz", "a.csv._COPYING_", "a.part"]
    rows = [
        (line_id, date(2024, 3, 6), name, ANN)
        for line_id, name in enumerate(file_names)
    ]
    write_landing_files(
        create_literal_df(spark, rows, SCHEMAS["contact_lines"]), path("in")
    )
    source = watch_landing_folder(spark, path("in"), path("checkpoint"), drain=True)
    append_contact_files(source, path("table"), path("rejects")).awaitTermination()
    assert_rows(read_table(spark, path("table")).select("file_name"), zip(file_names))
