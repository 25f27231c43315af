from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from brookmill.operators.cells import CELL_SCHEMA
from brookmill.session import create_literal_df
from brookmill.sinks.cells import CellStore
from brookmill.sinks.tables import (
    MAX_LIVE_VERSIONS,
    AppendTable,
    KeyedTable,
    MissingTableError,
    SnapshotTable,
    append_rows,
    read_table,
    replace_rows,
)
from brookmill.storage import Location
from tests.support import assert_rows, utc_timestamp

SCHEMA = "day string, n bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


@pytest.fixture
def failing(spark):
    failing_col = when(col("id") == 3, raise_error("lost")).otherwise(1)
    return spark.range(4).select(lit("a").alias("day"), failing_col.alias("n"))


def test_append_creates_table_and_is_idempotent_per_commit_id(spark, rows, path):
    table = AppendTable.open_or_create(spark, path("t"), SCHEMA, ["day"])
    assert table.append(rows(("a", 1), ("b", 2)), "first")
    assert not table.append(rows(("a", 1), ("b", 2)), "first")
    assert table.append(rows(("a", 1)), "second")
    assert_rows(table.read(), [("a", 1), ("a", 1), ("b", 2)])
    assert_rows(spark.read.parquet(path("t/day=a")).drop("commit"), [(1,), (1,)])


def test_append_preserves_files_from_other_writers(rows, path):
    rows(("old", 0)).write.parquet(path("t"))
    assert_rows(append_rows(rows(("a", 1)), path("t")).read(), [("old", 0), ("a", 1)])


def test_partitioned_append_preserves_files_from_other_writers_and_requires_commit_id(
    spark, rows, path
):
    rows(("a", 0), ("old", 0)).write.partitionBy("day").parquet(path("t"))
    table = AppendTable.open_or_create(spark, path("t"), SCHEMA, ["day"])
    table.append(rows(("a", 1)), "first")
    assert_rows(table.read(), [("a", 0), ("old", 0), ("a", 1)])
    with pytest.raises(ValueError, match="needs a commit id"):
        table.append(rows(("a", 1)))


@pytest.mark.parametrize("renames", [0, 1])
def test_batch_append_can_be_retried_after_any_rename_failure(
    spark, path, monkeypatch, renames
):
    numbers = spark.range(40, numPartitions=20)
    original_move = Location.move_to
    completed_moves = []
    AppendTable.open_or_create(spark, path("t"), numbers.schema)

    def fail_after_n_moves(source, target):
        if len(completed_moves) == renames:
            raise OSError("stopped")
        completed_moves.append(original_move(source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", fail_after_n_moves)
        append_rows(numbers, path("t"))
    assert_rows(append_rows(numbers, path("t")).read(), numbers)


def test_interrupted_append_completes_on_retry(spark, rows, path, monkeypatch):
    table = AppendTable.open_or_create(spark, path("t"), SCHEMA, ["day"])
    original_move = Location.move_to

    def fail_on_second_partition(source, target):
        if "/t/day=b/" in target.path:
            raise OSError("stopped")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", fail_on_second_partition)
        table.append(rows(("a", 1), ("b", 2)), "only")
    table.append(rows(("a", 1), ("b", 2)), "only")
    assert_rows(table.read(), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("write", [append_rows, replace_rows])
def test_failed_write_leaves_files_and_rows_unchanged(
    spark, rows, failing, path, write
):
    write(rows(("a", 7)), path("t"))
    files_before = set(Path(path("t")).rglob("*"))
    with pytest.raises(Exception, match="lost"):
        write(failing, path("t"))
    assert set(Path(path("t")).rglob("*")) == files_before
    assert_rows(read_table(spark, path("t")), [("a", 7)])


def test_columns_are_resolved_by_name_and_cast_to_table_schema(spark, path):
    table = SnapshotTable.open_or_create(
        spark, path("t"), "day string, n int, note string"
    )
    table.replace(create_literal_df(spark, [("5", "a")], "n string, day string"))
    assert table.read().dtypes == [("day", "string"), ("n", "int"), ("note", "string")]
    assert_rows(table.read(), [("a", 5, None)])
    with pytest.raises(ValueError, match="no column id"):
        table.replace(spark.range(1))


def test_missing_table_or_wrong_table_kind_is_rejected(spark, rows, path):
    with pytest.raises(MissingTableError):
        SnapshotTable(spark, path("t")).replace(rows())
    assert not Path(path("t")).exists()
    append_rows(rows(), path("t"))
    with pytest.raises(ValueError, match="kind 'append'"):
        replace_rows(rows(), path("t"))


def test_replace_overwrites_only_input_partitions(rows, path):
    table = replace_rows(rows(("a", 1), ("b", 2)), path("t"), ["day"])
    table.replace(rows(("b", 3), ("c", 4)))
    assert_rows(table.read(), [("a", 1), ("b", 3), ("c", 4)])
    assert table.superseded() == []
    table.replace(table.read().filter("day = 'a'").withColumn("n", lit(5)))
    assert_rows(table.read(), [("a", 5), ("b", 3), ("c", 4)])
    assert len(table.superseded()) == 1


def test_merge_is_idempotent_per_commit_id(spark, rows, path):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    table = SnapshotTable.open_or_create(spark, path("t"), SCHEMA, ["day"])
    assert table.merge(rows(("a", 1), ("b", 2)), sum_by_day, "stream-0")
    assert table.merge(rows(("b", 10)), sum_by_day, "stream-1")
    assert not table.merge(rows(("b", 10)), sum_by_day, "stream-1")
    assert_rows(table.read(), [("a", 1), ("b", 12)])


def test_keyed_table_returns_latest_writes_before_and_after_compaction(
    spark, rows, path
):
    table = KeyedTable.open_or_create(spark, path("t"), SCHEMA, key=["day"])
    assert_rows(table.read(), [])
    table.upsert(rows(("a", 9), ("b", 2)))
    table.upsert(rows(("a", None)))
    table.compact()
    table.upsert(rows(("c", 3)))
    assert_rows(table.read(), [("a", None), ("b", 2), ("c", 3)])
    assert (table.writes().count(), len(table.superseded())) == (3, 2)


def test_streaming_upserts_limit_live_versions_without_compacting_large_version(
    spark, rows, path
):
    table = KeyedTable.open_or_create(
        spark, path("t"), SCHEMA, key=["day"], combine={"n": "sum"}
    )
    table.upsert(
        spark.range(100_000).selectExpr("CAST(id AS string) AS day", "0L AS n")
    )
    write_batch = table.batch_writer()
    for batch_id in range(50):
        assert write_batch(rows((str(batch_id % 2), 1)), f"stream-{batch_id}")
        assert (
            len(table.location.children()) - len(table.superseded())
            <= MAX_LIVE_VERSIONS
        )
    assert not table.batch_writer()(rows(("1", 1)), "stream-49")
    assert table.location.children()[0].path not in table.superseded()
    assert_rows(table.read().filter("n > 0"), [("0", 25), ("1", 25)])


def test_cell_store_retains_versions_until_pruned(spark, path):
    def make_cell(time, value, key=b"\xff"):
        return (key, "cf", "q", utc_timestamp(time), value)

    store = CellStore(spark, path("cells"))
    store.put(
        create_literal_df(
            spark, [make_cell("01:00", b"old"), make_cell("03:00", b"z")], CELL_SCHEMA
        )
    )
    store.put(
        create_literal_df(
            spark, [make_cell("03:00", b""), make_cell("02:00", b"late")], CELL_SCHEMA
        )
    )
    with pytest.raises(Exception, match="must not be empty"):
        store.put(
            create_literal_df(
                spark,
                [make_cell("04:00", b"x"), make_cell("04:00", b"x", key=b"")],
                CELL_SCHEMA,
            )
        )
    assert store.versions().count() == 3
    assert_rows(store.visible(), [make_cell("03:00", b"")])
    assert_rows(
        store.visible(as_of=utc_timestamp("02:00")), [make_cell("02:00", b"late")]
    )
    for _ in range(2):
        store.keep_newest(2)
        assert_rows(
            store.versions(), [make_cell("02:00", b"late"), make_cell("03:00", b"")]
        )
