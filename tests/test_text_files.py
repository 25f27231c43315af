from pathlib import Path

import pytest
from pyspark import TaskContext

from brookmill.jobs.grep import grep_files, grep_folders, route_by_rules, write_report
from brookmill.session import create_literal_df, scoped_settings
from brookmill.sinks import text_files
from brookmill.sinks.text_files import write_documents, write_landing_files, write_lines
from brookmill.sources.text_files import (
    read_lines,
    read_lines_by_file,
    read_numbered_lines,
)
from brookmill.storage import Location
from tests.awkward import BOM
from tests.support import assert_rows


@pytest.fixture(params=["copied by tasks", "joined by the file system"])
def either_file_system(request, monkeypatch):
    if request.param == "joined by the file system":
        monkeypatch.setattr(Location, "can_concatenate", lambda _: True)


def _read_sorted_lines(folder: Path) -> dict[str, list[bytes]]:
    return {
        file.name: sorted(file.read_bytes().splitlines(keepends=True))
        for file in folder.iterdir()
    }


@pytest.mark.usefixtures("either_file_system")
def test_grep_overwrites_its_output_and_preserves_unrelated_files(
    spark, tmp_path, path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_bytes(b"Quilm met Oru\r\n\r\nQuilm")
    (tmp_path / "in/b.txt").write_text("Oru é\n", encoding="utf-8")
    (tmp_path / "out").mkdir()
    (tmp_path / "out/Oru.txt").write_text("stale\n")
    (tmp_path / "out/notes.md").write_text("mine\n")
    output_files = grep_files(
        spark, path("in"), path("out"), ["Oru", "Quilm", "Tavrek"]
    )
    assert [Path(file).name for file in output_files] == [
        "Oru.txt",
        "Quilm.txt",
        "Unknown.txt",
    ]
    assert _read_sorted_lines(tmp_path / "out") == {
        "Oru.txt": ["Oru é\n".encode(), b"Quilm met Oru\n"],
        "Quilm.txt": [b"Quilm\n"],
        "Unknown.txt": [b"\n"],
        "notes.md": [b"mine\n"],
    }


def test_multiple_tasks_write_separate_byte_ranges_of_one_file(
    spark, tmp_path, path, monkeypatch
):
    lines = spark.range(20_000, numPartitions=8).selectExpr("concat('é', id) AS line")
    original_copy = text_files._copy_into

    def record_task_and_copy(file, offset, chunk):
        (tmp_path / f"task-{TaskContext.get().taskAttemptId()}").touch()
        original_copy(file, offset, chunk)

    monkeypatch.setattr(text_files, "_copy_into", record_task_and_copy)
    write_lines(lines, path("in"))
    grep_files(spark, path("in"), path("out"), ["Oru"])
    assert len(list(tmp_path.glob("task-*"))) >= 4
    assert_rows(read_lines(spark, path("out/Unknown.txt")), lines)


def test_storage_requiring_single_writer_per_file_is_rejected(spark, path, monkeypatch):
    monkeypatch.setattr(Location, "is_local", lambda _: False)
    with pytest.raises(ValueError, match="sharded output"):
        write_report(
            create_literal_df(spark, [("a",)], "line string"), ["a"], path("report")
        )


def test_move_over_replaces_file_on_remote_file_system(spark, path, monkeypatch):
    monkeypatch.setattr(Location, "is_local", lambda _: False)
    for name in ("old", "new"):
        Path(path(name)).write_text(name)
    Location(spark, path("new")).move_over(Location(spark, path("old")))
    assert Path(path("old")).read_text() == "new"


def test_keywords_cannot_cause_path_traversal(spark, tmp_path, path):
    keywords = ["../up", "_x", "a:*"]
    (tmp_path / "in.txt").write_text("\n".join(keywords))
    grep_files(spark, path("in.txt"), path("files"), keywords)
    grep_folders(spark, path("in.txt"), path("folders"), keywords)
    rules = create_literal_df(
        spark, enumerate(keywords), "rule_id long, keyword string"
    )
    route_by_rules(read_lines(spark, path("in.txt")), rules, path("rules"))
    assert {entry.name for entry in tmp_path.iterdir()} == {
        "in.txt",
        "files",
        "folders",
        "rules",
    }
    escaped_names = ["%2E.%2Fup.txt", "%5Fx.txt", "a%3A%2A.txt"]
    assert_rows(
        read_lines_by_file(spark, path("files")),
        zip(escaped_names, keywords, strict=True),
    )
    assert_rows(
        read_lines(spark, path("folders")), zip(keywords, keywords, strict=True)
    )
    assert {folder.name for folder in (tmp_path / "rules").glob("rule=*")} == {
        "rule=0",
        "rule=1",
        "rule=2",
    }


@pytest.mark.usefixtures("either_file_system")
def test_report_is_single_file_with_one_section_per_label(spark, tmp_path, path):
    keywords = [f"k{n}." for n in range(5)]
    lines = create_literal_df(
        spark, [(line,) for line in ["", *keywords] * 3], "line string"
    )
    write_report(lines, keywords, path("out/report"))
    sections = [(keyword, keyword) for keyword in keywords] + [("Unknown", "")]
    assert [file.name for file in (tmp_path / "out").iterdir()] == ["report.txt"]
    assert (tmp_path / "out/report.txt").read_text() == "".join(
        f">>>>>{label}<<<<< :\n" + f"{line}\n" * 3 + "\n" for label, line in sections
    )
    write_report(lines.limit(0), keywords, path("out/report"))
    assert (tmp_path / "out/report.txt").read_text() == ""


@pytest.mark.usefixtures("either_file_system")
def test_lines_with_leading_bom_round_trip_unchanged(spark, path):
    lines = [(f"{BOM}{n}",) for n in range(30)]
    write_lines(create_literal_df(spark, lines, "line string"), path("in"))
    grep_files(spark, path("in"), path("out"), ["1"])
    assert_rows(read_lines(spark, path("out")), lines)


def test_large_rule_output_or_landing_file_is_split_across_tasks(spark, tmp_path, path):
    lines = spark.range(20_000, numPartitions=8).selectExpr(
        "id AS line_id",
        "DATE '2024-03-06' AS load_date",
        "'big.csv' AS file_name",
        "concat('hot ', id) AS line",
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    ):
        route_by_rules(
            lines,
            create_literal_df(spark, [(1, "hot")], "rule_id long, keyword string"),
            path("rules"),
        )
        write_landing_files(lines, path("landing"))
    for folder in ("rules/rule=1", "landing/load_date=2024-03-06"):
        assert len(list((tmp_path / folder).glob("p*"))) >= 4
        assert_rows(read_lines(spark, path(folder)), lines.select("line"))


def test_write_lines_fails_if_output_exists(spark, path):
    lines = create_literal_df(spark, [("a",)], "line string")
    write_lines(lines, path("out"))
    with pytest.raises(FileExistsError):
        write_lines(lines, path("out"))


@pytest.mark.parametrize("small_file_bytes", [0, 1 << 20])
def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, path, small_file_bytes
):
    lines = [f"{n} " + "é" * (n * 37 % 90) for n in range(400)] + [
        "long " * 2000,
        "last",
    ]
    line_endings = ["\n", "\r\n", "\r"]
    (tmp_path / "big.txt").write_bytes(
        "".join(line + line_endings[n % 3] for n, line in enumerate(lines)).encode()
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "1001"}):
        numbered_lines = read_numbered_lines(spark, path("big.txt"), small_file_bytes)
        assert_rows(numbered_lines.drop("file_path"), enumerate(lines, start=1))


def test_documents_are_written_byte_for_byte(spark, tmp_path, path):
    documents = {"empty": "", "mixed.gz": f"{BOM}a\r\nb\rc"}
    write_documents(
        create_literal_df(spark, documents.items(), "file_name string, text string"),
        path("my files"),
    )
    assert {
        file.name: file.read_bytes().decode()
        for file in (tmp_path / "my files").iterdir()
    } == documents
