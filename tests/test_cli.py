from pathlib import Path

import pytest

from brookmill.cli import COMMANDS, main
from brookmill.sinks.tables import read_table
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


def _run_cli(command: str, *flags: str, **options) -> None:
    main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_command_supports_help_and_enforces_required_options(command, capsys):
    for flags, exit_code in ((["--help"], 0), ([], 2)):
        with pytest.raises(SystemExit) as exc_info:
            _run_cli(command, *flags)
        assert exc_info.value.code == exit_code
    assert "the following arguments are required" in capsys.readouterr().err


def test_grep(path):
    Path(path("in.txt")).write_text("b a\nc\n")
    _run_cli(
        "grep", "--keywords", "a", "b", source=path("in.txt"), output_folder=path("out")
    )
    contents = {file.name: file.read_text() for file in Path(path("out")).iterdir()}
    assert contents == {"a.txt": "b a\n", "Unknown.txt": "c\n"}


def test_seeded_topic_is_counted_after_heartbeat_closes_window(spark, path, capsys):
    _run_cli(
        "seed-topic", topics=path("topics"), topic="names", num_messages=25, names="Oru"
    )
    _run_cli(
        "heartbeat", topics=path("topics"), topic="names", instant="2100-01-01T00:00"
    )
    source_options = {
        "source": path("topics"),
        "source_topic": "names",
        "checkpoint": path("counter"),
    }
    _run_cli("count-windows", "--drain", **source_options, table=path("t"), size=60)
    _run_cli("show", table=path("t"))
    assert "Oru25" in capsys.readouterr().out
    _run_cli("backfill", messages=path("topics"), table=path("rebuilt"))
    assert_rows(
        read_table(spark, path("rebuilt")).select("msg_key", "msg_count"), [("Oru", 25)]
    )


def test_example_template_is_published_and_scored(spark, path):
    template = Path(__file__).parent.parent / "examples/game_event.json"
    publish_options = {
        "topics": path("topics"),
        "topic": "games",
        "qps": 1000,
        "num_messages": 200,
    }
    _run_cli(
        "publish-template",
        template=template,
        checkpoint=path("publisher"),
        **publish_options,
    )
    _run_cli(
        "team-scores",
        "--drain",
        source=path("topics"),
        checkpoint=path("scorer"),
        table=path("t"),
    )
    assert_rows(
        read_table(spark, path("t")).selectExpr("sum(events)", "count(DISTINCT team)"),
        [(200, 4)],
    )


def test_enriched_load_with_call_log(spark, awkward, path):
    Path(path("in.csv")).write_text("nobody asked\nother\n")
    _run_cli(
        "create-table",
        table=path("t"),
        schema="uuid string, name string, email string, count bigint",
    )
    sink_paths = {
        "table": path("t"),
        "cells": path("cells"),
        "rejects": path("rejects"),
    }
    lookup_path = f"{awkward.path}/lookup_calls.parquet"
    _run_cli(
        "load-enriched-contacts",
        source=path("in.csv"),
        lookup=lookup_path,
        load_date="2024-03-06",
        **sink_paths,
    )
    assert_rows(
        read_table(spark, path("t")).select("uuid", "name"),
        [("stray", "nobody asked"), ("ERROR", "other")],
    )


def test_suggest_labels_uses_saved_router(spark, awkward, path):
    options = {
        "lines": f"{awkward.path}/text_lines.parquet",
        "keywords": "moss",
        "model": path("model"),
    }
    _run_cli("save-router", **options)
    _run_cli("suggest-labels", **options, output=path("out"))
    assert_rows(
        spark.read.parquet(path("out")).select("suggested").distinct(), [("moss",)]
    )


def test_user_errors_exit_with_one_line_message(path):
    with pytest.raises(SystemExit, match="brookmill clean-cells: there is no table at"):
        _run_cli("clean-cells", cells=path("mistyped"))
    with pytest.raises(SystemExit, match="there is no plan text.mistyped"):
        _run_cli("plan", name="text.mistyped", data=path("data"))


def test_plan_result_can_be_saved(spark, awkward, path):
    _run_cli("plan", name="text.words_per_line", data=awkward.path, output=path("out"))
    assert spark.read.parquet(path("out")).count() == len(
        awkward.query("FROM text_lines")
    )
