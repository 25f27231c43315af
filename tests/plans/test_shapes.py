"""Test physical plan properties that affect scalability."""

import re

import pytest

from brookmill.plans import (
    cells,
    contacts,
    delivery,
    enrichment,
    games,
    ingest,
    routing,
    text,
    windows,
)


@pytest.fixture
def explain(spark, awkward, capsys, monkeypatch):
    """Return a function that captures the physical plans of a result and all its intermediate checkpoints."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: df.explain("formatted") or original_checkpoint(df),
    )

    def capture_physical_plan(plan) -> str:
        plan(spark, awkward.path).explain("formatted")
        return capsys.readouterr().out

    return capture_physical_plan


@pytest.mark.parametrize(
    "plan",
    [
        text.words_per_line,
        ingest.message_numbers,
        contacts.contacts_recover_rejects,
        routing.grep_all_matches,
    ],
)
def test_row_level_transformations_do_not_shuffle(explain, plan):
    assert "Exchange" not in explain(plan)


@pytest.mark.parametrize("plan", [windows.window_top_keys, text.sample_lines_per_label])
def test_top_n_applies_partial_limit_before_shuffle(explain, plan):
    assert re.search(r"row_number\(\), \d+, Partial", explain(plan))


@pytest.mark.parametrize(
    "plan",
    [
        contacts.contact_changes_between_loads,
        delivery.late_message_audit,
        delivery.run_delivery_audit,
        delivery.run_sequence_gaps,
        delivery.subscription_backlog,
        enrichment.enrich_as_of_load,
        enrichment.lookup_service_health,
        games.template_conformance,
        text.text_file_scan,
        windows.window_count_rollup,
    ],
)
def test_plan_avoids_single_partition_cross_joins_and_python_udfs(explain, plan):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow", explain(plan)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(explain):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(written_at",
        explain(cells.cell_snapshot_as_of),
    )
    assert "payload" not in explain(delivery.approx_delivery_delay_quantiles)
    assert "payload" not in explain(delivery.run_achieved_rate)


def test_lateness_audit_shuffles_payloads_once_without_checkpointing(explain):
    physical_plan = explain(delivery.late_message_audit)
    assert len(re.findall(r"\) Exchange\nInput .*payload", physical_plan)) == 1
    assert physical_plan.count("== Physical Plan ==") == 1
