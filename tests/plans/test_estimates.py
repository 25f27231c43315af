"""Check the accuracy of approximation and forecasting plans against exact results."""

import math
from bisect import bisect_left, bisect_right

from brookmill.plans import cells, delivery, windows
from brookmill.plans.cells_sql import KNOWN_LINES
from brookmill.plans.delivery_sql import (
    DISTINCT_COUNTS_BY_PERIOD,
    KEY_COUNTS_BY_DAY,
    SORTED_DELAYS_BY_HOUR,
)
from brookmill.plans.windows_sql import LAST_DAY_VOLUMES_AND_HOURLY_MEANS
from tests.support import records


def _index_by_key(rows: list[dict], *key_columns: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[column] for column in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, dataset):
    estimates = _index_by_key(
        records(delivery.approx_delivery_delay_quantiles(spark, dataset.path)),
        "hour_start",
    )
    exact = _index_by_key(dataset.records(SORTED_DELAYS_BY_HOUR), "hour_start")
    assert estimates.keys() == exact.keys()
    for hour, row in estimates.items():
        delays = exact[hour]["delays"]
        assert row["deliveries"] == len(delays)
        assert row["p50_micros"] <= row["p90_micros"] <= row["p99_micros"]
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_micros"]
            tolerance = 0.002 * len(delays) + 1
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(delays) * percentile / 100
                <= max_rank + tolerance
            )


def test_heavy_keys_include_all_heavy_hitters_and_no_infrequent_keys(spark, dataset):
    estimates = _index_by_key(
        records(delivery.approx_heavy_keys(spark, dataset.path)),
        "publish_day",
        "msg_key",
    )
    exact = _index_by_key(dataset.records(KEY_COUNTS_BY_DAY), "publish_day", "msg_key")
    assert {
        key for key, row in exact.items() if 100 * row["key_rows"] >= row["day_rows"]
    } <= estimates.keys()
    for key, row in estimates.items():
        assert row["day_rows"] == exact[key]["day_rows"]
        assert exact[key]["key_rows"] >= 0.008 * row["day_rows"]
        assert (
            abs(row["estimated_count"] - exact[key]["key_rows"])
            <= 0.002 * row["day_rows"]
        )


def test_distinct_counts_are_within_five_percent(spark, dataset):
    estimates = _index_by_key(
        records(delivery.stream_approx_distinct_keys(spark, dataset.path)),
        "grain",
        "period",
    )
    exact = _index_by_key(dataset.records(DISTINCT_COUNTS_BY_PERIOD), "grain", "period")
    assert estimates.keys() == exact.keys()
    for period, expected in exact.items():
        assert estimates[period]["deliveries"] == expected["deliveries"]
        for metric in ("distinct_keys", "distinct_messages"):
            assert abs(estimates[period][metric] - expected[metric]) <= max(
                2, 0.05 * expected[metric]
            )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, dataset):
    estimates = _index_by_key(
        records(cells.approx_known_row_keys(spark, dataset.path)), "line_id"
    )
    exact = _index_by_key(dataset.records(KNOWN_LINES), "line_id")
    assert estimates.keys() == exact.keys()
    accepted_lines = {
        row["line"]
        for key, row in exact.items()
        if estimates[key]["maybe_known"] is True
    }
    rejected_lines = {
        row["line"]
        for key, row in exact.items()
        if estimates[key]["maybe_known"] is False
    }
    unknown_lines = {row["line"] for row in exact.values() if not row["known"]}
    assert accepted_lines ^ rejected_lines == {row["line"] for row in exact.values()}
    assert rejected_lines <= unknown_lines
    assert len(accepted_lines & unknown_lines) <= 0.01 * len(unknown_lines) + 3


def test_forecast_covers_last_day_within_tolerance_of_baseline_error(spark, dataset):
    forecast = _index_by_key(
        records(windows.forecast_window_volume(spark, dataset.path)), "window_start"
    )
    baseline = _index_by_key(
        dataset.records(LAST_DAY_VOLUMES_AND_HOURLY_MEANS), "window_start"
    )
    assert len(forecast) == 288
    assert forecast.keys() == baseline.keys()
    assert all(
        row["actual"] == baseline[key]["actual"] for key, row in forecast.items()
    )
    assert all(0 <= row["predicted"] < math.inf for row in forecast.values())
    total_abs_error = sum(
        abs(row["predicted"] - row["actual"]) for row in forecast.values()
    )
    assert total_abs_error <= 1.1 * sum(
        abs(row["hourly_mean"] - row["actual"]) for row in baseline.values()
    )
