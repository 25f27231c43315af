import random
from collections import Counter
from datetime import timedelta

from pyspark.ml import PipelineModel

from brookmill.operators.classifier import suggest_labels, train_router
from brookmill.operators.forecast import backtest_last_day
from brookmill.operators.routing import sample_per_label
from brookmill.operators.themes import assign_themes, describe_themes
from brookmill.session import create_literal_df
from tests.support import assert_rows, utc_timestamp, to_multiset

THEMES = ("sea", "hill", "town", "farm")


def _generate_themed_lines(count: int) -> list[tuple[str, str]]:
    rng = random.Random(5)
    themes = rng.choices(THEMES, k=count)
    return [
        (theme, " ".join(f"{stem}{rng.randint(1, 40)}" for stem in [theme, "any"] * 4))
        for theme in themes
    ]


def test_saved_router_predicts_from_context_without_keyword_leakage(spark, path):
    training_rows = [
        (theme.upper(), f"{theme.upper()} {line}")
        for theme, line in _generate_themed_lines(400)
    ]
    keywords = [theme.upper() for theme in THEMES]
    train_router(
        create_literal_df(spark, training_rows, "label string, line string"), keywords
    ).save(path("model"))
    lines_df = create_literal_df(
        spark, [("SEA SEA hill3",), ("TOWN",), ("",)], "line string"
    )
    conflicting, keyword_only, blank = (
        suggest_labels(lines_df, PipelineModel.load(path("model")))
        .drop("line")
        .collect()
    )
    assert conflicting.suggested == "HILL"
    assert keyword_only == blank


def test_duplicate_training_rows_do_not_affect_router(spark):
    def train_and_predict(rows):
        router = train_router(
            create_literal_df(spark, rows, "label string, line string"), keywords=[]
        )
        return suggest_labels(
            create_literal_df(spark, [("sea1 any2 any3",)], "line string"), router
        )

    rows = _generate_themed_lines(200)
    assert_rows(train_and_predict(rows + rows[:1] * 5000), train_and_predict(rows))


def test_clustering_recovers_ground_truth_themes_and_top_words(spark):
    true_themes = {line: theme for theme, line in _generate_themed_lines(600)}
    assigned_df = assign_themes(
        create_literal_df(
            spark, [(line,) for line in [*true_themes, "", "?"]], "line string"
        ),
        4,
        seed=1,
    )
    pair_counts = Counter(
        (row.theme, true_themes.get(row.line)) for row in assigned_df.collect()
    )
    assert pair_counts.pop((None, None)) == 2
    theme_by_cluster = dict(pair for pair, _ in pair_counts.most_common(4))
    assert sorted(theme_by_cluster.values()) == sorted(THEMES)
    assert sum(pair_counts[pair] for pair in theme_by_cluster.items()) >= 0.95 * len(
        true_themes
    )
    for cluster in (
        describe_themes(assigned_df, words=5).filter("theme IS NOT NULL").collect()
    ):
        assert [word.rstrip("0123456789") for word in cluster.typical_words] == [
            theme_by_cluster[cluster.theme]
        ] * 5


def test_sample_depends_on_seed_but_not_partitioning(spark):
    rows = [(line_id, *row) for line_id, row in enumerate(_generate_themed_lines(200))]
    lines_df = create_literal_df(spark, rows, "line_id long, label string, line string")
    sample_df = sample_per_label(lines_df, 10, seed=1)
    assert_rows(
        sample_per_label(lines_df.repartition(3, "line"), 10, seed=1), sample_df
    )
    assert to_multiset(sample_per_label(lines_df, 10, seed=2)) != to_multiset(sample_df)


def test_forecast_ignores_holdout_day_and_outlier_spikes(spark):
    def get_predictions(*timestamps):
        messages_df = create_literal_df(
            spark, [(timestamp,) for timestamp in timestamps], "publish_time timestamp"
        )
        return to_multiset(
            backtest_last_day(messages_df).filter("predicted > 0").select("predicted")
        )

    history = [
        utc_timestamp("08:00") + timedelta(minutes=minute) for minute in range(60)
    ] + [utc_timestamp("08:00")] * 1000
    baseline = get_predictions(*history, utc_timestamp("03:00", day=12))
    assert baseline == get_predictions(
        *history, *[utc_timestamp("08:00", day=12)] * 500
    )
    (((volume,), window_count),) = baseline.items()
    assert window_count == 12 and 5 <= volume < 7
    assert not get_predictions(*history)
