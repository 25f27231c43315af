from brookmill.plans import contacts
from brookmill.plans.contacts_sql import (
    ENRICHED_STORES_WITHOUT_TAG,
    STRICTLY_LOADED_STORES_WITHOUT_TAG,
)
from tests import brute_force
from tests.support import assert_rows


def _is_run_tag(tag: str) -> bool:
    return tag.startswith("value_") and 0 <= float(tag.removeprefix("value_")) < 60


def test_strict_loads_stop_at_last_valid_day_with_one_tag_per_run(spark, dataset):
    stores_df = contacts.contacts_to_two_stores(spark, dataset.path)
    assert_rows(
        stores_df.drop("cell_value"), dataset.query(STRICTLY_LOADED_STORES_WITHOUT_TAG)
    )
    runs = (
        stores_df.filter("store = 'cells'")
        .select("load_date", "cell_value")
        .distinct()
        .collect()
    )
    load_dates, tags = zip(*runs, strict=True)
    assert len(load_dates) == len(set(load_dates)) == len(set(tags))
    assert all(map(_is_run_tag, tags))


def test_enriched_load_writes_both_stores_with_one_run_tag(spark, dataset):
    stores_df = contacts.enriched_contacts_to_two_stores(spark, dataset.path)
    assert_rows(
        stores_df.drop("cell_value"), dataset.query(ENRICHED_STORES_WITHOUT_TAG)
    )
    ((tag,),) = (
        stores_df.filter("store = 'cells'").select("cell_value").distinct().collect()
    )
    assert _is_run_tag(tag)


def test_identity_groups_match_connected_components(spark, dataset):
    edges = []
    for row in dataset.records("FROM contact_lines"):
        name, email, *_ = f"{row['line']},".split(",")
        if name and email:
            edges += [
                (("line", row["line_id"]), ("name", name)),
                (("line", row["line_id"]), ("email", email)),
            ]
    groups = [
        [value for kind, value in nodes if kind == "line"]
        for nodes in brute_force.components(edges)
    ]
    expected = [
        (line_id, min(group), len(group)) for group in groups for line_id in group
    ]
    assert_rows(contacts.contact_identity_groups(spark, dataset.path), expected)
