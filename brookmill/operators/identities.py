"""Resolve contact identities across name and email changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, split_part

from brookmill.operators.components import connected_components
from brookmill.operators.skew import HotKeys, join_skewed
from brookmill.session import materialize


def resolve_identities(lines: DataFrame) -> DataFrame:
    """Group lines transitively linked by name or email, returning ``line_id``, ``group_id`` and ``group_lines``.

    Lines missing a name or an email are dropped. Each name is a graph node identified by its smallest ``line_id``,
    so a group is a connected component and its ID is the smallest ``line_id`` in it.
    """
    name, email = (split_part("line", lit(","), lit(position)) for position in (1, 2))
    contacts = lines.select("line_id", name.alias("name"), email.alias("email")).filter(
        "name != '' AND email != ''"
    )
    pairs = materialize(
        contacts.groupBy("name", "email").agg(
            F.min("line_id").alias("node"), count("*").alias("lines")
        )
    )
    nodes = materialize(
        pairs.groupBy("name").agg(
            F.min("node").alias("node"), F.sum("lines").alias("lines")
        )
    )
    hot_names = HotKeys.find(contacts, "name")
    groups = _assign_name_groups(
        nodes, connected_components(_build_edges_by_email(pairs, nodes, hot_names))
    )
    return join_skewed(contacts.drop("email"), groups, "name", hot=hot_names).select(
        "line_id", "group_id", "group_lines"
    )


def _build_edges_by_email(
    pairs: DataFrame, nodes: DataFrame, hot_names: HotKeys
) -> DataFrame:
    """Link nodes sharing an email to the smallest one, so a placeholder email adds one edge per name, not per pair."""
    pairs_with_nodes = join_skewed(
        pairs.select("name", "email"),
        nodes.select("name", "node"),
        "name",
        hot=hot_names,
    )
    email_nodes = materialize(pairs_with_nodes.select("email", "node"))
    anchors = email_nodes.groupBy("email").agg(
        F.min("node").alias("anchor"), count("*").alias("names")
    )
    return join_skewed(
        email_nodes, anchors.filter(col("names") > 1), "email", "inner"
    ).select("node", "anchor")


def _assign_name_groups(nodes: DataFrame, components: DataFrame) -> DataFrame:
    group_id = coalesce("component", "node").alias("group_id")
    name_groups = materialize(
        nodes.join(components, "node", "left").select("name", "lines", group_id)
    )
    group_sizes = name_groups.groupBy("group_id").agg(
        F.sum("lines").alias("group_lines")
    )
    return join_skewed(name_groups.drop("lines"), group_sizes, "group_id")
