"""Pure-Python reference implementations for results that have no SQL reference query."""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime

KEYWORDS = ("Oru", "Quilm", "Tavrek")


def classify_line(line: str) -> str:
    return next((keyword for keyword in KEYWORDS if keyword in line), "Unknown")


def parse_timestamp(text) -> datetime | None:
    if not isinstance(text, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", text
    ):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=UTC)
    except ValueError:
        return None


def parse_json_object(payload: str | None) -> dict | None:
    try:
        value = json.loads(payload or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def conforms_to_rule(value, rule: dict) -> bool:
    validators = {
        "uuid": lambda: type(value) is str
        and re.fullmatch(r"[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}", value),
        "timestamp": lambda: parse_timestamp(value),
        "sequence": lambda: type(value) is int and value >= 0,
        "integer": lambda: type(value) is int and rule["min"] <= value <= rule["max"],
        "double": lambda: type(value) in (int, float)
        and rule["min"] <= value <= rule["max"],
        "boolean": lambda: type(value) is bool,
        "choice": lambda: value in rule["values"],
        "struct": lambda: type(value) is dict
        and all(conforms_to_rule(value.get(n), r) for n, r in rule["fields"].items()),
        "array": lambda: type(value) is list
        and [conforms_to_rule(v, rule["of"]) for v in value] == [True] * rule["length"],
    }
    return bool(validators[rule["kind"]]())


def select_keywords_greedily(lines: list[str], max_keywords: int) -> list[tuple]:
    selections = []
    for step in range(1, max_keywords + 1):
        line_counts = Counter(token for line in lines for token in set(line.split(" ")))
        candidates = [
            token
            for token in line_counts
            if len(token) >= 4 and token.isascii() and token.isalpha()
        ]
        if not candidates:
            break
        keyword = min(candidates, key=lambda token: (-line_counts[token], token))
        remaining_lines = [line for line in lines if keyword not in line]
        selections.append(
            (
                step,
                keyword,
                line_counts[keyword],
                len(lines) - len(remaining_lines),
                len(remaining_lines),
            )
        )
        lines = remaining_lines
    return selections


def components(edges) -> list[set]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    connected_components = []
    while neighbours:
        visited, frontier = set(), {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours.pop(node)
            } - visited
        connected_components.append(visited)
    return connected_components
