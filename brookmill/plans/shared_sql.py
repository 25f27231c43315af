"""DuckDB SQL fragments shared by the reference queries. Parenthesized fragments are subqueries."""

_PADDING = r"'^[\x00-\x20]+|[\x00-\x20]+$'"

MESSAGES = f"""(
    SELECT *,
           time_bucket(INTERVAL 5 MINUTE, publish_time) AS window_start,
           CASE WHEN regexp_full_match(number_field, '[+-]?[0-9]+')
                THEN try_cast(number_field AS INTEGER) END AS number
    FROM (
        SELECT *,
               regexp_replace(split_part(coalesce(payload, ''), ',', 1), {_PADDING}, '', 'g') AS msg_key,
               regexp_replace(split_part(coalesce(payload, ''), ',', 2), {_PADDING}, '', 'g') AS number_field
        FROM topic_messages
    )
)"""

WINDOW_COUNTS = f"(SELECT window_start, msg_key, count(*) AS msg_count FROM {MESSAGES} GROUP BY ALL)"

IS_FIRST_DELIVERY = (
    "row_number() OVER (PARTITION BY message_id ORDER BY delivery_time) = 1"
)

CONTACTS = """(
    SELECT *,
           CASE WHEN len(fields) > 3 THEN 'too_many_fields'
                WHEN len(fields) = 3 AND count IS NULL THEN 'bad_count' END AS reason
    FROM (
        SELECT *, fields[1] AS name, fields[2] AS email,
               CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+')
                    THEN try_cast(fields[3] AS BIGINT) END AS count
        FROM (
            SELECT *, CASE WHEN regexp_full_match(line, ',+') THEN []
                           ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
            FROM contact_lines
        )
    )
)"""


def label_sql(expr: str) -> str:
    """Return SQL that computes the routing label for ``expr``."""
    return f"""CASE WHEN contains({expr}, 'Oru') THEN 'Oru' WHEN contains({expr}, 'Quilm') THEN 'Quilm'
                    WHEN contains({expr}, 'Tavrek') THEN 'Tavrek' ELSE 'Unknown' END"""


def word_count_sql(expr: str) -> str:
    """Return SQL that counts the space-separated words in ``expr``."""
    return f"""CASE WHEN regexp_full_match({expr}, ' +') THEN 0
                    ELSE len(string_split(regexp_replace(coalesce({expr}, ''), ' +$', ''), ' ')) END"""


def first_matching_rule_sql(expr: str) -> str:
    """Return a scalar subquery for the ID of the first rule that matches ``expr``."""
    return f"(SELECT min(rule_id) FROM keyword_rules WHERE keyword != '' AND contains({expr}, keyword))"
