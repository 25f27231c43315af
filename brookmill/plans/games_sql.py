"""DuckDB reference queries for the game event plans."""

_WITH_OBJECT = """(
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
              END AS object
    FROM game_messages
)"""


def _json_field_sql(path: str, *json_types: str) -> str:
    """Return SQL that extracts a field as text, or NULL if its type is not in ``json_types``."""
    return f"CASE WHEN json_type(object, '$.{path}') IN {list(json_types)} THEN object ->> '$.{path}' END"


_EVENTS = f"""(
    SELECT message_id, delivery_time, {_json_field_sql("event_id", "VARCHAR")} AS event_id,
           try_cast({_json_field_sql("seq", "BIGINT", "UBIGINT")} AS BIGINT) AS seq,
           {_json_field_sql("event_time", "VARCHAR")} AS time_text,
           CASE WHEN strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%gZ') = time_text
                THEN try_cast(time_text AS TIMESTAMPTZ) END AS event_time,
           try_cast({_json_field_sql("player.id", "BIGINT", "UBIGINT")} AS BIGINT) AS player_id,
           {_json_field_sql("player.team", "VARCHAR")} AS team,
           try_cast({_json_field_sql("score", "BIGINT", "UBIGINT", "DOUBLE")} AS DOUBLE) AS score,
           try_cast({_json_field_sql("won", "BOOLEAN")} AS BOOLEAN) AS won,
           CASE WHEN json_type(object, '$.items') = 'ARRAY'
                 AND list_has_all(['VARCHAR'], json_type(object, '$.items[*]'))
                THEN object ->> '$.items[*]' END AS items
    FROM {_WITH_OBJECT}
    WHERE object IS NOT NULL
)"""

STREAM_GAME_EVENTS_TO_TABLE = f"""
    SELECT message_id, event_id, seq, event_time, player_id, team, score, won, items FROM {_EVENTS}
"""

STREAM_TEAM_SCORES = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, team, count(*) AS events,
           count(*) FILTER (won) AS wins, sum(score) AS total_score
    FROM (
        FROM {_EVENTS}
        WHERE event_id IS NOT NULL AND team IS NOT NULL AND score IS NOT NULL AND event_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_time, message_id) = 1
    )
    GROUP BY ALL
"""

STREAM_STAMP_ATTRIBUTES = f"""
    WITH stamped AS (
        SELECT message_id, payload, list_filter(
            coalesce(msg_attributes, []) || [
                struct_pack(attr_name := 'eventId', attr_value := {_json_field_sql("event_id", "VARCHAR")}),
                struct_pack(attr_name := 'eventTimestamp', attr_value := {_json_field_sql("event_time", "VARCHAR")})
            ],
            lambda entry: entry.attr_name IS NOT NULL AND entry.attr_value IS NOT NULL
        ) AS entries
        FROM {_WITH_OBJECT}
    )
    SELECT message_id, payload, list_sort(list_transform(
        list_filter(entries, lambda entry, place: NOT list_contains(names[place + 1:], entry.attr_name)),
        lambda entry: entry.attr_name || '=' || entry.attr_value
    )) AS attributes
    FROM (SELECT *, list_transform(entries, lambda entry: entry.attr_name) AS names FROM stamped)
"""
