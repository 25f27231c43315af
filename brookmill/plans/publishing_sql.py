"""DuckDB reference queries for the publishing plans, excluding random and wall-clock-dependent values."""

from brookmill.plans.shared_sql import MESSAGES

_NUMBERED = """(
    SELECT *, unnest(generate_series(1, num_messages)) AS n
    FROM publish_runs
    WHERE topic IS NOT NULL AND num_messages > 0
)"""

NAME_MESSAGES_WITHOUT_PAYLOAD = (
    f"SELECT run_id, n, topic FROM {_NUMBERED} WHERE template_name IS NULL"
)

MISSING_MESSAGES_WITHOUT_PAYLOAD = f"""
    FROM ({NAME_MESSAGES_WITHOUT_PAYLOAD}) AS sent
    WHERE NOT EXISTS (FROM {MESSAGES} WHERE run_id = sent.run_id AND number = sent.n)
"""

REPEAT_SAMPLE_MESSAGE = f"""
    SELECT run_id, n, topic, sample_message AS payload
    FROM {_NUMBERED} JOIN message_templates USING (template_name)
    WHERE json_valid(sample_message)
"""

SCHEDULED_TICKS = f"""
    SELECT template_name, run_id, n - 1 AS seq, topic,
           start_time + to_microseconds((n - 1) * 1000000 // qps) AS due_time, 0 AS attribute_count
    FROM {_NUMBERED}
    WHERE qps > 0
"""

SEQUENCES_WITHOUT_CLOCK = (
    "SELECT run_id, unnest(range(coalesce(num_messages, 1000))) AS n FROM publish_runs"
)

SEED_THEN_COUNT_WINDOWS = f"""
    SELECT topic, time_bucket(INTERVAL 5 MINUTE, start_time + to_seconds(n - 1)) AS window_start,
           ['Oru', 'Quilm', 'Tavrek', 'Brenzo', 'Yulmi', 'Jaskel'][(n - 1) % 6 + 1] AS msg_key,
           count(*) AS msg_count
    FROM {_NUMBERED}
    WHERE template_name IS NULL
    GROUP BY ALL
"""

SCHEDULED_LOAD_BY_HOUR = """
    WITH paced AS (
        SELECT qps, start_time, start_time + to_microseconds(num_messages * 1000000 // qps) AS end_time
        FROM publish_runs
        WHERE topic IS NOT NULL AND qps > 0 AND coalesce(num_messages, 1) > 0
    ),
    extent AS (
        SELECT date_trunc('hour', min(start_time)) AS first, max(coalesce(end_time, start_time)) AS last FROM paced
    ),
    instants AS (
        SELECT start_time AS instant, 1 AS starts FROM paced
        UNION ALL SELECT unnest(generate_series(first, last, INTERVAL 1 HOUR)), 0 FROM extent
    ),
    rates AS (
        SELECT date_trunc('hour', instant) AS hour_start, starts,
               (SELECT sum(qps) FROM paced WHERE start_time <= instant AND coalesce(end_time > instant, true)) AS rate
        FROM instants
    )
    SELECT hour_start, sum(starts)::BIGINT AS runs_started, coalesce(max(rate), 0)::BIGINT AS peak_qps,
           greatest(ceil(peak_qps / 2500), 1)::BIGINT AS cores
    FROM rates
    GROUP BY hour_start
    HAVING runs_started > 0 OR peak_qps > 0
"""
