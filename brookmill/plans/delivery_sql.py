"""DuckDB reference queries for the delivery plans, including exact baselines for the approximate results."""

from brookmill.plans.shared_sql import IS_FIRST_DELIVERY, MESSAGES

_WITH_HIGH_WATERMARK = f"""(
    SELECT *, window_start + INTERVAL 5 MINUTE AS window_end,
           max(publish_time) OVER (
               ORDER BY epoch_us(delivery_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS high_mark
    FROM {MESSAGES}
)"""

LATE_MESSAGE_AUDIT = f"""
    SELECT message_id, delivery_time, window_end, epoch_us(high_mark) - epoch_us(window_end) AS late_micros, payload
    FROM {_WITH_HIGH_WATERMARK}
    WHERE high_mark >= window_end
"""

LATENESS_ALLOWANCE_LOSSES = f"""
    SELECT allowance_seconds, count(window_end) AS lost_rows, count(DISTINCT window_end) AS affected_windows,
           count(window_end) / (SELECT greatest(count(*), 1) FROM topic_messages) AS lost_share
    FROM (SELECT unnest([0, 60, 300, 1800, 7200, 86400]) AS allowance_seconds)
    LEFT JOIN {_WITH_HIGH_WATERMARK} ON high_mark >= window_end + to_seconds(allowance_seconds)
    GROUP BY allowance_seconds
"""

SUBSCRIPTION_BACKLOG = f"""
    WITH firsts AS (FROM topic_messages QUALIFY {IS_FIRST_DELIVERY}),
    minutes AS (
        SELECT minute_start, coalesce(sent, 0) AS published, coalesce(received, 0) AS delivered
        FROM (SELECT date_trunc('minute', publish_time) AS minute_start, count(*) AS sent FROM firsts GROUP BY ALL)
        FULL JOIN (
            SELECT date_trunc('minute', delivery_time) AS minute_start, count(*) AS received FROM firsts GROUP BY ALL
        ) USING (minute_start)
    )
    SELECT *, (sum(published - delivered) OVER (ORDER BY minute_start))::BIGINT AS backlog FROM minutes
"""

RUN_DELIVERY_AUDIT = f"""
    SELECT run_id, num_messages AS requested, count(message_id) AS deliveries,
           count(DISTINCT message_id) AS messages,
           count(DISTINCT number) FILTER (number BETWEEN 1 AND coalesce(num_messages, number)) AS numbers_seen,
           CASE WHEN requested IS NOT NULL THEN greatest(requested - numbers_seen, 0) END AS missing
    FROM (
        SELECT run_id FROM topic_messages WHERE run_id IS NOT NULL
        UNION
        SELECT run_id FROM publish_runs WHERE template_name IS NULL
    )
    LEFT JOIN publish_runs USING (run_id)
    LEFT JOIN {MESSAGES} USING (run_id)
    GROUP BY run_id, num_messages
"""

RUN_SEQUENCE_GAPS = f"""
    SELECT run_id, lag(number, 1, 0) OVER (PARTITION BY run_id ORDER BY number) + 1 AS first_missing,
           number - 1 AS last_missing, number - first_missing AS missing
    FROM (SELECT DISTINCT run_id, number::BIGINT AS number FROM {MESSAGES} WHERE run_id IS NOT NULL AND number >= 1)
    QUALIFY missing > 0
"""

RUN_ACHIEVED_RATE = f"""
    SELECT run_id, qps AS target_qps, sum(sent)::BIGINT AS messages,
           date_diff('second', min(second), max(second)) + 1 AS span_seconds, max(sent) AS peak_qps,
           count(*) FILTER (sent >= qps) AS seconds_on_target, messages / span_seconds AS achieved_qps
    FROM (
        SELECT run_id, date_trunc('second', publish_time) AS second, count(*) AS sent
        FROM (FROM game_messages QUALIFY {IS_FIRST_DELIVERY})
        GROUP BY ALL
    )
    JOIN publish_runs USING (run_id)
    WHERE qps > 0
    GROUP BY run_id, qps
"""

SORTED_DELAYS_BY_HOUR = """
    SELECT date_trunc('hour', publish_time) AS hour_start,
           list_sort(list(epoch_us(delivery_time) - epoch_us(publish_time))) AS delays
    FROM topic_messages
    GROUP BY ALL
"""

KEY_COUNTS_BY_DAY = f"""
    SELECT publish_day, msg_key, key_rows, (sum(key_rows) OVER (PARTITION BY publish_day))::BIGINT AS day_rows
    FROM (SELECT publish_time::DATE AS publish_day, msg_key, count(*) AS key_rows FROM {MESSAGES} GROUP BY ALL)
"""

DISTINCT_COUNTS_BY_PERIOD = f"""
    SELECT grain, period, count(*) AS deliveries, count(DISTINCT msg_key) AS distinct_keys,
           count(DISTINCT message_id) AS distinct_messages
    FROM (
        SELECT msg_key, message_id, unnest(['hour', 'day', 'all']) AS grain,
               unnest([strftime(publish_time, '%Y-%m-%dT%H'), strftime(publish_time, '%Y-%m-%d'), 'all']) AS period
        FROM {MESSAGES}
    )
    GROUP BY ALL
"""
