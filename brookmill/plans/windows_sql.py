"""DuckDB reference queries for the window plans."""

from brookmill.plans.shared_sql import (
    IS_FIRST_DELIVERY,
    MESSAGES,
    WINDOW_COUNTS,
    word_count_sql,
)

_TIMESTAMP_FORMAT = "'%Y-%m-%dT%H:%M:%S.%gZ'"
_BY_HALF_DAY = f"(SELECT *, time_bucket(INTERVAL 12 HOUR, delivery_time) AS half_day FROM {MESSAGES})"

WINDOW_ENVELOPES_WITHOUT_CLOCK = f"""
    SELECT strftime(window_start + INTERVAL 299999 MILLISECOND, {_TIMESTAMP_FORMAT}) AS event_timestamp,
           strftime(window_start, {_TIMESTAMP_FORMAT}) AS start_window_timestamp,
           strftime(window_start + INTERVAL 5 MINUTE, {_TIMESTAMP_FORMAT}) AS end_window_timestamp,
           msg_key || msg_count AS message, msg_key, msg_count
    FROM {WINDOW_COUNTS}
"""

STREAM_SLIDING_COUNTS = f"""
    SELECT opens AS window_start, opens + INTERVAL 60 SECOND AS window_end, msg_key, count(*) AS msg_count
    FROM (
        SELECT msg_key, time_bucket(INTERVAL 30 SECOND, publish_time) - to_seconds(unnest([0, 30])) AS opens
        FROM {MESSAGES}
    )
    GROUP BY ALL
"""

STREAM_SLIDING_WORD_TOTALS = f"""
    SELECT opens AS window_start, opens + INTERVAL 119999 MILLISECOND AS window_timestamp,
           count(*) AS messages, sum(words)::BIGINT AS num_words
    FROM (
        SELECT {word_count_sql("payload")} AS words,
               time_bucket(INTERVAL 30 SECOND, publish_time) - to_seconds(unnest([0, 30, 60, 90])) AS opens
        FROM topic_messages
    )
    GROUP BY ALL
"""

STREAM_RUN_SESSIONS = """
    WITH marked AS (
        SELECT run_id, publish_time,
               epoch_us(publish_time) - lag(epoch_us(publish_time)) OVER in_order > 300000000 AS after_pause
        FROM topic_messages
        WHERE run_id IS NOT NULL
        WINDOW in_order AS (PARTITION BY run_id ORDER BY publish_time)
    )
    SELECT run_id, min(publish_time) AS first_publish, max(publish_time) AS last_publish, count(*) AS deliveries
    FROM (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY run_id ORDER BY publish_time) AS session_no
        FROM marked
    )
    GROUP BY run_id, session_no
"""

STREAM_WINDOW_COUNTS_DROP_LATE = f"""
    WITH marks AS (
        SELECT half_day, max(max(publish_time)) OVER (
            ORDER BY half_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
        FROM {_BY_HALF_DAY}
        GROUP BY half_day
    )
    SELECT window_start, msg_key, count(*) AS msg_count
    FROM {_BY_HALF_DAY} JOIN marks USING (half_day)
    WHERE (newest_before IS NULL OR newest_before < window_start + INTERVAL 5 MINUTE)
      AND (SELECT max(publish_time) FROM topic_messages) >= window_start + INTERVAL 5 MINUTE
    GROUP BY ALL
"""

STREAM_WINDOW_COUNTS_UPSERT = f"""
    SELECT window_start, msg_key, sum(arrived)::BIGINT AS msg_count, arg_min(arrived, half_day) AS first_count,
           count(*) - 1 AS revisions
    FROM (SELECT window_start, msg_key, half_day, count(*) AS arrived FROM {_BY_HALF_DAY} GROUP BY ALL)
    GROUP BY ALL
"""

WINDOW_COUNTS_BACKFILL = f"""
    SELECT window_start::DATE AS window_day, window_start, msg_key, count(*) AS msg_count
    FROM (FROM {MESSAGES} QUALIFY {IS_FIRST_DELIVERY})
    GROUP BY ALL
"""

WINDOW_TOP_KEYS = f"""
    SELECT window_start,
           (row_number() OVER (PARTITION BY window_start ORDER BY msg_count DESC, msg_key))::INTEGER AS place,
           msg_key, msg_count, msg_count / sum(msg_count) OVER (PARTITION BY window_start) AS share
    FROM {WINDOW_COUNTS}
    QUALIFY place <= 3
"""

WINDOW_COUNT_ROLLUP = f"""
    SELECT grain, period, msg_key, sum(counted)::BIGINT AS msg_count, count(*) AS active_windows,
           max(counted) AS peak_count, first(window_start ORDER BY counted DESC, window_start) AS peak_start
    FROM (
        SELECT window_start, msg_key, msg_count AS counted, unnest(['hour', 'day', 'all']) AS grain,
               unnest([strftime(window_start, '%Y-%m-%dT%H'), strftime(window_start, '%Y-%m-%d'), 'all']) AS period
        FROM {WINDOW_COUNTS}
    )
    GROUP BY ALL
"""

WINDOW_KEY_BURSTS = f"""
    WITH counts AS {WINDOW_COUNTS}
    SELECT now.window_start, now.msg_key, now.msg_count, coalesce(sum(past.msg_count), 0)::BIGINT AS prior_count
    FROM counts AS now
    LEFT JOIN counts AS past
           ON past.msg_key = now.msg_key
          AND past.window_start < now.window_start AND past.window_start >= now.window_start - INTERVAL 1 HOUR
    WHERE now.window_start >= (SELECT min(window_start) FROM counts) + INTERVAL 1 HOUR
    GROUP BY ALL
    HAVING now.msg_count >= 3 AND 3 * now.msg_count > prior_count
"""

LAST_DAY_VOLUMES_AND_HOURLY_MEANS = f"""
    WITH days AS (SELECT DISTINCT date_trunc('day', publish_time) AS day FROM topic_messages),
    volumes AS (
        SELECT day = (SELECT max(day) FROM days) AS is_last, window_start, count(message_id) AS volume
        FROM (SELECT day, day + to_minutes(unnest(range(0, 1440, 5))) AS window_start FROM days)
        LEFT JOIN {MESSAGES} USING (window_start)
        GROUP BY day, window_start
    )
    SELECT window_start, volume AS actual,
           (SELECT coalesce(avg(volume), 0) FROM volumes AS past
            WHERE NOT is_last AND hour(past.window_start) = hour(test.window_start)) AS hourly_mean
    FROM volumes AS test
    WHERE is_last
"""

STREAM_CLOSE_IDLE_WINDOWS = f"""
    SELECT *, CASE WHEN window_start < TIMESTAMPTZ '2024-03-10 04:00:00+00' THEN 1 ELSE 2 END AS phase
    FROM {WINDOW_COUNTS}
"""
