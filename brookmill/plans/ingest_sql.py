"""DuckDB reference queries for the ingest plans."""

from brookmill.plans.shared_sql import IS_FIRST_DELIVERY, MESSAGES

STREAM_MESSAGES_TO_TABLE = """
    SELECT 'PubSubTesting' AS event_timestamp, 'PubSubTesting' AS processing_timestamp,
           'PubSubTesting' AS start_window_timestamp, 'PubSubTesting' AS end_window_timestamp, payload AS message
    FROM topic_messages
"""

BULK_ROWS_WITHOUT_CLOCK = "SELECT '1' AS qtr, 2::BIGINT AS sales FROM topic_messages"

STREAM_FROM_START_TIME = """
    SELECT message_id, publish_time, payload
    FROM topic_messages
    WHERE publish_time >= TIMESTAMPTZ '2024-03-10 00:00:00+00'
"""

STREAM_POISON_QUARANTINE = """
    SELECT CASE WHEN payload LIKE '%50%' THEN 'quarantine' ELSE 'main' END AS destination, message_id, payload
    FROM topic_messages
"""

STREAM_INGEST_METRICS = """
    SELECT count(*) AS messages, count(*) - count(payload) AS null_payloads,
           count(*) FILTER (payload = '') AS empty_payloads,
           coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
           coalesce(max(strlen(payload)), 0) AS largest_bytes,
           min(publish_time) AS oldest_publish, max(publish_time) AS newest_publish
    FROM topic_messages
"""

STREAM_ARCHIVE_WITH_RESTART = """
    SELECT publish_time::DATE AS publish_day, message_id, publish_time, payload,
           CASE WHEN delivery_time < TIMESTAMPTZ '2024-03-10 12:00:00+00' THEN 1 ELSE 2 END AS sitting
    FROM topic_messages
"""

STREAM_DEDUP_REDELIVERIES = f"""
    SELECT message_id, run_id, publish_time, delivery_time, payload
    FROM topic_messages
    QUALIFY {IS_FIRST_DELIVERY}
"""

STREAM_LATEST_MESSAGE_CELLS = f"""
    SELECT msg_key, message_id, publish_time, payload, count(*) OVER (PARTITION BY msg_key) AS deliveries
    FROM {MESSAGES}
    QUALIFY row_number() OVER (
        PARTITION BY msg_key ORDER BY publish_time DESC, message_id DESC, delivery_time DESC
    ) = 1
"""

MARK_EVERY_MILLIONTH = """
    SELECT row_number() OVER (ORDER BY delivery_time, message_id) AS row_no, payload AS message,
           CASE WHEN row_no % 1000000 = 0 THEN 'mark' ELSE 'testing' END AS testing,
           CASE WHEN row_no % 1000 = 0 THEN 'mark' ELSE 'testing' END AS testing_1000
    FROM topic_messages
"""

MESSAGE_NUMBERS = f"""
    SELECT message_id, number, number::VARCHAR AS number_text,
           CASE WHEN number_field = '' THEN 'missing' WHEN number IS NULL THEN 'not_an_int' END AS fault
    FROM {MESSAGES}
"""
