"""DuckDB reference queries for the enrichment plans."""

_SUCCEEDED = "http_status = 200 AND response_body != ''"

ENRICH_BY_CLIENT = """
    SELECT line_id, line, CASE WHEN md5(line) LIKE '0%' THEN 'ERROR' ELSE md5(line) END AS uuid
    FROM contact_lines
"""

ENRICH_WITH_RETRIES = f"""
    WITH successes AS (
        SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY called_at, call_id) AS attempt
        FROM lookup_calls
        QUALIFY attempt <= 4 AND {_SUCCEEDED}
    )
    SELECT line, coalesce(min(attempt), 4)::INTEGER AS attempts, count(attempt) > 0 AS resolved,
           coalesce(arg_min(response_body, attempt), 'ERROR') AS uuid
    FROM (SELECT DISTINCT line FROM contact_lines) LEFT JOIN successes ON lookup_key = line
    GROUP BY line
"""

ENRICH_WITH_CACHE = f"""
    WITH requests AS (SELECT DISTINCT load_date, line FROM contact_lines),
    first_answers AS (
        SELECT line, load_date AS answered_on, response_body
        FROM requests JOIN lookup_calls ON lookup_key = line AND called_at::DATE = load_date AND {_SUCCEEDED}
        QUALIFY row_number() OVER (PARTITION BY line ORDER BY called_at, call_id) = 1
    )
    SELECT load_date, requests.line,
           CASE WHEN answered_on IS NULL THEN 'failed' WHEN answered_on = load_date THEN 'service'
                ELSE 'cache' END AS source,
           coalesce(response_body, 'ERROR') AS uuid
    FROM requests LEFT JOIN first_answers ON first_answers.line = requests.line AND answered_on <= load_date
"""

ENRICH_AS_OF_LOAD = f"""
    WITH answers AS (
        FROM lookup_calls
        WHERE {_SUCCEEDED}
        QUALIFY call_id = max(call_id) OVER (PARTITION BY lookup_key, called_at)
    )
    SELECT line_id, coalesce(response_body, 'ERROR') AS uuid, called_at AS answered_at
    FROM contact_lines ASOF LEFT JOIN answers ON line = lookup_key AND (load_date + 1)::TIMESTAMPTZ > called_at
"""

STREAM_MATCH_LINES_TO_ANSWERS = """
    SELECT load_date, line, call_id, CASE WHEN call_id IS NULL THEN 'ERROR' ELSE response_body END AS uuid
    FROM (SELECT DISTINCT load_date, line FROM contact_lines)
    LEFT JOIN (FROM lookup_calls WHERE http_status = 200) ON lookup_key = line AND called_at::DATE = load_date
"""

LOOKUP_SERVICE_HEALTH = """
    SELECT * EXCLUDE (latencies), latencies[(50 * len(latencies) + 99) // 100] AS p50_ms,
           latencies[(99 * len(latencies) + 99) // 100] AS p99_ms
    FROM (
        SELECT date_trunc('hour', called_at) AS hour_start, count(*) AS calls,
               count(DISTINCT lookup_key) AS distinct_keys, count(*) FILTER (http_status IS NULL) AS io_failures,
               count(*) FILTER (http_status != 200) AS error_pages,
               count(*) FILTER (http_status = 200 AND coalesce(response_body, '') = '') AS empty_answers,
               list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies
        FROM lookup_calls
        GROUP BY hour_start
    )
"""
