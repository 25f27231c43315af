"""DuckDB reference queries for the routing plans."""

from brookmill.plans.shared_sql import MESSAGES, label_sql, first_matching_rule_sql

LABELLED_LINES = f"SELECT {label_sql('line')} AS label, line FROM text_lines"

GREP_TO_FILES = f"SELECT label || '.txt' AS file_name, line FROM ({LABELLED_LINES})"

GREP_RERUN_OVER_OLD_FILES = f"""
    WITH second_run AS (
        SELECT CASE WHEN contains(line, 'Brenzo') THEN 'Brenzo.txt' WHEN contains(line, 'Oru') THEN 'Oru.txt'
                    ELSE 'Unknown.txt' END AS file_name, line
        FROM text_lines
    )
    SELECT file_name, line, count(*) AS copies
    FROM (
        FROM second_run
        UNION ALL
        FROM ({GREP_TO_FILES}) WHERE file_name NOT IN (SELECT file_name FROM second_run)
    )
    GROUP BY ALL
"""

KEYWORD_LISTS = f"""
    WITH numbered AS (
        SELECT *, (row_number() OVER (PARTITION BY keyword ORDER BY line_id) + 999) // 1000 AS page_no
        FROM (SELECT {label_sql("line")} AS keyword, line_id, line FROM text_lines)
    )
    SELECT keyword, coalesce(page_no, 1) AS page_no,
           coalesce(list(line ORDER BY line_id) FILTER (line IS NOT NULL), []) AS lines
    FROM (VALUES ('Oru'), ('Quilm')) AS listed(keyword) LEFT JOIN numbered USING (keyword)
    WHERE EXISTS (FROM text_lines)
    GROUP BY keyword, numbered.page_no
"""

GREP_BY_RULE_TABLE = f"""
    SELECT rule_id, coalesce(keyword, 'Unknown') AS label, line
    FROM (SELECT {first_matching_rule_sql("line")} AS rule_id, line FROM text_lines)
    LEFT JOIN keyword_rules USING (rule_id)
"""

GREP_ALL_MATCHES = """
    SELECT line_id, keyword, instr(line, keyword)::INTEGER AS first_position,
           (len(string_split(line, keyword)) - 1)::INTEGER AS occurrences
    FROM text_lines
    JOIN (SELECT DISTINCT keyword FROM keyword_rules WHERE keyword != '') ON contains(line, keyword)
"""

KEYWORD_RULE_COVERAGE = """
    WITH hits AS (
        SELECT rule_id, min(rule_id) OVER (PARTITION BY line_id) AS winner
        FROM text_lines JOIN keyword_rules ON keyword != '' AND contains(line, keyword)
    )
    SELECT rule_id, keyword,
           (SELECT count(*) FROM hits WHERE hits.rule_id = rules.rule_id) AS matched_lines,
           (SELECT count(*) FROM hits WHERE hits.rule_id = rules.rule_id AND winner = rule_id) AS won_lines,
           (SELECT winner FROM hits WHERE hits.rule_id = rules.rule_id AND winner != rule_id
            GROUP BY winner ORDER BY count(*) DESC, winner LIMIT 1) AS hidden_by
    FROM keyword_rules AS rules
"""

STREAM_GREP_TO_FOLDERS = f"""
    SELECT {label_sql("payload")} AS label, publish_time::DATE AS publish_day, message_id, payload
    FROM topic_messages
"""

STREAM_KEYWORD_WINDOW_COUNTS = f"""
    SELECT window_start, rule_id, coalesce(keyword, 'Unknown') AS label, count(*) AS msg_count
    FROM (SELECT window_start, {first_matching_rule_sql("payload")} AS rule_id FROM {MESSAGES})
    LEFT JOIN keyword_rules USING (rule_id)
    GROUP BY ALL
"""
