"""DuckDB reference queries for the text plans."""

from brookmill.plans.shared_sql import word_count_sql

TEXT_FILE_SCAN = r"""
    WITH texts AS (
        SELECT file_id, regexp_replace(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text
        FROM text_files
    )
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, string_split(regexp_replace(text, '\n$', ''), chr(10)) AS lines FROM texts WHERE text != '')
"""

WORDS_PER_LINE = (
    f"SELECT line_id, ({word_count_sql('line')})::INTEGER AS num_words FROM text_lines"
)

WORD_COUNTS_TO_CONTACT_CSV = """
    SELECT lower(word) AS name, lower(word) || '@example.com' AS email, count(*) AS count
    FROM (SELECT unnest(string_split_regex(line, '[^A-Za-z]+')) AS word FROM text_lines)
    WHERE word != ''
    GROUP BY ALL
"""
