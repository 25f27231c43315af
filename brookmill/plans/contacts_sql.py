"""DuckDB reference queries for the contact plans."""

from brookmill.plans.shared_sql import CONTACTS

_LOADS = """(
    SELECT load_date, row_number() OVER in_order AS load_no, lead(load_date) OVER in_order AS next_load
    FROM (SELECT DISTINCT load_date FROM contact_lines)
    WINDOW in_order AS (ORDER BY load_date)
)"""

_LINE_CELLS = """
    SELECT 'cells' AS store, max(load_date) AS load_date, line AS row_key
    FROM contact_lines
    WHERE line != ''
    GROUP BY line
"""

STRICTLY_LOADED_STORES_WITHOUT_TAG = f"""
    WITH last_clean AS (
        SELECT max(load_date) AS day
        FROM (SELECT load_date FROM {CONTACTS} GROUP BY load_date HAVING count(reason) = 0)
    )
    SELECT 'table' AS store, load_date, name, email, count FROM {CONTACTS} WHERE load_date = (FROM last_clean)
    UNION ALL BY NAME
    SELECT 'table' AS store, name, email, count FROM contact_rows WHERE (FROM last_clean) IS NULL
    UNION ALL BY NAME
    {_LINE_CELLS}
"""

ENRICHED_STORES_WITHOUT_TAG = f"""
    SELECT 'table' AS store, coalesce(response_body, 'ERROR') AS uuid, name, email, count
    FROM {CONTACTS}
    LEFT JOIN (
        FROM lookup_calls QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY called_at, call_id) = 1
    ) ON lookup_key = line
    WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT store, row_key FROM ({_LINE_CELLS})
"""

STREAM_CONTACTS_TO_TWO_STORES = f"""
    SELECT 'table' AS store, load_date, name, email, count FROM {CONTACTS} WHERE reason IS NULL
    UNION ALL BY NAME
    {_LINE_CELLS}
"""

CONTACTS_APPEND_NEW_FILES = f"SELECT load_date, file_name, name, email, count FROM {CONTACTS} WHERE reason IS NULL"

CONTACTS_FILE_VALIDATION = f"""
    SELECT load_date, file_name, count(*) AS total_lines,
           count(*) FILTER (reason = 'too_many_fields') AS too_many_fields,
           count(*) FILTER (reason = 'bad_count') AS bad_counts, count(*) FILTER (len(fields) < 3) AS short_lines,
           min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id, count(reason) = 0 AS loadable
    FROM {CONTACTS}
    GROUP BY load_date, file_name
"""

_CSV_FIELD = """(?:"((?:[^"]|"")*)"|([^",]*))"""

CONTACTS_RECOVER_REJECTS = f"""
    WITH reread AS (
        SELECT line_id, reason, list_transform([1, 3, 5], lambda quoted: replace(
            groups[quoted] || groups[quoted + 1], '""', '"'
        )) AS fields
        FROM (
            SELECT line_id, reason, [found.a, found.b, found.c, found.d, found.e, found.f] AS groups
            FROM (
                SELECT *, regexp_extract(
                    line, '^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}$', ['a', 'b', 'c', 'd', 'e', 'f']
                ) AS found
                FROM {CONTACTS}
                WHERE reason IS NOT NULL
            )
        )
    )
    SELECT line_id, reason, count IS NOT NULL AS recovered, CASE WHEN recovered THEN fields[1] END AS name,
           CASE WHEN recovered THEN fields[2] END AS email, count
    FROM (SELECT *, try_cast(regexp_extract(fields[3], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS count FROM reread)
"""

CONTACTS_MERGE_BY_EMAIL = f"""
    WITH winners AS (
        FROM {CONTACTS}
        WHERE reason IS NULL AND email != ''
        QUALIFY row_number() OVER (PARTITION BY email ORDER BY load_date DESC, line_id DESC) = 1
    )
    SELECT name, email, count, load_date,
           CASE WHEN email IN (SELECT email FROM contact_rows) THEN 'updated' ELSE 'inserted' END AS action
    FROM winners
    UNION ALL
    SELECT name, email, count, NULL, 'kept' FROM contact_rows ANTI JOIN winners USING (email)
"""

CONTACT_CHANGES_BETWEEN_LOADS = f"""
    WITH copies AS (
        SELECT load_date, load_no, next_load, line, count(*) AS copies
        FROM contact_lines JOIN {_LOADS} USING (load_date)
        GROUP BY ALL
    )
    SELECT load_date, line, coalesce(earlier.copies, 0) AS copies_before, coalesce(later.copies, 0) AS copies_after,
           CASE WHEN copies_before = 0 THEN 'added' WHEN copies_after = 0 THEN 'removed'
                ELSE 'recounted' END AS change
    FROM (SELECT next_load AS load_date, line, copies FROM copies WHERE next_load IS NOT NULL) AS earlier
    FULL JOIN (FROM copies WHERE load_no > 1) AS later USING (load_date, line)
    WHERE copies_before != copies_after
"""

CONTACT_HISTORY = f"""
    WITH daily AS (
        FROM {CONTACTS} JOIN {_LOADS} USING (load_date)
        WHERE reason IS NULL AND email != ''
        QUALIFY line_id = max(line_id) OVER (PARTITION BY email, load_date)
    )
    SELECT email, min(load_date) AS valid_from, last(next_load ORDER BY load_no) AS valid_to, name, count
    FROM (
        SELECT *, load_no - row_number() OVER (PARTITION BY email, name, count ORDER BY load_no) AS stretch
        FROM daily
    )
    GROUP BY email, name, count, stretch
"""

# Compare lines as space-delimited hex bytes because a row key may not be valid text.
PURGE_DEPARTED_CONTACTS = r"""
    WITH stored AS (
        SELECT 'table' AS store, name, email, count FROM contact_rows
        UNION ALL BY NAME
        SELECT 'cells' AS store, row_key, column_family, qualifier, written_at, cell_value, row_key AS line
        FROM contact_cells
        UNION ALL BY NAME
        SELECT 'calls' AS store, call_id, encode(lookup_key) AS line FROM lookup_calls
        UNION ALL BY NAME
        SELECT 'export' AS store, encode(line) AS line
        FROM contact_lines
        WHERE load_date = (SELECT max(load_date) FROM contact_lines)
    ),
    addressed AS (
        SELECT * EXCLUDE (line),
               coalesce(
                   hex(encode(email)),
                   replace(split_part(regexp_replace(hex(line), '..', '\0 ', 'g'), '2C ', 2), ' ', ''),
                   ''
               ) AS address
        FROM stored
    ),
    exported AS (SELECT address FROM addressed WHERE store = 'export')
    SELECT * EXCLUDE (address)
    FROM addressed
    WHERE store != 'export' AND (address = '' OR address IN (FROM exported) OR NOT EXISTS (FROM exported))
"""
