"""DuckDB reference queries for the cell store plans, including the exact baseline for the Bloom filter."""

_PARTITION_BY_CELL = "PARTITION BY row_key, column_family, qualifier"

CELL_UPSERT = f"""
    SELECT row_key, column_family, qualifier, written_at, cell_value
    FROM (
        SELECT row_key, column_family, qualifier, written_at, cell_value, false AS loaded FROM contact_cells
        UNION ALL
        SELECT encode(line), 'cf', 'qualifier', load_date::TIMESTAMPTZ, encode('value_' || load_date), true
        FROM contact_lines
        WHERE line != ''
    )
    QUALIFY row_number() OVER ({_PARTITION_BY_CELL} ORDER BY written_at DESC, loaded DESC) = 1
"""

CELL_SNAPSHOT_AS_OF = f"""
    SELECT row_key, count(*) AS visible_cells, max(written_at) AS last_written,
           any_value(cell_value) FILTER (column_family = 'cf' AND qualifier = 'qualifier') AS run_tag
    FROM (
        FROM contact_cells
        WHERE written_at <= TIMESTAMPTZ '2024-02-22 00:00:00+00'
        QUALIFY written_at = max(written_at) OVER ({_PARTITION_BY_CELL})
    )
    GROUP BY row_key
"""

CELL_VERSION_CLEANUP = f"""
    SELECT row_key, column_family, qualifier, written_at, cell_value
    FROM contact_cells
    QUALIFY row_number() OVER ({_PARTITION_BY_CELL} ORDER BY written_at DESC) <= 2
"""

STORE_RECONCILIATION = """
    WITH sides AS (
        SELECT encode(concat(name, ',', email, ',', count)) AS bytes, true AS in_table FROM contact_rows
        UNION ALL
        SELECT DISTINCT row_key, false FROM contact_cells WHERE column_family = 'cf' AND qualifier = 'qualifier'
    )
    SELECT unhex(regexp_replace(hex(bytes), '(2C)+$', '')) AS match_key,
           count(*) FILTER (in_table) AS table_rows, count(*) FILTER (NOT in_table) AS row_keys,
           CASE WHEN table_rows = 0 THEN 'cells_only' WHEN row_keys = 0 THEN 'table_only'
                ELSE 'repeated' END AS finding
    FROM sides
    GROUP BY match_key
    HAVING table_rows != 1 OR row_keys != 1
"""

KNOWN_LINES = """
    SELECT line_id, line, encode(line) IN (SELECT row_key FROM contact_cells) AS known
    FROM contact_lines
    WHERE line != ''
"""
