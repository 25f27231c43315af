"""DuckDB reference queries for corpus plan outputs that do not depend on a model, tokenizer or hash function."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ),
    scored AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
        FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
        WHERE query.vec_id % 100 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored
    QUALIFY rank <= 10
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION = f"""
    WITH items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
    texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    windows AS (
        SELECT item_id, size, array_to_string(words[first : first + size - 1], ' ') AS phrase
        FROM (SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS first FROM items WHERE size > 0)
    ),
    stretches AS (
        SELECT doc_id, first,
               list(word) OVER (PARTITION BY doc_id ORDER BY first ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS ten
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM texts)
    ),
    phrases AS (
        SELECT doc_id, first, size, array_to_string(ten[:size], ' ') AS phrase
        FROM stretches JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ten)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
        FROM (
            SELECT doc_id, item_id, unnest(range(first, first + size)) AS word
            FROM phrases JOIN windows USING (size, phrase)
        )
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
           sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
"""
