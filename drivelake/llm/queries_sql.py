"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

CONTAMINATION_SQL = r"""
WITH doc AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark
), item_window AS (
    SELECT item_id, size, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
        AS passage
    FROM item WHERE size > 0
), doc_word AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM doc
), doc_window AS (
    SELECT doc_id, position,
        list(word) OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM doc_word
), hit AS (
    SELECT doc_id, item_id, unnest(range(position, position + sizes.size)) AS word
    FROM doc_window CROSS JOIN (SELECT DISTINCT size FROM item_window) AS sizes
    JOIN item_window ON item_window.size = sizes.size AND passage = array_to_string(ahead[1:sizes.size], ' ')
), total AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hit GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, total.n_hit IS NOT NULL AS contaminated
FROM doc LEFT JOIN total USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vector AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS parts FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.parts, other.parts)]), 0)::BIGINT AS score
    FROM vector AS query JOIN vector AS other ON other.vec_id != query.vec_id WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
