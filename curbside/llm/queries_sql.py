"""Brute-force DuckDB implementations of the corpus reports that can be expressed in SQL."""

NEAREST_VECTORS = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
), runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (size, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
