"""DuckDB reference SQL for the exact corpus queries, written for clarity and intended for small tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

WORDS_LEFT_AFTER_DEDUP = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS own FROM documents),
words AS (SELECT doc_id, unnest(own) AS word, generate_subscripts(own, 1) AS place, len(own) AS n FROM texts),
windows AS (
    SELECT *, if(place + 12 <= n, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING), NULL) AS passage
    FROM words),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS later FROM windows),
marked AS (SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

BENCHMARK_HITS = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS own FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS_SQL} AS own, least(len(own), 13) AS width FROM benchmark),
wanted AS (
    SELECT item, width, unnest(list_transform(range(len(own) - width + 1), lambda i: own[i + 1:i + width])) AS passage
    FROM items WHERE width > 0),
offered AS (
    SELECT doc_id, unnest(range(len(own) - width + 1)) AS start,
        unnest(list_transform(range(len(own) - width + 1), lambda i: own[i + 1:i + width])) AS passage
    FROM texts, (SELECT DISTINCT width FROM wanted)),
hits AS (SELECT doc_id, item, unnest(range(start, start + width)) AS place FROM offered JOIN wanted USING (passage)),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item)) AS found FROM hits GROUP BY doc_id)
SELECT doc_id, len(own) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL)} AS own FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(own) - 2, least(len(own), 1))), lambda i: array_to_string(own[i + 1:i + 3], ' '))) AS members
    FROM texts),
shingles AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, there FROM reached JOIN links ON other = here)
SELECT doc_id, any_value(len(members)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""
