"""Straightforward DuckDB SQL reference implementations of the exact corpus queries."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_ASCII = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, {_WORDS.format(_LOWER_ASCII)} AS words FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS shingle
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other, shared = a.n AND shared = b.n AS is_same
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n + b.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE one = sizes.doc_id AND is_same), doc_id) AS class_id
FROM sizes
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, found.vec_id,
           coalesce(list_sum(list_transform(query.vector, lambda x, i: x * found.vector[i])), 0)::BIGINT AS score
    FROM vectors query JOIN vectors found ON query.vec_id <> found.vec_id WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
           AS passage
    FROM words
), judged AS (
    SELECT *, place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat FROM windows
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

INFILLING_EXAMPLES_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
           list_transform([1, 9, 17, 25], lambda i: ('0x' || substr(sha256('42:' || doc_id), i, 8))::BIGINT) AS h
    FROM documents
), parts AS (
    SELECT doc_id, whole, n, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
           coalesce(array_to_string(units[1:cuts[1]], ''), '') AS prefix,
           coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(units[cuts[2] + 1:], ''), '') AS suffix,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""

SOURCE_DIVERGENCES_SQL = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
), used AS MATERIALIZED (
    SELECT doc_id, lang, source, unnest(regexp_extract_all({_LOWER_ASCII}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS times FROM used GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10
), of_language AS (
    SELECT lang, term, 1 + 1000000000 * (times + 2) // sum(times + 2) OVER (PARTITION BY lang) AS q FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counted AS (
    SELECT lang, source, term, q, count(doc_id)::HUGEINT AS times
    FROM sources JOIN of_language USING (lang) LEFT JOIN used USING (lang, source, term) GROUP BY ALL
), of_source AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (times + 2) // sum(times + 2) OVER (PARTITION BY lang, source) AS p FROM counted
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM of_source a JOIN of_source b USING (lang, term) GROUP BY ALL
), listed AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang))
    LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM of_source WHERE times > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)))::INT AS rank
FROM listed QUALIFY part = 'pair' OR rank <= 10
"""
