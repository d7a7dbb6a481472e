"""DuckDB reference queries used by the tests to check the results in ``queries`` that can be expressed in SQL."""

EXACT_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector) AS score
    FROM usable q JOIN usable v ON q.vec_id <> v.vec_id AND len(q.vector) = len(v.vector) WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, CASE WHEN len(words) < 2 THEN words ELSE list_distinct(
        list_transform(range(1, len(words)), lambda place: words[place] || ' ' || words[place + 1])) END AS shingles
    FROM worded),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.one = r.other)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, len(shingles)"""

# The columns of fingerprint_likeness that do not depend on the hash function.
EDITED_TEXT_DIGESTS = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n_chars FROM documents)
SELECT doc_id, n_chars, sha256(left(text, n_chars - n_chars // 3) || left(
    coalesce(lag(text) OVER (ORDER BY doc_id), (SELECT arg_max(text, doc_id) FROM texts)), n_chars // 3
)) AS edited_sha256
FROM texts"""
