"""Brute-force DuckDB reference SQL for the deduplication queries. Assumes unique ids."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_COMPONENTS = """
reach(id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE ids AS (SELECT vec_id AS id FROM embeddings),
usable AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
       component_id, id = component_id AS kept
FROM components
"""

TEXT_DUPLICATES = f"""
WITH RECURSIVE ids AS (SELECT doc_id AS id, {_WORDS.format(_LOWER_CASE)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT id, unnest([
        array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))
    ]) AS shingle
    FROM ids WHERE len(words) > 0
),
sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
shared AS (
    SELECT a.id, b.id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT shared.id, other
    FROM shared JOIN sizes a ON a.id = shared.id JOIN sizes b ON b.id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
{_COMPONENTS}
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id, id = component_id AS kept
FROM components LEFT JOIN sizes USING (id)
"""

REPEATED_PHRASES = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 20 AS is_full
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place, word,
           is_full AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS later
    FROM phrases
),
judged AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
