"""DuckDB reference implementations of the corpus queries expressible in SQL. Tests compare results against them."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
),
places AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own AS window_text
    FROM places WINDOW own AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (
    SELECT row_no, place FROM windows WHERE window_text IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, window_text) > 1
),
covered AS (SELECT row_no, count(DISTINCT place + shift) AS n FROM repeated, range(3) AS shifts(shift) GROUP BY row_no),
measures AS (
    SELECT doc_id, text, len(lines) AS n_lines, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND 100 * n_symbols <= 4 * length(text)
           AND 100 * len(regexp_extract_all(text, '\p{Lu}')) <= 30 * length(text)
           AND 100 * len(regexp_extract_all(text, '[\pN\pP]')) <= 40 * length(text)
           AND 100 * len(regexp_extract_all(text, '[ \n]')) >= 4 * length(text)
           AND 100 * n_dup_lines <= 50 * n_lines AS kept
FROM measures
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
),
usable AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.row_no <> b.row_no
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
reached AS (
    SELECT row_no, vec_id FROM numbered
    UNION
    SELECT links.other, reached.vec_id FROM reached JOIN links USING (row_no)
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.row_no = numbered.row_no) AS n_links,
       least_id AS component_id,
       coalesce(vec_id = least_id, false) AS kept
FROM numbered JOIN (SELECT row_no, min(vec_id) AS least_id FROM reached GROUP BY row_no) USING (row_no)
"""
