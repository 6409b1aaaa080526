"""Reference SQL (DuckDB dialect) for the jobs of `stored_jobs` and `change_jobs`."""

# Stored term-count lines split, parsed and checked.
TERM_COUNT_LINES_CTE = r"""
WITH parts AS (
  SELECT row_id, line, string_split(line, chr(9)) AS tabs FROM term_count_lines
), parsed AS (
  SELECT row_id, line, len(tabs) = 2 AS one_tab,
         regexp_extract(tabs[1], '(?s)^(.+)@([^@]+)$', 1) AS word,
         regexp_extract(tabs[1], '(?s)^(.+)@([^@]+)$', 2) AS doc_id,
         CASE WHEN len(tabs) = 2 AND regexp_matches(tabs[2], '^[0-9]+$')
                   AND length(ltrim(tabs[2], '0')) <= 19
              THEN TRY_CAST(ltrim(tabs[2], '0') AS BIGINT) END AS word_count
  FROM parts
), formatted AS (
  SELECT * FROM parsed WHERE one_tab AND word <> '' AND word_count >= 1
), spread AS (
  SELECT doc_id, word, min(word_count) <> max(word_count) AS conflict FROM formatted GROUP BY doc_id, word
)
"""

VALIDATE_TERM_COUNT_LINES_SQL = TERM_COUNT_LINES_CTE + (
    "SELECT row_id, line, 'format' AS reason FROM parsed WHERE row_id NOT IN (SELECT row_id FROM formatted)"
    " UNION ALL SELECT f.row_id, f.line, 'conflict' FROM formatted f JOIN spread s USING (doc_id, word) WHERE s.conflict"
)

READ_TERM_COUNTS_SQL = TERM_COUNT_LINES_CTE + (
    "SELECT DISTINCT f.doc_id, f.word, f.word_count FROM formatted f JOIN spread s USING (doc_id, word)"
    " WHERE NOT s.conflict"
)

RESUME_FROM_TERM_COUNTS_SQL = TERM_COUNT_LINES_CTE + r""",
valid AS (
  SELECT DISTINCT f.doc_id, f.word, f.word_count FROM formatted f JOIN spread s USING (doc_id, word) WHERE NOT s.conflict
), stats AS (
  SELECT *, CAST(sum(word_count) OVER (PARTITION BY doc_id) AS BIGINT) AS doc_size,
         count(*) OVER (PARTITION BY word) AS doc_freq,
         (SELECT count(DISTINCT doc_id) FROM valid) AS num_docs
  FROM valid
)
SELECT doc_id, word, word_count, doc_size, doc_freq,
       CAST(word_count AS DOUBLE) / doc_size
       * ln(CAST(CAST(CAST(num_docs AS DOUBLE) / doc_freq AS REAL) AS DOUBLE)) AS tfidf
FROM stats
"""

# Stored document-size lines split, parsed and checked in order.
DOC_SIZE_LINES_CTE = r"""
WITH parts AS (
  SELECT row_id, line, string_split(line, chr(9)) AS tabs FROM doc_size_lines
), nums AS (
  SELECT *, CASE WHEN len(tabs) = 2 THEN string_split(tabs[2], '/') END AS n FROM parts
), parsed AS (
  SELECT row_id, line, len(tabs) = 2 AS one_tab,
         regexp_extract(tabs[1], '(?s)^(.+)@([^@]+)$', 1) AS word,
         regexp_extract(tabs[1], '(?s)^(.+)@([^@]+)$', 2) AS doc_id,
         CASE WHEN len(n) = 2 AND regexp_matches(n[1], '^[0-9]+$') AND length(ltrim(n[1], '0')) <= 19
              THEN TRY_CAST(ltrim(n[1], '0') AS BIGINT) END AS word_count,
         CASE WHEN len(n) = 2 AND regexp_matches(n[2], '^[0-9]+$') AND length(ltrim(n[2], '0')) <= 19
              THEN TRY_CAST(ltrim(n[2], '0') AS BIGINT) END AS doc_size
  FROM nums
), formatted AS (
  SELECT * FROM parsed WHERE one_tab AND word <> '' AND word_count >= 1 AND doc_size >= 1
), fitting AS (
  SELECT * FROM formatted WHERE word_count <= doc_size
), spread AS (
  SELECT doc_id, word, min(word_count) <> max(word_count) AS conflict FROM fitting GROUP BY doc_id, word
), agreeing AS (
  SELECT f.* FROM fitting f JOIN spread s USING (doc_id, word) WHERE NOT s.conflict
), sizes AS (
  SELECT doc_id, min(doc_size) <> max(doc_size) AS mismatch FROM agreeing GROUP BY doc_id
)
"""

VALIDATE_DOC_SIZE_LINES_SQL = DOC_SIZE_LINES_CTE + (
    "SELECT row_id, line, 'format' AS reason FROM parsed WHERE row_id NOT IN (SELECT row_id FROM formatted)"
    " UNION ALL SELECT row_id, line, 'count_exceeds_size' FROM formatted WHERE word_count > doc_size"
    " UNION ALL SELECT f.row_id, f.line, 'conflict' FROM fitting f JOIN spread s USING (doc_id, word) WHERE s.conflict"
    " UNION ALL SELECT a.row_id, a.line, 'size_mismatch' FROM agreeing a JOIN sizes z USING (doc_id) WHERE z.mismatch"
)

READ_DOC_SIZES_SQL = DOC_SIZE_LINES_CTE + (
    "SELECT DISTINCT a.doc_id, a.word, a.word_count, a.doc_size FROM agreeing a JOIN sizes z USING (doc_id)"
    " WHERE NOT z.mismatch"
)

RESUME_FROM_DOC_SIZES_SQL = DOC_SIZE_LINES_CTE + r""",
valid AS (
  SELECT DISTINCT a.doc_id, a.word, a.word_count, a.doc_size FROM agreeing a JOIN sizes z USING (doc_id)
  WHERE NOT z.mismatch
), stats AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS doc_freq, (SELECT count(DISTINCT doc_id) FROM valid) AS num_docs
  FROM valid
)
SELECT doc_id, word, word_count, doc_size, doc_freq,
       CAST(word_count AS DOUBLE) / doc_size
       * ln(CAST(CAST(CAST(num_docs AS DOUBLE) / doc_freq AS REAL) AS DOUBLE)) AS tfidf
FROM stats
"""

# The chunk documents after the change feed.
MERGED_DOCUMENTS_CTE = r"""
WITH changes AS (
  SELECT DISTINCT change_id, doc_id, lower(trim(op)) AS op, text, changed_at FROM doc_changes
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM changes
  ) WHERE rn = 1
), base AS (
  SELECT doc_id, text FROM doc_chunks WHERE doc_id IS NOT NULL
), merged AS (
  SELECT doc_id, text FROM base WHERE doc_id NOT IN (SELECT doc_id FROM latest)
  UNION ALL SELECT doc_id, text FROM latest WHERE op = 'upsert'
), tokens AS (
  SELECT doc_id, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word FROM merged
)
"""

CURRENT_DOCUMENTS_SQL = MERGED_DOCUMENTS_CTE + (
    "SELECT d.doc_id, l.change_id AS last_change_id,"
    " CAST((SELECT count(*) FROM tokens t WHERE t.doc_id = d.doc_id) AS BIGINT) AS n_tokens"
    " FROM (SELECT DISTINCT doc_id FROM merged) d LEFT JOIN latest l USING (doc_id)"
)

INCREMENTAL_RESCORE_SQL = MERGED_DOCUMENTS_CTE + r""",
counts AS (SELECT doc_id, word, count(*) AS word_count FROM tokens GROUP BY doc_id, word),
stats AS (
  SELECT *, CAST(sum(word_count) OVER (PARTITION BY doc_id) AS BIGINT) AS doc_size,
         count(*) OVER (PARTITION BY word) AS doc_freq, (SELECT count(DISTINCT doc_id) FROM merged) AS num_docs
  FROM counts
)
SELECT doc_id, word, word_count, doc_size, doc_freq,
       CAST(word_count AS DOUBLE) / doc_size
       * ln(CAST(CAST(CAST(num_docs AS DOUBLE) / doc_freq AS REAL) AS DOUBLE)) AS tfidf
FROM stats
"""

MAINTAINED_DOC_FREQUENCIES_SQL = MERGED_DOCUMENTS_CTE + (
    "SELECT word, count(DISTINCT doc_id) AS doc_freq, (SELECT count(DISTINCT doc_id) FROM merged) AS num_docs FROM tokens GROUP BY word"
)

CHUNK_QUARANTINE_SQL = r"""
SELECT chunk_id, doc_id, reason FROM (
  SELECT c.chunk_id, c.doc_id,
         CASE WHEN c.doc_id IS NULL THEN 'no_document'
              WHEN c.text IS NULL THEN 'no_text'
              WHEN len(regexp_extract_all(c.text, '[^ \t\n\r\f]+')) = 0 THEN 'no_tokens'
              WHEN EXISTS (SELECT 1 FROM doc_chunks o WHERE o.doc_id = c.doc_id AND o.seq IS NOT DISTINCT FROM c.seq
                           AND o.text = c.text AND o.chunk_id < c.chunk_id) THEN 'repeated' END AS reason
  FROM doc_chunks c
) WHERE reason IS NOT NULL
"""
