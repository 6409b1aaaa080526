"""Reference SQL (DuckDB dialect) for the jobs of `directory_jobs`.

The directory is its listing (`corpus_entries`) and its read lines
(`corpus_lines`); each constant states what the job of the same name returns.
"""

# Documents of the listing, their deduplicated lines, tokens, counts and scores.
DIRECTORY_SCORES_CTE = r"""
WITH docs AS (
  SELECT path AS doc_id FROM corpus_entries
  WHERE kind = 'file' AND NOT contains(path, '/') AND NOT starts_with(path, '.') AND NOT starts_with(path, '_')
), lines AS (
  SELECT DISTINCT ON (line_id) line_id, file_name, byte_offset, line, read_at FROM corpus_lines
), doc_lines AS (
  SELECT l.file_name AS doc_id, l.line_id, l.byte_offset, l.read_at,
         CASE WHEN l.byte_offset = 0 AND starts_with(l.line, chr(65279)) THEN substr(l.line, 2) ELSE l.line END AS line
  FROM lines l JOIN docs d ON l.file_name = d.doc_id
), tokens AS (
  SELECT doc_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM doc_lines
), corpus AS (
  SELECT count(*) AS num_docs FROM docs
), counts AS (
  SELECT doc_id, word, count(*) AS word_count FROM tokens GROUP BY doc_id, word
), sizes AS (
  SELECT doc_id, CAST(sum(word_count) AS BIGINT) AS doc_size FROM counts GROUP BY doc_id
), freqs AS (
  SELECT word, count(*) AS doc_freq FROM counts GROUP BY word
), scored AS (
  SELECT c.doc_id, c.word, c.word_count, s.doc_size, f.doc_freq, n.num_docs,
         CAST(c.word_count AS DOUBLE) / s.doc_size AS tf,
         ln(CAST(CAST(CAST(n.num_docs AS DOUBLE) / f.doc_freq AS REAL) AS DOUBLE)) AS idf
  FROM counts c JOIN sizes s USING (doc_id) JOIN freqs f USING (word), corpus n
)
"""

READ_CORPUS_LINES_SQL = DIRECTORY_SCORES_CTE + "SELECT doc_id, byte_offset, line FROM doc_lines"

CORPUS_SIZE_DIRECTORY_SQL = DIRECTORY_SCORES_CTE + "SELECT num_docs FROM corpus"

UNWRITABLE_DOCUMENT_IDS_SQL = DIRECTORY_SCORES_CTE + (
    "SELECT doc_id, CASE WHEN contains(doc_id, '@') THEN 'at_sign' WHEN contains(doc_id, chr(9)) THEN 'tab'"
    " ELSE 'line_break' END AS reason FROM docs"
    " WHERE contains(doc_id, '@') OR contains(doc_id, chr(9)) OR contains(doc_id, chr(10)) OR contains(doc_id, chr(13))"
)

EXCLUDED_ENTRIES_SQL = DIRECTORY_SCORES_CTE + (
    "SELECT e.path, CASE WHEN e.kind = 'dir' THEN 'directory' WHEN contains(e.path, '/') THEN 'nested'"
    " WHEN starts_with(e.path, '.') THEN 'hidden' ELSE 'marker' END AS reason,"
    " CAST((SELECT count(*) FROM lines l WHERE l.file_name = e.path) AS BIGINT) AS n_lines"
    " FROM corpus_entries e WHERE e.path NOT IN (SELECT doc_id FROM docs)"
)

EMPTY_DOCUMENTS_SQL = DIRECTORY_SCORES_CTE + (
    "SELECT d.doc_id, CAST((SELECT count(*) FROM doc_lines l WHERE l.doc_id = d.doc_id) AS BIGINT) AS n_lines"
    " FROM docs d WHERE d.doc_id NOT IN (SELECT doc_id FROM sizes)"
)

CORPUS_SUMMARY_SQL = DIRECTORY_SCORES_CTE + (
    "SELECT (SELECT num_docs FROM corpus) AS num_docs,"
    " (SELECT count(*) FROM docs WHERE doc_id NOT IN (SELECT doc_id FROM sizes)) AS empty_docs,"
    " (SELECT count(*) FROM doc_lines) AS n_lines,"
    " (SELECT CAST(coalesce(sum(doc_size), 0) AS BIGINT) FROM sizes) AS total_tokens,"
    " (SELECT count(*) FROM freqs) AS distinct_words,"
    " (SELECT CAST(coalesce(max(doc_size), 0) AS BIGINT) FROM sizes) AS max_doc_size"
)

RARE_TERMS_SQL = DIRECTORY_SCORES_CTE + (
    "SELECT word, min(doc_id) AS doc_id FROM counts GROUP BY word HAVING sum(word_count) = 1"
)

TOP_TERMS_PER_FILE_SQL = DIRECTORY_SCORES_CTE + (
    "SELECT doc_id, CAST(rank AS INTEGER) AS rank, word, tfidf FROM ("
    " SELECT doc_id, word, tf * idf AS tfidf,"
    " row_number() OVER (PARTITION BY doc_id ORDER BY tf * idf DESC, word) AS rank FROM scored) WHERE rank <= 10"
)

VOCABULARY_STATS_SQL = DIRECTORY_SCORES_CTE + (
    "SELECT word, count(*) AS doc_freq, CAST(sum(word_count) AS BIGINT) AS total_count, any_value(idf) AS idf,"
    " max(tf * idf) AS max_tfidf FROM scored GROUP BY word"
)

IDENTICAL_DOCUMENTS_SQL = DIRECTORY_SCORES_CTE + r""",
bags AS (
  SELECT doc_id, string_agg(word || chr(0) || word_count, chr(1) ORDER BY word) AS bag FROM counts GROUP BY doc_id
), groups AS (
  SELECT bag, min(doc_id) AS group_id, count(*) AS group_size FROM bags GROUP BY bag HAVING count(*) >= 2
)
SELECT b.doc_id, g.group_id, g.group_size FROM bags b JOIN groups g USING (bag)
"""

WRITE_TERM_COUNTS_SQL = DIRECTORY_SCORES_CTE + (
    "SELECT row_number() OVER (ORDER BY word || '@' || doc_id) AS line_no,"
    " word || '@' || doc_id || chr(9) || word_count AS line FROM counts"
    " WHERE NOT (contains(doc_id, '@') OR contains(doc_id, chr(9)) OR contains(doc_id, chr(10)) OR contains(doc_id, chr(13)))"
)

WRITE_DOC_SIZES_SQL = DIRECTORY_SCORES_CTE + (
    "SELECT word || '@' || doc_id || chr(9) || word_count || '/' || doc_size AS line,"
    " dense_rank() OVER (ORDER BY doc_id) AS doc_order FROM scored"
    " WHERE NOT (contains(doc_id, '@') OR contains(doc_id, chr(9)) OR contains(doc_id, chr(10)) OR contains(doc_id, chr(13)))"
)

SCORE_CORPUS_DIRECTORY_SQL = DIRECTORY_SCORES_CTE + (
    "SELECT doc_id, word, word_count, doc_size, doc_freq, tf * idf AS tfidf FROM scored"
)

WORD_OCCURRENCES_SQL = DIRECTORY_SCORES_CTE + "SELECT word, count(*) AS occurrences FROM tokens GROUP BY word"

KEY_LINES_PER_FILE_SQL = DIRECTORY_SCORES_CTE + r"""
, words AS (
  SELECT doc_id, line_id, byte_offset, line, unnest(list_distinct(regexp_extract_all(line, '[^ \t\n\r\f]+'))) AS word FROM doc_lines
), sums AS (
  SELECT w.doc_id, line_id, byte_offset, line, sum(tf * idf) AS score FROM words w JOIN scored s ON w.doc_id = s.doc_id AND w.word = s.word
  GROUP BY w.doc_id, line_id, byte_offset, line
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 12) DESC, byte_offset, line_id) AS rank FROM sums
)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, byte_offset, line, score FROM ranked WHERE rank <= 3
"""

PHRASE_CANDIDATES_SQL = DIRECTORY_SCORES_CTE + r"""
, split AS (
  SELECT doc_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS words FROM doc_lines
), pairs AS (
  SELECT doc_id, unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word FROM split WHERE len(words) > 1
), counted AS (
  SELECT first_word, second_word, count(*) AS pair_count, count(DISTINCT doc_id) AS doc_freq FROM pairs GROUP BY first_word, second_word
)
SELECT first_word, second_word, pair_count, doc_freq,
       CAST(pair_count AS DOUBLE) * sum(pair_count) OVER () / (CAST(sum(pair_count) OVER (PARTITION BY first_word) AS DOUBLE)
       * sum(pair_count) OVER (PARTITION BY second_word)) AS lift
FROM counted
"""

SCORE_NEW_FILES_SQL = DIRECTORY_SCORES_CTE + r"""
, known AS (
  SELECT DISTINCT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_chunks WHERE doc_id IS NOT NULL
), known_freqs AS (
  SELECT word, count(*) AS doc_freq FROM known GROUP BY word
), known_size AS (
  SELECT count(DISTINCT doc_id) AS num_docs FROM doc_chunks
)
SELECT c.doc_id, c.word, c.word_count, s.doc_size, coalesce(f.doc_freq, 0) AS doc_freq,
       CAST(c.word_count AS DOUBLE) / s.doc_size * ln(CAST(CAST(CAST(n.num_docs AS DOUBLE) / f.doc_freq AS REAL) AS DOUBLE)) AS tfidf
FROM counts c JOIN sizes s USING (doc_id) LEFT JOIN known_freqs f USING (word), known_size n
"""

SCORE_DRIFT_BY_DAY_SQL = DIRECTORY_SCORES_CTE + r"""
, gained AS (
  SELECT doc_id, word, min(CAST(read_at AS DATE)) AS day
  FROM (SELECT doc_id, read_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM doc_lines) GROUP BY doc_id, word
), daily AS (
  SELECT day, word, count(*) AS new_docs FROM gained GROUP BY day, word
)
SELECT day, word, new_docs, CAST(sum(new_docs) OVER (PARTITION BY word ORDER BY day) AS BIGINT) AS doc_freq FROM daily
"""

SCORING_RUN_REPORT_SQL = DIRECTORY_SCORES_CTE + r"""
, files AS (
  SELECT doc_id, (SELECT count(*) FROM doc_lines l WHERE l.doc_id = d.doc_id) AS n_lines,
         (SELECT coalesce(sum(word_count), 0) FROM counts c WHERE c.doc_id = d.doc_id) AS tokens,
         (SELECT count(*) FROM counts c WHERE c.doc_id = d.doc_id) AS pairs
  FROM docs d
), outcomes AS (
  SELECT *, CASE WHEN regexp_matches(doc_id, '[@\t\r\n]') THEN 'unwritable' WHEN tokens = 0 THEN 'empty' ELSE 'written' END AS outcome FROM files
)
SELECT o.outcome, count(doc_id) AS documents, CAST(coalesce(sum(n_lines), 0) AS BIGINT) AS n_lines, CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens,
       CAST(coalesce(sum(pairs), 0) AS BIGINT) AS pairs
FROM (VALUES ('written'), ('empty'), ('unwritable')) o(outcome) LEFT JOIN outcomes USING (outcome) GROUP BY o.outcome
UNION ALL SELECT 'ignored', 0, (SELECT count(*) FROM lines) - (SELECT count(*) FROM doc_lines), 0, 0
"""
