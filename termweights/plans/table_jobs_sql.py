"""Reference SQL (DuckDB dialect) for the jobs of `table_jobs`.

Each constant states, as one SQL query over the tables registered as views
under their own names, what the job of the same name returns. They serve as
independent checks of the DataFrame plans.
"""

# Documents of doc_chunks, their tokens, counts, sizes, frequencies and scores.
CHUNK_SCORES_CTE = r"""
WITH rows AS (
  SELECT doc_id, text FROM doc_chunks WHERE doc_id IS NOT NULL
), tokens AS (
  SELECT doc_id, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word FROM rows
), corpus AS (
  SELECT count(DISTINCT doc_id) AS num_docs FROM rows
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

TOKENIZE_DOCUMENTS_SQL = CHUNK_SCORES_CTE + "SELECT doc_id, word FROM tokens"

CORPUS_SIZE_TABLE_SQL = CHUNK_SCORES_CTE + "SELECT num_docs FROM corpus"

TERM_COUNTS_SQL = CHUNK_SCORES_CTE + "SELECT doc_id, word, word_count FROM counts"

DOC_SIZES_SQL = CHUNK_SCORES_CTE + "SELECT doc_id, doc_size FROM sizes"

DOC_FREQUENCIES_SQL = CHUNK_SCORES_CTE + "SELECT word, count(DISTINCT doc_id) AS doc_freq FROM tokens GROUP BY word"

WITH_DOC_SIZE_SQL = CHUNK_SCORES_CTE + "SELECT doc_id, word, word_count, doc_size FROM scored"

WITH_DOC_FREQ_SQL = CHUNK_SCORES_CTE + "SELECT doc_id, word, word_count, doc_freq FROM scored"

WITH_NUM_DOCS_SQL = CHUNK_SCORES_CTE + "SELECT doc_id, word, word_count, num_docs FROM scored"

SCORE_DOCUMENT_TABLE_SQL = (
    CHUNK_SCORES_CTE + "SELECT doc_id, word, word_count, doc_size, doc_freq, tf * idf AS tfidf FROM scored"
)

TERM_FREQUENCY_SQL = CHUNK_SCORES_CTE + "SELECT doc_id, word, tf FROM scored"

INVERSE_DOC_FREQUENCY_SQL = CHUNK_SCORES_CTE + (
    "SELECT f.word, f.doc_freq, ln(CAST(CAST(CAST(n.num_docs AS DOUBLE) / f.doc_freq AS REAL) AS DOUBLE)) AS idf"
    " FROM freqs f, corpus n"
)

IDF_DOCUMENTED_FORMULA_SQL = CHUNK_SCORES_CTE + (
    "SELECT f.word, f.doc_freq, ln(CAST(n.num_docs AS DOUBLE) / f.doc_freq) AS idf FROM freqs f, corpus n"
)

ORDER_SCORES_SQL = CHUNK_SCORES_CTE + (
    "SELECT row_number() OVER (ORDER BY CAST(doc_id AS VARCHAR) || '@' || word) AS rank,"
    " CAST(doc_id AS VARCHAR) || '@' || word AS doc_key, doc_id, word, tf * idf AS tfidf FROM scored"
)

L2_NORMALIZED_SCORES_SQL = CHUNK_SCORES_CTE + (
    "SELECT doc_id, word, CASE WHEN norm > 0 THEN tf * idf / norm ELSE 0.0 END AS weight FROM"
    " (SELECT *, sqrt(sum((tf * idf) * (tf * idf)) OVER (PARTITION BY doc_id)) AS norm FROM scored)"
)

PRUNED_SCORES_SQL = CHUNK_SCORES_CTE + (
    "SELECT doc_id, word, doc_freq, tf * idf AS tfidf FROM scored WHERE doc_freq >= 2 AND doc_freq <= 0.5 * num_docs"
)

VOCABULARY_INDEX_SQL = CHUNK_SCORES_CTE + (
    "SELECT word, CAST(row_number() OVER (ORDER BY word) - 1 AS INTEGER) AS term_id, doc_freq FROM freqs"
)

STOP_WORD_LIST_SQL = CHUNK_SCORES_CTE + (
    "SELECT f.word, f.doc_freq, f.doc_freq / n.num_docs AS share,"
    " ln(CAST(CAST(CAST(n.num_docs AS DOUBLE) / f.doc_freq AS REAL) AS DOUBLE)) AS idf"
    " FROM freqs f, corpus n WHERE f.doc_freq >= 0.5 * n.num_docs"
)

TOP_DOCUMENTS_PER_TERM_SQL = CHUNK_SCORES_CTE + (
    "SELECT word, CAST(rank AS INTEGER) AS rank, doc_id, tfidf FROM ("
    " SELECT word, doc_id, tf * idf AS tfidf,"
    " row_number() OVER (PARTITION BY word ORDER BY tf * idf DESC, doc_id) AS rank FROM scored) WHERE rank <= 10"
)

TOPIC_KEYWORDS_SQL = CHUNK_SCORES_CTE + (
    "SELECT topic, CAST(rank AS INTEGER) AS rank, word, score FROM ("
    " SELECT topic, word, score, row_number() OVER (PARTITION BY topic ORDER BY score DESC, word) AS rank FROM ("
    "  SELECT t.topic, s.word, sum(s.tf * s.idf) AS score FROM scored s JOIN doc_topics t USING (doc_id)"
    "  GROUP BY t.topic, s.word)) WHERE rank <= 20"
)

UNANSWERABLE_SEARCHES_SQL = CHUNK_SCORES_CTE + r""",
terms AS (
  SELECT query_id, query_text,
         list_distinct(regexp_extract_all(coalesce(query_text, ''), '[^ \t\n\r\f]+')) AS terms
  FROM search_terms
), known AS (
  SELECT DISTINCT t.query_id FROM (SELECT query_id, unnest(terms) AS term FROM terms) t
  JOIN (SELECT DISTINCT word FROM tokens) v ON t.term = v.word
)
SELECT query_id,
       CASE WHEN query_text IS NULL THEN 'null' WHEN len(terms) = 0 THEN 'blank' ELSE 'unknown_words' END AS reason,
       CAST(len(terms) AS INTEGER) AS n_terms
FROM terms WHERE query_id NOT IN (SELECT query_id FROM known)
"""

# The ten best documents of each search by the sum of `weight` over its distinct words.
_BEST_DOCUMENTS = r"""
, searched AS (
  SELECT query_id, unnest(list_distinct(regexp_extract_all(query_text, '[^ \t\n\r\f]+'))) AS word FROM search_terms
), hits AS (
  SELECT query_id, doc_id, sum(weight) AS score FROM searched JOIN weighted USING (word) GROUP BY query_id, doc_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, doc_id) AS rank FROM hits
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM ranked WHERE rank <= 10
"""

SEARCH_RANKING_SQL = CHUNK_SCORES_CTE + ", weighted AS (SELECT doc_id, word, tf * idf AS weight FROM scored)" + _BEST_DOCUMENTS

BM25_SEARCH_RANKING_SQL = CHUNK_SCORES_CTE + """
, average AS (
  SELECT (SELECT sum(doc_size) FROM sizes) / CAST(num_docs AS DOUBLE) AS size FROM corpus
), weighted AS (
  SELECT doc_id, word,
         ln(1 + (num_docs - doc_freq + 0.5::DOUBLE) / (doc_freq + 0.5::DOUBLE))
         * word_count * 2.2::DOUBLE / (word_count + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * doc_size / average.size)) AS weight
  FROM scored, average
)""" + _BEST_DOCUMENTS

SUBLINEAR_TF_SCORES_SQL = CHUNK_SCORES_CTE + (
    "SELECT doc_id, word, word_count, doc_freq, (1 + ln(word_count)) * idf AS score FROM scored"
)

PER_SOURCE_DOC_FREQUENCIES_SQL = r"""
WITH rows AS (
  SELECT lower(trim(source)) AS source, doc_id, text FROM doc_chunks WHERE doc_id IS NOT NULL
), sizes AS (
  SELECT source, count(DISTINCT doc_id) AS num_docs FROM rows GROUP BY source
), words AS (
  SELECT source, doc_id, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word FROM rows
), freqs AS (
  SELECT source, word, count(DISTINCT doc_id) AS doc_freq FROM words GROUP BY source, word
)
SELECT f.source, word, doc_freq, num_docs FROM freqs f JOIN sizes s ON f.source IS NOT DISTINCT FROM s.source
"""

# Each document of the `documents` table is one row; all rows count.
SCORE_SHARED_DOCUMENTS_SQL = r"""
WITH tokens AS (
  SELECT doc_id, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word FROM documents
), corpus AS (
  SELECT count(*) AS num_docs FROM documents
), counts AS (
  SELECT doc_id, word, count(*) AS word_count FROM tokens GROUP BY doc_id, word
), stats AS (
  SELECT *, CAST(sum(word_count) OVER (PARTITION BY doc_id) AS BIGINT) AS doc_size,
         count(*) OVER (PARTITION BY word) AS doc_freq
  FROM counts, corpus
)
SELECT doc_id, word, word_count, doc_size, doc_freq,
       CAST(word_count AS DOUBLE) / doc_size
       * ln(CAST(CAST(CAST(num_docs AS DOUBLE) / doc_freq AS REAL) AS DOUBLE)) AS tfidf
FROM stats
"""
