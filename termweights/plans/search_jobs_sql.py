"""Reference SQL (DuckDB dialect) for the jobs of `search_jobs`."""

from termweights.plans.table_jobs_sql import CHUNK_SCORES_CTE

POSTING_INDEX_SQL = CHUNK_SCORES_CTE + r"""
, placed AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY word ORDER BY doc_id) - 1) // 128 AS INTEGER) AS block FROM scored
), gaps AS (
  SELECT *, doc_id - lag(doc_id, 1, doc_id) OVER (PARTITION BY word, block ORDER BY doc_id) AS gap FROM placed
)
SELECT word, block, min(doc_id) AS first_doc_id, list(gap ORDER BY doc_id) AS doc_gaps, list(word_count ORDER BY doc_id) AS word_counts,
       list(doc_size ORDER BY doc_id) AS doc_sizes, max(tf * idf) AS max_tfidf
FROM gaps GROUP BY word, block
"""

SCORES_BY_WORD_SQL = CHUNK_SCORES_CTE + r"""
SELECT word, doc_id, tf * idf AS tfidf FROM scored
WHERE word IN (SELECT unnest(regexp_extract_all(query_text, '[^ \t\n\r\f]+')) FROM search_terms)
"""

# Every text and phrase between separators, so that a phrase is found as a piece of text; each start is tried, as phrases may overlap.
PHRASE_SEARCH_SQL = r"""
WITH rows AS (
  SELECT doc_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS words FROM doc_chunks WHERE doc_id IS NOT NULL AND text IS NOT NULL
), phrases AS (
  SELECT phrase_id, regexp_extract_all(phrase, '[^ \t\n\r\f]+') AS tokens FROM phrase_searches WHERE phrase IS NOT NULL
), starts AS (
  SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS place FROM rows
)
SELECT phrase_id, doc_id, count(*) AS occurrences
FROM phrases JOIN starts ON words[place] = tokens[1] AND words[place : place + len(tokens) - 1] = tokens
GROUP BY phrase_id, doc_id
"""

SEARCH_QUALITY_SQL = CHUNK_SCORES_CTE + r"""
, searched AS (
  SELECT query_id, unnest(list_distinct(regexp_extract_all(query_text, '[^ \t\n\r\f]+'))) AS word FROM search_terms
), average AS (
  SELECT (SELECT sum(doc_size) FROM sizes) / CAST(num_docs AS DOUBLE) AS size FROM corpus
), weighted AS (
  SELECT 'tfidf' AS method, doc_id, word, tf * idf AS weight FROM scored
  UNION ALL
  SELECT 'bm25', doc_id, word, ln(1 + (num_docs - doc_freq + 0.5::DOUBLE) / (doc_freq + 0.5::DOUBLE))
         * 2.2::DOUBLE * word_count / (word_count + 0.3::DOUBLE + 0.9::DOUBLE * doc_size / average.size)
  FROM scored, average
), hits AS (
  SELECT method, query_id, doc_id, sum(weight) AS score FROM searched JOIN weighted USING (word) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY method, query_id ORDER BY round(score, 12) DESC, doc_id) AS rank FROM hits
), judged AS (
  SELECT query_id, doc_id, arg_max(relevant, (judged_at, judgment_id)) AS relevant FROM search_judgments
  WHERE relevant IS NOT NULL AND doc_id IN (SELECT doc_id FROM rows) GROUP BY query_id, doc_id
)
SELECT method, query_id, count(*) AS n_relevant, count(*) FILTER (rank <= 10) AS found, coalesce(1 / min(rank), 0) AS reciprocal_rank
FROM (SELECT query_id, doc_id, unnest(['tfidf', 'bm25']) AS method FROM judged WHERE relevant) LEFT JOIN ranked USING (method, query_id, doc_id)
GROUP BY method, query_id
"""

SEARCH_ALERTS_SQL = r"""
WITH searches AS (
  SELECT query_id, regexp_extract_all(query_text, '[^ \t\n\r\f]+') AS terms FROM search_terms
), upserts AS (
  SELECT DISTINCT change_id, doc_id, received_at, regexp_extract_all(text, '[^ \t\n\r\f]+') AS words
  FROM doc_changes WHERE lower(trim(op)) = 'upsert'
)
SELECT DISTINCT query_id, change_id, doc_id, received_at FROM searches JOIN upserts ON list_has_all(words, terms) WHERE len(terms) > 0
"""
