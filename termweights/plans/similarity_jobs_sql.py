"""Reference SQL (DuckDB dialect) for the similarity jobs, by brute force.

The dot products are taken over every pair of documents sharing a word,
which is what the Spark plans must reproduce.
"""

from termweights.plans.table_jobs_sql import CHUNK_SCORES_CTE

# Unit-length vectors and the cosine of every pair sharing a word.
COSINES_CTE = CHUNK_SCORES_CTE + r""",
norms AS (
  SELECT doc_id, sqrt(sum((tf * idf) * (tf * idf))) AS norm FROM scored GROUP BY doc_id HAVING sum((tf * idf) * (tf * idf)) > 0
), unit AS (
  SELECT s.doc_id, s.word, s.tf * s.idf / n.norm AS weight FROM scored s JOIN norms n USING (doc_id) WHERE s.tf * s.idf <> 0
), cosines AS (
  SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.weight * b.weight) AS cosine
  FROM unit a JOIN unit b ON a.word = b.word AND a.doc_id < b.doc_id GROUP BY a.doc_id, b.doc_id
)
"""

DOCUMENT_SIMILARITY_PAIRS_SQL = COSINES_CTE + "SELECT doc_a, doc_b, cosine FROM cosines WHERE cosine >= 0.5"

APPROX_SIMILAR_DOCUMENTS_SQL = COSINES_CTE + "SELECT doc_a, doc_b, cosine FROM cosines WHERE cosine >= 0.8"

NEAREST_DOCUMENTS_SQL = COSINES_CTE + r"""
SELECT doc_id, CAST(rank AS INTEGER) AS rank, neighbor_id, cosine FROM (
  SELECT doc_id, neighbor_id, cosine,
         row_number() OVER (PARTITION BY doc_id ORDER BY cosine DESC, neighbor_id) AS rank
  FROM (SELECT doc_a AS doc_id, doc_b AS neighbor_id, cosine FROM cosines
        UNION ALL SELECT doc_b, doc_a, cosine FROM cosines)
  WHERE cosine > 0
) WHERE rank <= 5
"""
