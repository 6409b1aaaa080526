"""Jobs over documents stored as table rows.

`doc_chunks` holds documents as chunks: several rows per doc_id, rows with a
null doc_id belonging to no document. `documents` holds one document per
row. Every job takes the Spark session and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights import session
from termweights.corpus import Corpus
from termweights.functions import weights
from termweights.functions.tokens import token_array, token_count
from termweights.operators import counts as C
from termweights.operators import index as I
from termweights.operators import matching
from termweights.operators import scoring as S
from termweights.operators.matching import best_documents as best_documents
from termweights.operators.ranking import highest, top_k
from termweights.sources.tables import read_chunk_corpus, read_document_corpus, read_table


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence of every chunk: `(doc_id, word)`, a multiset."""
    return C.tokenize(read_chunk_corpus(spark, tables_dir).rows)


def corpus_size_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(num_docs)`: distinct non-null doc_ids, documents without text included."""
    return read_chunk_corpus(spark, tables_dir).num_docs()


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, word, word_count)` over all chunks of each document."""
    return C.corpus_term_counts(read_chunk_corpus(spark, tables_dir))


def doc_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, doc_size)`: token occurrences of each document with tokens."""
    return C.doc_sizes(term_counts(spark, tables_dir))


def doc_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(word, doc_freq)`: documents containing each word."""
    return C.doc_frequencies(term_counts(spark, tables_dir))


def bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, terms)`: each document's distinct words with counts, in byte order."""
    return I.bag_of_words(term_counts(spark, tables_dir))


def postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(word, postings)`: for each word its documents with count and document size."""
    return I.postings(C.with_doc_size(term_counts(spark, tables_dir)))


def with_doc_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, word, word_count, doc_size)`."""
    return C.with_doc_size(term_counts(spark, tables_dir)).select("doc_id", "word", "word_count", "doc_size")


def with_doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, word, word_count, doc_freq)`."""
    return C.with_doc_freq(term_counts(spark, tables_dir)).select("doc_id", "word", "word_count", "doc_freq")


def with_num_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, word, word_count, num_docs)`, the same num_docs on every row."""
    corpus = read_chunk_corpus(spark, tables_dir)
    return C.with_num_docs(C.corpus_term_counts(corpus), corpus.num_docs())


def chunk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full score rows of the chunk collection."""
    return S.tfidf(read_chunk_corpus(spark, tables_dir))


def score_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, word, word_count, doc_size, doc_freq, tfidf)` of the chunk collection."""
    return chunk_scores(spark, tables_dir)


def score_shared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the `documents` table, each row one document."""
    return S.tfidf(read_document_corpus(spark, tables_dir))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, word, tf)` with tf = word_count / doc_size."""
    return S.with_tf(C.with_doc_size(term_counts(spark, tables_dir))).select("doc_id", "word", "tf")


def _idf_table(spark: SparkSession, tables_dir: str, ratio: str) -> DataFrame:
    corpus = read_chunk_corpus(spark, tables_dir)
    freq = C.doc_frequencies(C.corpus_term_counts(corpus))
    n = C.num_docs_column(corpus.num_docs())
    return freq.select("word", "doc_freq", weights.inverse_doc_frequency(n, "doc_freq", ratio).alias("idf"))


def inverse_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(word, doc_freq, idf)`, the ratio rounded to float32 before the log."""
    return _idf_table(spark, tables_dir, "float")


def idf_documented_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(word, doc_freq, idf)` with the ratio in double precision."""
    return _idf_table(spark, tables_dir, "double")


def order_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(rank, doc_key, doc_id, word, tfidf)` in the byte order of 'doc_id@word'."""
    return S.order_scores(chunk_scores(spark, tables_dir))


def l2_normalized_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, word, weight)`: unit-length score vectors."""
    return S.l2_normalize(chunk_scores(spark, tables_dir))


def pruned_scores(spark: SparkSession, tables_dir: str, min_df: int = 2, max_df_share: float = 0.5) -> DataFrame:
    """`(doc_id, word, doc_freq, tfidf)` of words neither rare nor too common."""
    corpus = read_chunk_corpus(spark, tables_dir)
    scores = S.tfidf(corpus)
    return S.prune(scores, corpus.num_docs(), min_df, max_df_share).select("doc_id", "word", "doc_freq", "tfidf")


def vocabulary_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(word, term_id, doc_freq)`, words numbered in UTF-8 byte order."""
    return I.vocabulary_index(doc_frequencies(spark, tables_dir))


def sparse_document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, term_ids, weights)`: documents as sparse score vectors."""
    scores = chunk_scores(spark, tables_dir)
    vocab = I.vocabulary_index(doc_frequencies(spark, tables_dir))
    return I.sparse_vectors(scores, vocab)


def stop_word_list(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    """`(word, doc_freq, share, idf)` of words in at least `min_share` of the documents."""
    corpus = read_chunk_corpus(spark, tables_dir)
    n = C.num_docs_column(corpus.num_docs())
    freq = C.doc_frequencies(C.corpus_term_counts(corpus))
    return freq.where(F.col("doc_freq") >= F.lit(min_share) * n).select(
        "word",
        "doc_freq",
        (F.col("doc_freq") / n).alias("share"),
        weights.inverse_doc_frequency(n, "doc_freq").alias("idf"),
    )


def top_documents_per_term(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """`(word, rank, doc_id, tfidf)`: each word's k highest-scoring documents."""
    scores = chunk_scores(spark, tables_dir)
    ranked = top_k(scores, ["word"], [F.desc("tfidf"), F.asc("doc_id")], k)
    return ranked.select("word", F.col("rank").cast("int"), "doc_id", "tfidf")


def topic_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """`(topic, rank, word, score)`: words with the largest summed scores per topic."""
    scores = chunk_scores(spark, tables_dir)
    topics = read_table(spark, tables_dir, "doc_topics").select("doc_id", "topic")
    per_topic = scores.join(topics, "doc_id").groupBy("topic", "word").agg(F.sum("tfidf").alias("score"))
    ranked = top_k(per_topic, ["topic"], [highest("score"), F.asc("word")], k)
    return ranked.select("topic", F.col("rank").cast("int"), "word", "score")


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(query_id, term, n_terms, kind)`: the distinct tokens of each search.

    Searches without a term keep one row with a null term; `kind` is
    'null', 'blank' or 'terms'.
    """
    searches = read_table(spark, tables_dir, "search_terms").select("query_id", "query_text")
    terms = F.array_distinct(token_array("query_text"))
    return searches.select(
        "query_id",
        F.explode_outer(terms).alias("term"),
        F.size(terms).cast("int").alias("n_terms"),
        F.when(F.col("query_text").isNull(), "null").when(F.size(terms) == 0, "blank").otherwise("terms").alias("kind"),
    )


def searched_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(query_id, word)`: the distinct words of each search that has any."""
    return search_terms(spark, tables_dir).where(F.col("term").isNotNull()).select("query_id", F.col("term").alias("word"))


def searched_counts(corpus: Corpus, searched: DataFrame) -> DataFrame:
    """`(doc_id, word, word_count, doc_size, doc_freq)` of the searched words only; sizes count all tokens."""
    tokens = C.tokenize(corpus.rows).join(searched.select("word").distinct(), "word", "left_semi")
    counts = C.term_counts(tokens)
    sizes = corpus.rows.groupBy("doc_id").agg(F.sum(token_count("text")).cast("long").alias("doc_size"))
    return counts.join(sizes, "doc_id").join(C.doc_frequencies(counts), "word")


def searched_documents(corpus: Corpus, words: DataFrame) -> DataFrame:
    """`(id, doc_size, terms, counts)`: the documents with any of `words (word, term)`, sizes counting all tokens.

    Other words are counted together, so one pass over the texts gives counts
    and sizes, and only word numbers are shuffled.
    """
    counts = C.tokenize(corpus.rows).join(words, "word", "left").groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))
    # Two plain lists in the same order take far less room in a shuffle than one of structs.
    lists = F.collect_list("term").alias("terms"), F.collect_list(F.when(F.col("term").isNotNull(), F.col("n"))).alias("counts")
    docs = counts.groupBy(F.col("doc_id").alias("id")).agg(F.sum("n").alias("doc_size"), *lists)
    return session.stored(docs.where(F.size("terms") > 0), "searched-documents")


def _ranked_searches(spark: SparkSession, tables_dir: str, k: int, weigh: Callable[[Corpus], tuple[Column, Callable[[Column], Column]]]) -> DataFrame:
    """The k best documents per search; `weigh` gives a word's weight by `doc_freq`, and that of its count in a document by `doc_size`."""
    corpus, searched = read_chunk_corpus(spark, tables_dir), searched_words(spark, tables_dir)
    of_word, of_count = weigh(corpus)
    words = matching.number_words(searched)
    docs = searched_documents(corpus, words)
    freq = docs.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    weighed = words.join(freq, "term").select("word", of_word.alias("of_word"))
    asked = matching.asked_words(searched).join(weighed, "word").select("id", "word", (F.col("weight") * F.col("of_word")).alias("weight"))
    return matching.best_packed(matching.pack(asked, words), docs.select("id", "terms", F.transform("counts", of_count).alias("weights")), k)


def search_ranking(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """`(query_id, rank, doc_id, score)`: the k best documents per search, by the sum of their scores for its terms."""

    def weigh(corpus: Corpus) -> tuple[Column, Callable[[Column], Column]]:
        return weights.inverse_doc_frequency(C.num_docs_column(corpus.num_docs())), lambda count: weights.term_frequency(count)

    return _ranked_searches(spark, tables_dir, k, weigh)


def bm25_search_ranking(spark: SparkSession, tables_dir: str, k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """`(query_id, rank, doc_id, score)`: the k best documents per search by BM25, so length and repetition gain no undue rank."""

    def weigh(corpus: Corpus) -> tuple[Column, Callable[[Column], Column]]:
        # A number, as Spark takes no subquery where it goes through the counts of a document.
        tokens = corpus.rows.agg(F.sum(token_count("text")).cast("double").alias("n")).scalar()
        average_size = F.lit(corpus.num_docs().select(tokens / F.col("num_docs")).first()[0]).cast("double")
        return weights.bm25_word(C.num_docs_column(corpus.num_docs())), lambda count: weights.bm25_count(average_size, count, k1, b)

    return _ranked_searches(spark, tables_dir, k, weigh)


def sublinear_tf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, word, word_count, doc_freq, score)` with 1 + ln(count) as the term frequency, so repetition doesn't dominate."""
    corpus = read_chunk_corpus(spark, tables_dir)
    idf = weights.inverse_doc_frequency(C.num_docs_column(corpus.num_docs()))
    score = (1 + F.log("word_count")) * idf
    return C.with_doc_freq(C.corpus_term_counts(corpus)).select("doc_id", "word", "word_count", "doc_freq", score.alias("score"))


def per_source_doc_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(source, word, doc_freq, num_docs)`: documents of each source that have the word there, to compare vocabularies.

    Sources are compared without outer spaces and case; chunks without one
    form a source of their own, null.
    """
    source = F.lower(F.trim("source")).alias("source")
    rows = read_table(spark, tables_dir, "doc_chunks").where("doc_id is not null").select(source, "doc_id", "text")
    words = rows.select("source", "doc_id", F.explode(token_array("text")).alias("word")).distinct()
    freq = words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("doc_freq"))
    sizes = rows.select("source", "doc_id").distinct().groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("num_docs"))
    return freq.join(sizes, freq["source"].eqNullSafe(sizes["_source"])).select("source", "word", "doc_freq", "num_docs")


def unanswerable_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(query_id, reason, n_terms)`: searches none of whose terms is a known word."""
    vocab = C.tokenize(read_chunk_corpus(spark, tables_dir).rows).select("word").distinct()
    terms = search_terms(spark, tables_dir)
    known = terms.join(vocab, terms["term"] == vocab["word"], "left_semi").select("query_id").distinct()
    searches = terms.select("query_id", "kind", "n_terms").distinct()
    return searches.join(known, "query_id", "left_anti").select(
        "query_id",
        F.when(F.col("kind") == "terms", "unknown_words").otherwise(F.col("kind")).alias("reason"),
        "n_terms",
    )
