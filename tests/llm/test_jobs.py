"""The jobs over whole tables, each against a plain version of its digests, thresholds and hold-out rule."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from tests.llm.test_documents import LOWER, WORD, _line_key, _plain_fingerprint, _plain_statistics
from termweights.llm import document_jobs


@pytest.fixture(scope="module")
def texts(sf0001) -> dict[int, str]:
    return {doc_id: text or "" for doc_id, text in duckdb.sql(f"SELECT doc_id, text FROM read_parquet('{sf0001}/documents.parquet')").fetchall()}


def _sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def _rows(df, *columns: str) -> list[tuple]:
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_lines_of_ten_documents_go(spark, sf0001, texts):
    found = Counter(key for text in texts.values() for key in {_line_key(line) for line in text.split("\n")} if key)
    expected = []
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if found[_line_key(line)] < 10]
        expected.append((doc_id, len(lines), len(lines) - len(kept), _sha256("\n".join(kept))))
    assert any(row[2] for row in expected)
    assert _rows(document_jobs.drop_shared_lines(spark, sf0001), "doc_id", "n_lines", "n_dropped", "kept_sha256") == sorted(expected)


def test_language_scores_hold_out_a_seventh(spark, sf0001, texts):
    tokens = {doc_id: [*WORD.findall(text.translate(LOWER)), None] for doc_id, text in texts.items()}
    held = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(token for doc_id, own in tokens.items() if doc_id not in held for token in own)
    total = sum(counts.values())
    rows = document_jobs.language_scores(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id in held, len(own), total)
        assert row.n_known == sum(counts[token] > 0 for token in own)
        assert row.base_score == pytest.approx(sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in own), rel=1e-9)
    assert sum(row.score for row in rows if row.held_out) > sum(row.base_score for row in rows if row.held_out)


def test_near_duplicates_match_all_pairs(spark, sf0001, texts):
    prints = {doc_id: _plain_fingerprint(text) for doc_id, text in texts.items()}
    smallest = {doc_id: doc_id for doc_id in texts}
    moved = True
    while moved:
        moved = False
        for a, b in ((a, b) for a in texts for b in texts if a < b and (prints[a] ^ prints[b]).bit_count() <= 3):
            low = min(smallest[a], smallest[b])
            moved |= smallest[a] != smallest[b]
            smallest[a] = smallest[b] = low
    expected = sorted((doc_id, f"{prints[doc_id]:016x}", smallest[doc_id]) for doc_id in texts)
    assert _rows(document_jobs.simhash_components(spark, sf0001), "doc_id", "fingerprint", "component_id") == expected


def test_encoding_matches_the_tokenizer(spark, sf0001, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for doc_id, text in texts.items():
        ids = plain.encode(text, add_special_tokens=False).ids
        expected.append((doc_id, len(ids), _sha256(np.array(ids, "<u4").tobytes()), _sha256(plain.decode(ids, skip_special_tokens=False))))
    assert _rows(document_jobs.encoded_documents(spark, sf0001), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected)


def test_quality_verdicts_count_and_reject(spark, sf0001, texts):
    rows = document_jobs.quality_verdicts(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, chars, symbols, lines, repeated = _plain_statistics(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (words, chars, symbols, lines, repeated)
        assert row.base_failed == (words < 50 or 100 * repeated > 50 * words) and not (row.base_failed and row.kept)


def test_nearest_embeddings_match_all_distances(spark, sf0001):
    rows = duckdb.sql(f"SELECT vec_id, embedding FROM read_parquet('{sf0001}/embeddings.parquet') WHERE embedding IS NOT NULL").fetchall()
    vectors = {vec_id: np.array(x, float) for vec_id, x in rows if all(v is not None for v in x) and np.isfinite(np.array(x, float)).all() and np.any(x)}
    expected = set()
    for query in (vec_id for vec_id in vectors if vec_id % 100 == 0):
        near = sorted((np.sqrt(((x - vectors[query]) ** 2).sum()), vec_id) for vec_id, x in vectors.items() if vec_id != query)[:10]
        expected |= {(query, k + 1, vec_id) for k, (_, vec_id) in enumerate(near)}
    found = {(row.query_id, row.rank, row.vec_id) for row in document_jobs.nearest_embeddings(spark, sf0001).collect()}
    assert len(found & expected) >= 0.9 * len(expected) and len(found) == len(expected)


def test_drawn_documents_reach_the_domain_targets(spark, sf001):
    rows = document_jobs.domain_mixture(spark, sf001).collect()
    total = sum(row.rate * row.n_tokens for row in rows)
    for domain, share in document_jobs.DOMAIN_TARGETS.items():
        assert sum(row.rate * row.n_tokens * row.domains[domain] for row in rows) / total == pytest.approx(share, abs=0.002)
    # Rates near one are exactly one, so drawing loses none of these documents.
    assert not any(0 < abs(row.rate - 1) <= 0.01 and max(row.domains.values()) > 0.999 for row in rows if row.domains["clean"] > 0.999)


def test_pipeline_keeps_whole_good_documents(spark, sf0001, texts):
    out = corpus_pipeline.run(spark, sf0001)
    rows = out.collect()
    found = Counter(key for text in texts.values() for key in {_line_key(line) for line in text.split("\n")} if key)
    assert 0.3 * len(texts) < len({row.doc_id for row in rows}) <= len(texts)
    for row in rows:
        words, _, _, _, repeated = _plain_statistics(texts[row.doc_id])
        assert words >= 50 and 100 * repeated <= 50 * words
        assert row.n_tokens == len(row.ids) // 4 and row.n_chars == len(row.text)
        own = [line for line in texts[row.doc_id].split("\n") if found[_line_key(line)] < 10]
        assert re.sub(r"\s+", "", "".join(own)) in re.sub(r"\s+", "", row.text)
    prints = {row.doc_id: _plain_fingerprint(row.text) for row in rows}
    assert not any(a < b and (prints[a] ^ prints[b]).bit_count() <= 3 for a in prints for b in prints)
