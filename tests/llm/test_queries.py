"""The operators on the smallest data folder: each result against a plain version, and the whole pipeline."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from tessera.llm import queries
from tests.llm.test_private_data import plain_spans

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sf0001) -> dict[int, str]:
    rows = duckdb.sql(f"SELECT doc_id, text FROM '{sf0001}/documents.parquet'").fetchall()
    assert len({i for i, _ in rows}) == len(rows)
    return {i: t or "" for i, t in rows}


def table(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_bytes_without_repeats(spark, sf0001, texts):
    raw = {i: t.encode() for i, t in texts.items()}
    seen = Counter(hash(b[k : k + 200]) for b in raw.values() for k in range(len(b) - 199))
    want = {}
    for i, b in raw.items():
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if seen[hash(b[k : k + 200])] > 1:
                gone[k : k + 200] = True
        runs = int((np.diff(gone.astype(int)) == 1).sum() + gone[0])
        want[i] = len(b), int(gone.sum()), runs, sha(np.frombuffer(b, np.uint8)[~gone[:-1]].tobytes())
    assert table(queries.bytes_without_repeats(spark, sf0001), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want
    assert any(w[1] for w in want.values())


def test_words_without_repeats(spark, sf0001, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        words = WORDS.findall(texts[i])
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        want[i] = len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))
    assert table(queries.words_without_repeats(spark, sf0001), "doc_id", "n_words", "n_removed", "kept_sha256") == want
    assert any(w[1] for w in want.values())


def test_archived_pages(spark, sf0001):
    pages = {i: (h or "").encode() for i, h in duckdb.sql(f"SELECT page_id, html FROM '{sf0001}/pages.parquet'").fetchall()}
    first: dict[bytes, int] = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = {}
    for i, payload in pages.items():
        again = len(payload) >= 100 and first[payload] != i
        want[i] = len(payload), sha(payload), "revisit" if again else "response", first[payload] if again else None
    got = queries.archived_pages(spark, sf0001)
    assert table(got, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_document_pieces(spark, sf0001, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())
    want = {}
    for i, text in texts.items():
        ids = library.encode(text, add_eos=True)
        want[i] = len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))
    assert table(queries.document_pieces(spark, sf0001), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_similar_documents(spark, sf0001, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        words = WORDS.findall(text.translate(lower))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            shared = len(sets[i] & sets[j]) if i < j else 0
            if shared and 100 * shared >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = table(queries.similar_documents(spark, sf0001), "doc_id", "n_shingles", "component_id")
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_embedding_neighbours(spark, sf0001):
    rows = duckdb.sql(f"SELECT vec_id, embedding FROM '{sf0001}/embeddings.parquet' WHERE embedding IS NOT NULL ORDER BY vec_id").fetchall()
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    found = defaultdict(set)
    for r in queries.embedding_neighbours(spark, sf0001).collect():
        found[r.query_id].add(r.vec_id)
    assert set(found) == {i for i in ids.tolist() if i % 20 == 0}
    hits = 0
    for q, near in found.items():
        scores = vectors @ vectors[ids == q][0]
        scores[ids == q] = -np.inf
        hits += len(near & set(ids[np.lexsort((ids, -scores))[:20]].tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_benchmark_leaks(spark, sf0001, texts):
    items = duckdb.sql(f"SELECT item_id, text FROM '{sf0001}/benchmark.parquet'").fetchall()
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, sf0001).collect()}
    assert {(i, k) for i, t in texts.items() for k, item in items if item in t} <= found


def test_mixture_shards(spark, sf0001, texts):
    rows = queries.mixture_shards(spark, sf0001).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_toxicity_scores(spark, sf0001, texts):
    got = table(queries.toxicity_scores(spark, sf0001), "doc_id", "held_out", "score", "predicted")
    assert {i: h for i, (h, _, _) in got.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= s <= 1 and p == (s >= 0.7) for _, s, p in got.values())


def test_personal_data(spark, sf0001, texts):
    kinds = ["email", "ip", "card", "phone"]
    got = table(queries.personal_data(spark, sf0001), "doc_id", *(f"n_{k}" for k in kinds), "base_sha256", "spans")
    assert set(got) == set(texts)
    for i, text in texts.items():
        spans = sorted(plain_spans(text), key=lambda s: (kinds.index(s[0]), s[1]))
        names = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert got[i][:5] == (*(sum(s[0] == k for s in spans) for k in kinds), sha(",".join(names)))
        assert set(names) <= set(got[i][5].split(",") if got[i][5] else [])


def test_pipeline_keeps_clean_documents_and_encodes_them(spark, sf0001, texts):
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, sf0001).collect()}
    assert 0.5 * len(texts) < len(kept) < len(texts) and set(kept) <= set(texts)
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = [i for i in kept if not re.search("[0-9@]", texts[i])]
    assert plain and all(list(kept[i].ids) == library.encode(texts[i], add_eos=True) for i in plain)
    copies = defaultdict(list)
    for i in kept:
        if WORDS.search(texts[i]):
            copies[texts[i]].append(i)
    assert all(len(ids) == 1 for ids in copies.values())
    items = [t for (t,) in duckdb.sql(f"SELECT text FROM '{sf0001}/benchmark.parquet'").fetchall()]
    assert not any(item in texts[i] for i in kept for item in items)
