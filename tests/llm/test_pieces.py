"""Encoding equals the reference library on odd texts; spans and decoding lead back to the text."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece

from corpus_pipeline import as_pieces
from tessera.llm.pieces import Normalizer, PieceTokenizer, decode_ids, encode_texts, encoding_digests

# made up for the tests: spaces, line breaks, marks, byte fallback, long words, special names
ODD = [
    "", " ", "  a  b ", "\n\n x\r\n\ty", "▁ ▁▁a", "<s></s><unk><0x41>", "日本語 テキスト 漢字かな", "😀👩‍👩‍👧 é é",
    "a" * 500, "ab " * 300, "x\u0000y", "﻿start", "the the\nthe  the", " 　 wide", "ÿ�͸", "1234567 3.14 #$%&&&", "漢" * 200,
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(5)
    letters = "etaoin shrdlu\n é漢▁.,0123<>" + " " * 4
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 300))) for _ in range(300)]


def test_encodes_and_decodes_as_the_library(model_file):
    ours, library = PieceTokenizer(model_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text in made_up_texts():
        ids = ours.encode(text)
        assert ids == library.encode(text, add_eos=True), text
        assert ours.decode(ids) == library.decode(ids), text
        spans = ours.encode_spans(text)
        assert [s[0] for s in spans] == ids
        raw, covered = text.encode(), 0
        for _, start, end in spans:
            assert start <= covered <= end or end == covered
            covered = end
        assert covered == len(raw)


def test_many_words_at_once(model_file):
    ours, library = PieceTokenizer(model_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = made_up_texts() + ["internationalization " * 3 + "of the thereof, unforgettable."]
    assert list(ours.encode_many(texts)) == library.encode(texts, add_eos=True)


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc_cf"])
def test_compiled_map_as_the_library(rule):
    from sentencepiece import sentencepiece_model_pb2 as schema

    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    model = schema.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    spec = model.normalizer_spec
    ours = Normalizer(spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces)
    for text in [*ODD, "ﬁne ½ Å ㍿ ＡＢＣ"]:
        if "▁" not in text and "\0" not in text:
            assert ours.plain(text).replace("▁", " ").removeprefix(" ") == library.normalize(text).replace("▁", " ").removeprefix(" "), text
    plain, spans = Normalizer(spec.precompiled_charsmap, dummy_prefix=False).aligned("ﬁ x")
    assert plain[:2] == "fi" and spans[:2] == [(0, 3), (0, 3)]


def test_tables(spark, model_file):
    texts = [*made_up_texts()[:40], None]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode_texts(df, model_file)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    want = {i: library.encode(t or "", add_eos=True) for i, t in enumerate(texts)}
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    assert {r.doc_id: r.ids for r in encode_texts(df, model_file, spans=False).collect()} == want
    assert {r.doc_id: r.text for r in decode_ids(encoded, model_file).collect()} == {i: library.decode(v) for i, v in want.items()}
    for r in encoding_digests(df, model_file).collect():
        assert r.n_tokens == len(want[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, want[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(want[r.doc_id]).encode()).hexdigest()
    assert encoding_digests(df.limit(0), model_file).count() == 0


def plain_spans(pieces, text):
    """Each piece's characters, looked up one by one in the normaliser's record."""
    plain, spans = pieces.normalizer.aligned(text)
    out, at = [], 0
    for word in pieces.words.findall(plain):
        for piece in pieces.merged(word):
            out += [(i, spans[at][0], spans[at + len(piece) - 1][1]) for i in pieces.piece_ids(piece)]
            at += len(piece)
    size = len(text.encode())
    return [*out, (pieces.end, size, size)]


@pytest.mark.parametrize("normalizer", [None, Normalizer(squeeze=True), Normalizer(dummy_prefix=False)])
def test_spans_of_many_texts(model_file, normalizer):
    pieces = PieceTokenizer(model_file)
    pieces.normalizer = normalizer or pieces.normalizer
    texts = made_up_texts()
    counts, *found = pieces.encode_aligned(texts)
    want = [plain_spans(pieces, text) for text in texts]
    assert counts.tolist() == [len(w) for w in want]
    assert list(zip(*(x.tolist() for x in found), strict=True)) == [s for w in want for s in w]
    assert pieces.encode_spans("") == [(pieces.end, 0, 0)]


def test_pipeline_keeps_the_spans(spark, model_file):
    texts = made_up_texts()[:40]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = PieceTokenizer(model_file)
    got = {r.doc_id: list(zip(r.ids, r.starts, r.ends, strict=True)) for r in as_pieces(spark, df, "").collect()}
    assert got == {i: plain_spans(pieces, text) for i, text in enumerate(texts)}
