from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from callsift.llm.byte_bpe import SPLIT, VOCABULARY, Encoder, Vocabulary, decode_ids, encode_texts, encoded_documents, load_vocabulary


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def reference(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_every_document(spark, tables, odd, reference):
    for root in (tables, odd):
        want = []
        for row in spark.read.parquet(f"{root}/documents.parquet").collect():
            text = row.text or ""
            ids = reference.encode_ordinary(text)
            want.append((row.doc_id, len(ids), sha(",".join(map(str, ids)).encode()), sha(text.encode())))
        got = encoded_documents(spark, root)
        assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        assert sorted(map(tuple, got.collect())) == sorted(want)


def test_made_up_texts(vocabulary, reference):
    """Texts of repeated signs and fragments, short and very long, where merges overlap and compete."""
    rng = random.Random(3)
    alphabets = ["a", "ab", "aeinorst", "0123456789abcdef", "-=", " \n\t", "éàß中🙂", "the of"]
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(0, 90))) for _ in range(500)]
    texts += ["".join(rng.choice(a) for _ in range(n)) for a in alphabets for n in (99, 101, 20_000)]
    texts += ["the" * 30_000, "<|endoftext|>", "it's we'll 'S", "\x1c\x85 x", "\x00"]
    for text, ids in zip(texts, Encoder(vocabulary).encode(texts), strict=True):
        assert ids.tolist() == reference.encode_ordinary(text)


def test_competing_merges():
    """A made-up vocabulary in which merges open lower ranks beside them."""
    rng = random.Random(9)
    tokens = [bytes([b]) for b in range(256)]
    more = {"".join(rng.choice("abc") for _ in range(rng.randint(2, 5))).encode() for _ in range(120)}
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens + sorted(more, key=lambda t: sha(t)))})
    assert not vocabulary.calm.all()
    reference = tiktoken.Encoding("made-up", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    texts = ["".join(rng.choice("abc") for _ in range(rng.choice((3, 8, 30, 99, 400)))) for _ in range(2000)]
    for text, ids in zip(texts, Encoder(vocabulary).encode(texts), strict=True):
        assert ids.tolist() == reference.encode_ordinary(text)


def test_other_columns_and_odd_rows(spark, vocabulary):
    rows = [(7, None, "x"), (7, "", None), (7, "Ab c", "x"), (7, "Ab c", "x")]
    docs = spark.createDataFrame(rows, "ids int, text string, `a b` string")
    encoded = encode_texts(docs, vocabulary)
    assert encoded.columns == ["text", "a b", "ids"]
    texts = [(r.text, bytes(r.decoded), r["a b"]) for r in decode_ids(encoded, vocabulary).collect()]
    assert sorted(texts, key=repr) == sorted(((t, (t or "").encode(), x) for _, t, x in rows), key=repr)
    assert encode_texts(docs.limit(0), vocabulary).count() == 0
