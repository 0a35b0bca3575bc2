import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_file())


@pytest.fixture(scope="module")
def description():
    with open(bpe.tokenizer_file(), encoding="utf-8") as f:
        return f.read()


def test_tree_gives_the_tokens_of_the_undivided_text(library, description):
    """Made-up text of awkward pieces: runs without breaks, white space, split characters, special tokens."""
    codec = bpe.TreeCodec(description, leaf_chars=60, window=4)
    rng = random.Random(5)
    pieces = ["a", "aaaaaaaa", "ab", "the", " ", "  ", "\n", "\t", "'s", "'ll", "S", "1", "12345", "!", "é", "é", "中文", "🎉", " ", "<|endoftext|>", "<|endo", "|>"]
    for k in range(3000):
        some = rng.sample(pieces, rng.randint(1, 4)) if k % 2 else pieces
        text = "".join(rng.choice(some) for _ in range(rng.randint(0, 400)))
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert codec.decode(ids) == text


def test_one_very_long_word(library, description):
    codec = bpe.TreeCodec(description)
    rng = random.Random(6)
    for text in ("a" * 70_001, "".join(rng.choice("etaoin") for _ in range(100_000))):
        assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_encode_documents(spark, library):
    rows = [(1, "Hello world", "x"), (1, "Hello world", "x"), (2, None, None), (3, "", "y"), (None, "né <|endoftext|>\n", "z"), (4, "word " * 20_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(map(tuple, bpe.encode_documents(docs, decoded=True).collect()), key=repr)
    want = []
    for k, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((k, len(ids), bytearray(np.array(ids, "<u4").tobytes()), text or ""))
    assert got == sorted(want, key=repr)
    assert bpe.encode_documents(docs.limit(0)).count() == 0


def test_document_tokens(spark, sf, library):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    got = bpe.document_tokens(spark, sf).collect()
    assert {r.doc_id for r in got} == set(docs)
    for r in got:
        ids = library.encode(docs[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
