import hashlib
import random

import pytest
import tiktoken

from tessera.llm import transducer


@pytest.fixture(scope="module")
def ranks():
    with open(transducer.ranks_file(), "rb") as f:
        return transducer.read_ranks(f)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=transducer.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_gives_the_tokens_of_plain_merging(ranks, library):
    """Made-up text of awkward pieces: runs without breaks, white space, split characters, control characters."""
    machine = transducer.MergeTransducer(ranks, lookahead=16)
    rng = random.Random(5)
    pieces = ["a", "aaaaaaaa", "ab", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "'s", "'ll", "S", "12345", "!", "é", "é", "中文", "🎉", "​", "<|endoftext|>"]
    for k in range(4000):
        if k % 3:
            some = rng.sample(pieces, rng.randint(1, 5))
            text = "".join(rng.choice(some) for _ in range(rng.randint(0, 200)))
        else:  # letters in any order, of several alphabets
            text = "".join(chr(rng.choice([rng.randrange(97, 123), rng.randrange(0x400, 0x460), rng.randrange(0x4E00, 0x4E80)])) for _ in range(rng.randint(1, 90)))
        ids = machine.encode(text)
        assert ids == library.encode_ordinary(text), repr(text)
        assert "".join(machine.decode(ids, size=3)) == text


def test_bounded_tables_change_nothing(ranks, library, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_STATES", 20)
    monkeypatch.setattr(transducer, "MAX_PAIRS", 20)
    machine = transducer.MergeTransducer(ranks)
    text = "".join(random.Random(6).choice("etaoin shrdlu") for _ in range(20_000))
    assert machine.encode(text) == library.encode_ordinary(text)


def test_long_run_without_a_break_is_emitted_on_the_way(ranks, library):
    machine = transducer.MergeTransducer(ranks)
    rng = random.Random(7)
    held = []
    take = machine._agreed
    machine._agreed = lambda ends, state: (take(ends, state), held.append(len(ends)))[0]
    for text in ("a" * 70_001, "".join(rng.choice("etaoin") for _ in range(100_000))):
        assert machine.encode(text) == library.encode_ordinary(text)
    assert len(held) > 150 and max(held) < 300


def test_stream_decoding_holds_back_half_characters(ranks):
    machine = transducer.MergeTransducer(ranks)
    single = [ranks[bytes([b])] for b in "é🎉".encode()]
    assert list(machine.decode(single, size=1)) == ["", "é", "", "", "", "🎉", ""]
    assert "".join(machine.decode(single[:1])) == "�"


def test_encode_documents(spark, library):
    rows = [(1, "Hello world", "x"), (1, "Hello world", "x"), (2, None, None), (3, "", "y"), (None, "né <|endoftext|>\n", "z"), (4, "word " * 20_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = [(r.doc_id, r.n_tokens, r.ids, r.decoded) for r in transducer.encode_documents(docs, decoded=True).collect()]
    want = [(k, len(ids), ids, text or "") for k, text, _ in rows for ids in [library.encode_ordinary(text or "")]]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert transducer.encode_documents(docs.limit(0)).count() == 0


def test_document_tokens(spark, sf, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    got = transducer.document_tokens(spark, sf).collect()
    assert {r.doc_id for r in got} == set(docs)
    for r in got:
        ids = library.encode_ordinary(docs[r.doc_id])
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()
