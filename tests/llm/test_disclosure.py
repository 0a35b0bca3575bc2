import hashlib
import random
import re

from tessera.llm import disclosure

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return True


def _plain(text):
    spans = [(m.start(), list(PATTERNS).index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(k, m[0])]
    return sorted(spans)


def test_personal_data_is_what_the_patterns_say():
    """Made-up strings of the characters that matter."""
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", "@", ".", "-", " ", "+", "(", ")", "1", "25", "255", "256", "0", "4111111111111111", "4111 1111-1111 1111", "+1 (555) 010-9999", "10.0.0.1", "é", "x@y.zz", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))
        assert disclosure.personal_data(text) == _plain(text), repr(text)


def test_a_name_always_near_one_address_is_removed(spark):
    """Made-up people: Quillon stands near one address in different sentences, the other words anywhere."""
    fill = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron".split()
    rng = random.Random(1)
    some = lambda n: " ".join(rng.choice(fill) for _ in range(n))
    rows = [(k, f"{some(9)} Quillon {some(2)} q.v@mail.example {some(9)}", "kept") for k in range(6)]
    rows += [(k, some(30), "kept") for k in range(6, 200)]
    rows += [(200, f"{some(20)} QUILLON, {some(4)}", "kept"), (201, None, None), (202, "", None), (0, rows[0][1], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in disclosure.sanitise(docs).collect()}
    assert len(got) == 203 and disclosure.sanitise(docs).count() == len(rows)
    for k in (0, 3, 5, 200):
        assert "quillon" not in got[k].text.lower()
        assert {s.kind for s in got[k].spans} == ({"email", "remove"} if k < 6 else {"remove"})
    assert "[EMAIL]" in got[0].text and got[200].text.count(" ") == rows[200][1].count(" ")
    assert all(got[k].text == rows[k][1] and not got[k].spans for k in range(6, 200))
    assert got[201].text is None and got[201].spans == [] and got[202].text == ""
    assert disclosure.sanitise(docs.limit(0)).count() == 0


def test_a_name_in_a_constant_signature_is_removed(spark):
    """Made-up people: one signs different texts in the same words, one stands in copies of a single text."""
    rng = random.Random(2)
    some = lambda n: " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron".split()) for _ in range(n))
    header = "From the desk of our dear colleague Jane Quillon <jane@mail.example> wrote to all of us on that day"
    copied = f"{some(30)} Tamsin Orrery <tam@mail.example> said {some(30)}"
    texts = [f"{some(40)} {header} {some(40)}" for _ in range(8)] + [copied] * 8 + [some(60) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert all("Quillon" not in got[k] for k in range(8))
    assert all("Tamsin Orrery" in got[k] for k in range(8, 16))


def test_document_personal_data(spark, sf):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    got = disclosure.document_personal_data(spark, sf).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    names = list(PATTERNS)
    for r in got:
        spans = _plain(docs[r.doc_id])
        text = ",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in spans) for i in range(4)]
        assert set(filter(None, text.split(","))) <= set(r.spans.split(","))
