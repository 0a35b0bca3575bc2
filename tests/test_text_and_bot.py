import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.functions.markup import extract_text, parse_mail
from tessera.operators import text
from tessera.plans import comments


def test_anagram_golden(spark, tmp_path):
    # made-up comments for the test
    df = spark.createDataFrame([(1, "ant tan"), (2, "stand at")], "comment_id long, comment string")
    df.write.parquet(str(tmp_path / "comments.parquet"))
    got = {(r["word"], r["anagram"]) for r in comments.anagrams(spark, str(tmp_path)).collect()}
    assert got == {("ant", "tan"), ("tan", "ant")}


def test_tokens_and_terms(spark):
    df = spark.createDataFrame([(1, "Hi!! 100% *great* & #1 naïve_x a"), (2, None)], "id long, t string")
    r = df.select(text.tokens_of(F.col("t")).alias("k"), text.terms_of(F.col("t")).alias("w")).collect()
    assert r[0]["k"] == ["Hi", "100%", "*great*", "&", "#1", "naïve_x", "a"]
    assert r[0]["w"] == ["hi", "100", "great", "naïve_x"]
    assert r[1]["k"] == [] and r[1]["w"] == []


def test_tfidf_unit_length_and_positive_for_common_terms(spark):
    df = spark.createDataFrame([(1, "aa bb"), (2, "aa cc cc"), (3, "aa")], "id long, t string")
    w = text.tfidf(df, "id", "t")
    for r in w.groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect():
        assert r["s"] == pytest.approx(1.0)
    assert w.where("term = 'aa'").agg(F.min("weight")).first()[0] > 0


def _brute_nearest(rows):
    docs = {tid: [w for w in __import__("re").findall(r"[^\W]{2,}", (t or "").lower())] for tid, t, _ in rows}
    n = len(docs)
    dfreq = Counter(term for ws in docs.values() for term in set(ws))
    vec = {}
    for tid, ws in docs.items():
        tf = Counter(ws)
        v = {t: c * (math.log((1 + n) / (1 + dfreq[t])) + 1) for t, c in tf.items()}
        norm = math.sqrt(sum(x * x for x in v.values())) or 1.0
        vec[tid] = {t: x / norm for t, x in v.items()}
    reply = {tid: r for tid, _, r in rows}
    out = {}
    ids = sorted(docs)
    for q in ids[1:]:
        best = None
        for c in ids:
            if c >= q:
                break
            s = round(sum(vec[q].get(t, 0.0) * x for t, x in vec[c].items()), 12)
            if best is None or s > best[0]:
                best = (s, c)
        out[q] = (best[1], best[0], reply[best[1]])
    return out


def test_page_text_and_class_text():
    # made-up page for the test
    html = ("<html><head><title>T &amp; co</title><style>p{}</style></head><body><!-- hidden -->"
            "<script>var s = '</p>';</script><p class='x ad'>Ad  text <b>bold</b></p><p>caf&#233;<br>end")
    assert extract_text(html) == "T & coAd text boldcaféend"
    assert extract_text(html, "ad") == "Ad text bold"
    assert extract_text(html, "missing") is None
    assert extract_text(None) is None


def test_mail_parsing():
    from email.message import EmailMessage

    msg = EmailMessage()  # made-up message for the test
    msg["From"] = "a@example.test"
    msg["Subject"] = "s"
    msg.set_content("body")
    msg.add_attachment(b"12345", maintype="application", subtype="octet-stream", filename="f.bin")
    assert parse_mail(msg.as_bytes()) == [("a@example.test", "s", "f.bin", "application/octet-stream", 5)]


def test_headers_of_a_mail_are_parsed_once():
    from email.message import EmailMessage

    from tessera.functions import markup

    msg = EmailMessage()  # made-up message for the test
    msg["From"], msg["Subject"] = "once@example.test", "parsed once"
    msg.set_content("body")
    for k in range(3):
        msg.add_attachment(b"12345", maintype="application", subtype="octet-stream", filename=f"{k}.bin")
    markup._MAIL_POLICY.header_factory.cache_clear()
    assert [r[1:3] for r in parse_mail(msg.as_bytes())] == [("parsed once", f"{k}.bin") for k in range(3)]
    different = {(k, str(v)) for part in msg.walk() for k, v in part.items()}
    assert markup._MAIL_POLICY.header_factory.cache_info().misses <= len(different) + 1
