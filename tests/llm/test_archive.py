import hashlib

from tessera.llm import archive


def _expected(rows):
    first = {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        if len(payload) >= 100 and page_id is not None:
            first[payload] = min(page_id, first.get(payload, page_id))
    out = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        origin = first.get(payload, page_id)
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response" if origin == page_id else "revisit", None if origin == page_id else origin))
    return sorted(out, key=repr)


def _digests(df):
    return sorted(map(tuple, df.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=repr)


def test_round_trip_of_odd_pages(spark, tmp_path):
    long = "<p>" + "né\r\n\r\n" * 40
    rows = [(5, "https://a.example/", long), (3, None, long), (9, "bad\r\nurl", long), (1, "u", None), (2, "u", ""), (4, "u", "short"), (6, "u", "short"), (7, "u", "x" * 3_000_000), (None, "u", "alone" * 30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive.write_archives(pages, f"{tmp_path}/a")
    back = archive.read_archives(spark, f"{tmp_path}/a")
    assert _digests(back) == _expected(rows)
    payloads = {r.page_id: r.payload for r in back.where("record_type = 'response'").collect()}
    assert payloads[3] == long.encode() and payloads[7] == b"x" * 3_000_000 and payloads[1] == b""


def test_no_pages(spark, tmp_path):
    archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/a")
    assert archive.read_archives(spark, f"{tmp_path}/a").count() == 0


def test_page_archive(spark, sf):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf}/pages.parquet").select("page_id", "url", "html").collect()]
    assert _digests(archive.page_archive(spark, sf)) == _expected(rows)
