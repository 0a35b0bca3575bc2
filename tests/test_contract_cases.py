"""Small hand-worked cases of single jobs. All names, comments and amounts are made up."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.markup import extract_text
from tessera.operators import evaluate, graph, stats, text
from tessera.plans import accounts, contacts, films, water_models
from tessera.session import latest_version, publish_version
from tessera.sources.files import read_messy_csv


@pytest.mark.parametrize(("comment", "normal"), [
    ("sooooo good", "so _stretched_ good"),
    ("nice :-) bad =( well :P oh :O", "nice _happy_ bad _sad_ well _cheeky_ oh _surprised_"),
    ("what!!! no??? eh?! well... one! two?", "what _shouting_ no _asking_ eh _puzzled_ well _trailing_ one two"),
    ("you $#@! f*** sh**t", "you _swearing_ _swearing_ _swearing_"),
    ("a.b_c@mail.example see https://x.example/a_b?c=1 or www.y.example", "_email_ see _url_ or _url_"),
    ("snake_case\n  \"quoted\" 123", "snake case quoted"),
    (None, ""),
])
def test_comment_markers(spark, comment, normal):
    df = spark.createDataFrame([(comment,)], "c string")
    assert df.select(text.normalize_comment(F.col("c"))).first()[0] == normal


def test_a_chain_of_200_renames(spark):
    rows = [(0, "add", "n000", None, ("street", "a@b.example", "1"))]
    rows += [(k + 1, "modify_name", f"n{k:03}", f"n{k + 1:03}", None) for k in range(200)]
    edits = spark.createDataFrame(rows, "edit_id long, action string, name string, value string, details struct<address: string, email: string, phone: string>")
    assert [tuple(r) for r in contacts.apply_changes(edits).collect()] == [("n200", "street", "a@b.example", "1", 200)]


def test_display_name_with_a_leading_tab(spark):
    book = spark.createDataFrame([("\tana-maria  o'neil ", None, None, None, 1)], contacts.SNAPSHOT_SCHEMA)
    assert contacts.cards(book).first()["display_name"] == "Ana-Maria O'Neil"


def test_levels_of_a_long_path(spark):
    edges = spark.range(40).selectExpr("id AS src", "id + 1 AS dst")
    got = {r.node: r.level for r in graph.bfs_levels(edges, 0).collect()}
    assert got == {k: k + 1 for k in range(41)}
    loose = edges.selectExpr("src AS a", "dst AS b").where("a NOT IN (10, 20)")
    assert {(r.node, r.component) for r in graph.connected_components(loose).collect()} == {(k, 0 if k < 11 else 11 if k < 21 else 21) for k in range(41)}


def test_constant_columns_have_no_correlation(spark):
    rows = [(0.3, 0.7, 7.77, float(k), 0.1 if k < 30 else None) for k in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(4)
    r = {(x.a, x.b): x.r for x in stats.correlation_matrix(df, list("abcde")).collect()}
    assert r["d", "d"] == 1.0 and all(v is None for k, v in r.items() if k != ("d", "d"))


def test_seeded_kmeans_stops_at_the_given_round(spark, sf):
    rounds = lambda **more: water_models.kmeans_from_seeds(spark, sf, **more).first().rounds
    assert rounds(max_iter=2) == 2 and rounds() <= 100


def test_readers_see_whole_versions_only(spark, tmp_path):
    store = str(tmp_path / "book")
    assert latest_version(spark, store) == (0, None)
    publish_version(spark.range(3), store)
    failing = spark.range(5).select(F.assert_true(F.col("id") < 4).isNull().alias("id"))
    with pytest.raises(Exception):
        publish_version(failing, store)
    assert latest_version(spark, store)[1].count() == 3
    publish_version(spark.range(7), store)
    assert latest_version(spark, store)[0] == 2 and latest_version(spark, store)[1].count() == 7


def test_contact_book_goes_on_from_its_last_snapshot(spark, tmp_path):
    """Made-up edits in two parts give the same book as all at once."""
    edits = [(1, "add", "Ann", None, ("a", "b", "c")), (2, "modify_email", "Ann", "x", None), (3, "modify_name", "Ann", "Bea", None), (4, "modify_phone", "Bea", "1", None), (5, "add", "Cy", None, (None, None, None))]
    schema = "edit_id long, action string, name string, value string, details struct<address:string,email:string,phone:string>"
    for name, part in (("all", edits), ("one", edits[:2]), ("two", edits[2:])):
        spark.createDataFrame(part, schema).write.parquet(f"{tmp_path}/{name}/contact_edits.parquet")
    book = f"{tmp_path}/book"
    contacts.contact_book_snapshot(spark, f"{tmp_path}/one", book)
    later = contacts.contact_book_snapshot(spark, f"{tmp_path}/two", book)
    want = [("Bea", "a", "x", "1", 4), ("Cy", None, None, None, 5)]
    assert sorted(map(tuple, later.collect())) == want == sorted(map(tuple, contacts.contact_book_snapshot(spark, f"{tmp_path}/all").collect()))


def test_expected_mutual_information_against_the_full_sum():
    from math import comb, log

    a, b = [1, 2, 5, 12], [3, 3, 14]
    n = sum(a)
    full = sum(comb(x, k) * comb(n - x, y - k) / comb(n, y) * k / n * log(n * k / (x * y)) for x in a for y in b for k in range(max(1, x + y - n), min(x, y) + 1))
    assert evaluate._expected_mutual_information(a, b, n) == pytest.approx(full, rel=1e-12)


def test_json_lists_are_read_whole(spark, tmp_path):
    rows = [
        (1, '[{"id":1,"name":"Science Fiction","x":[1,null]},{"id":2,"name":null}]', "[]"),
        (2, '[{"id":1,"name":"a"}] junk', '[{"id":1}], [2]'),
        (3, "[]", ' [{"id":3,"name":"q"}] '),
    ]
    spark.createDataFrame(rows, "film_id long, genres string, keywords string").write.parquet(f"{tmp_path}/films.parquet")
    got = {r.film_id: tuple(r)[1:] for r in films.json_fields(spark, str(tmp_path)).collect()}
    assert got == {1: ("Science Fiction", 0, '[{"id":1,"name":"Sci-Fi","x":[1,null]},{"id":2,"name":null}]'), 2: (None, None, rows[1][1]), 3: (None, 1, "[]")}


def test_lines_before_the_header_go_and_later_ones_stay(spark, tmp_path):
    (tmp_path / "a.csv").write_text("exported today\nname,age\nann,NA\nname,7\n")
    got = [tuple(r) for r in read_messy_csv(spark, str(tmp_path), ["name", "age"], header_line="name").collect()]
    assert got == [("ann", None), ("name", "7")]


def test_monthly_statements(spark, tmp_path):
    t = datetime
    rows = [
        (1, 7, "h", "open", Decimal("100.00"), t(2025, 1, 5)), (2, 7, "h", "withdraw", Decimal("30.00"), t(2025, 3, 1)),
        (3, 7, "h", "withdraw", Decimal("500.00"), t(2025, 3, 2)), (4, 7, "h", "deposit", Decimal("5.50"), t(2025, 1, 31)),
        (4, 7, "h", "deposit", Decimal("5.50"), t(2025, 1, 31)), (5, 8, "h", "withdraw", Decimal("1.00"), t(2025, 2, 1)),
    ]
    spark.createDataFrame(rows, "op_id long, account_no long, holder string, kind string, amount decimal(12,2), op_ts timestamp").write.parquet(f"{tmp_path}/account_ops.parquet")
    got = sorted(map(tuple, accounts.monthly_statements(spark, str(tmp_path)).collect()))
    d = Decimal
    assert got == [(7, date(2025, 1, 1), d("0.00"), d("105.50"), 2, 0), (7, date(2025, 3, 1), d("105.50"), d("75.50"), 1, 1), (8, date(2025, 2, 1), d("0.00"), d("0.00"), 0, 1)]


@pytest.mark.parametrize(("html", "found"), [
    ("<img class='ad'>x", ""), ("<p class='ad'>one<p>two", "one"), ("<div class='ad'/>in</div>out", "in"),
    ("<ul><li class='x ad'>a<li>b</ul>", "a"), ("<div class='Ad'>x</div>", None), ("<div class='ad'>a<b>b</b><script>c</script></div>d", "ab"),
])
def test_text_of_the_first_element_of_a_class(html, found):
    assert extract_text(html, "ad") == found
