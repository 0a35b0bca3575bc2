import pytest
from pyspark.sql import functions as F

from tessera.functions import columns
from tessera.operators import tables
from tessera.sources import files


@pytest.fixture(scope="module")
def people(spark):
    # made-up rows for the test
    return spark.createDataFrame(
        [(1, "Ana", "NA", 30.0, "x,y"), (2, "bob", "b@e.test", None, "y"), (3, "Ana", None, 10.0, ""), (4, None, "c@e.test", 20.0, "x , z")],
        "id long, name string, email string, score double, tags string")


def test_cleaning(people):
    assert tables.nullify(people, ["NA"]).where("email is null").count() == 2
    assert tables.drop_missing(people, 1).count() == 1
    assert tables.deduplicate(people, ["name"], [F.col("id").desc()]).where("name = 'Ana'").first()["id"] == 3
    assert tables.duplicate_report(people, ["name"]).collect()[0]["count"] == 2


def test_joins_and_counts(spark, people):
    other = spark.createDataFrame([(1, "x"), (5, "y")], "id long, name string")
    j = tables.join_on(people, other, ["id"])
    assert set(j.columns) >= {"name_x", "name_y"} and j.count() == 1
    vc = tables.value_counts(people, "name").collect()
    assert (vc[0]["name"], vc[0]["count"]) == ("Ana", 2) and all(r["name"] is not None for r in vc)
    assert {r["value"]: r["count"] for r in tables.tag_counts(people, "tags").collect()} == {"x": 2, "y": 2, "z": 1}
    assert tables.values_with_count(people, "name", odd=True).where("name = 'bob'").count() == 1
    c = tables.count_where(people, high=F.col("score") > 15, anas=F.col("name") == "Ana").first()
    assert (c["high"], c["anas"]) == (2, 2)


def test_sets_and_order(spark, people):
    a = spark.createDataFrame([(1,), (2,), (2,)], "v int")
    b = spark.createDataFrame([(2,), (3,)], "v int")
    assert sorted(r.v for r in tables.difference(a, b).collect()) == [1]
    assert sorted(r.v for r in tables.overlap(a, b).collect()) == [2]
    assert sorted(r.v for r in tables.union_distinct(a, b).collect()) == [1, 2, 3]
    assert tables.append_rows(a, b).count() == 5
    head, tail = tables.head_tail(people, ["id"], 2)
    assert [r.id for r in head.collect()] == [1, 2] and [r.id for r in tail.collect()] == [4, 3]
    lat = tables.latest_n(people, ["name"], [F.col("id")], 1).where("name = 'Ana'").first()
    assert lat["id"] == 3 and lat["pos"] == 1
    assert tables.filter_by_quantile(people.where("score is not null"), "score", 0.5).count() == 2


def test_column_transforms(spark):
    df = spark.createDataFrame([("abc", "ana-maria o'neil", [1, 2, 3, 2], [1.0, 2.0], [0.0, 4.0])],
                               "s string, t string, a array<int>, x array<double>, y array<double>")
    r = df.select(columns.centre(F.col("s"), 20, "*").alias("c"), columns.title_case(F.col("t")).alias("t"),
                  columns.remove_first(F.col("a"), 2).alias("r"), columns.find(F.col("a"), 9).alias("f"),
                  columns.rotate(F.col("a"), 1).alias("rot"), columns.vector_op(F.col("x"), F.col("y"), "/").alias("d"),
                  columns.reshape_transpose(F.col("a"), 2, 2).alias("tr")).first()
    assert r["c"] == "*" * 8 + "abc" + "*" * 9
    assert r["t"] == "Ana-Maria O'Neil"
    assert r["r"] == [1, 3, 2] and r["f"] == -1 and r["rot"] == [2, 3, 2, 1]
    assert r["d"] == [None, 0.5] and r["tr"] == [1, 3, 2, 2]
    vals = [row.value for row in columns.numeric_range(spark, 10, 20, num=5).collect()]
    assert vals == [10, 12.5, 15, 17.5, 20]
    assert [row.value for row in columns.numeric_range(spark, 10, 20, num=5, endpoint=False).collect()] == [10, 12, 14, 16, 18]


def test_csv_and_json_round_trips(spark, tmp_path, people):
    files.write_csv(people, str(tmp_path / "p"), compression="gzip")
    back = files.read_csv(spark, str(tmp_path / "p"), people.schema)
    assert back.count() == 4
    files.write_json(people, str(tmp_path / "j"))
    assert files.read_json(spark, str(tmp_path / "j"), people.schema).exceptAll(people).count() == 0
    # made-up messy file for the test: a junk line, a header, placeholder tokens
    raw = tmp_path / "messy.csv"
    raw.write_text("exported by tool\nName,Marks\nA,90\nB,NA\nC,not available\n")
    m = files.read_messy_csv(spark, str(raw), ["Name", "Marks"], header_line="Name")
    rows = {r["Name"]: r["Marks"] for r in m.where("Name <> 'exported by tool'").collect()}
    assert rows == {"A": "90", "B": None, "C": None}
