import zlib

from tessera.llm import sharding


def test_shards_are_even_and_places_have_no_gaps(spark, tmp_path):
    rows = [(k, "x" * (k * 37 % 900), k) for k in range(800)] + [(5, None, 0), (5, "", 1), (7, "é", 2), (7, "é", 2), (None, "n", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = sharding.shard_records(docs, f"{tmp_path}/map", shards=7, slots=512).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted((k or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t, _ in rows)
    held = {}
    for r in got:
        held.setdefault(r.shard, []).append(r)
    assert sorted(held) == list(range(7))
    assert all(sorted(r.slot for r in some) == list(range(len(some))) for some in held.values())
    sizes = [sum(r.size for r in some) for some in held.values()]
    assert max(sizes) - min(sizes) <= 900
    assert sharding.shard_records(docs.limit(0), f"{tmp_path}/none").count() == 0


def test_a_new_version_moves_only_what_it_must(spark, tmp_path):
    slots = spark.range(256).selectExpr("cast(id AS int) AS virtual_slot", "1000L + id AS bytes")
    first = sharding.save_map(sharding.balanced_map(slots, 4), f"{tmp_path}/map")
    second = sharding.save_map(sharding.balanced_map(slots, 5, first), f"{tmp_path}/map")
    old, new = ({r.virtual_slot: r.shard for r in m.collect()} for m in (first, second))
    moved = [s for s in old if old[s] != new[s]]
    # a fifth of the slots, and up to two more from each old shard
    assert len(moved) <= 256 / 5 + 8 and sum(new[s] == 4 for s in moved) >= len(moved) - 8
    load = [sum(1000 + s for s in new if new[s] == k) for k in range(5)]
    assert max(load) - min(load) < 1500
    assert [r.version for r in spark.read.parquet(f"{tmp_path}/map").groupBy("version").count().orderBy("version").collect()] == [1, 2]


def test_document_shards(spark, sf):
    got = sharding.document_shards(spark, sf)
    assert got.columns[:7] == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    loads = [r.total for r in got.groupBy("shard").agg({"size": "sum"}).toDF("shard", "total").collect()]
    assert len(loads) == 16 and max(loads) < 1.02 * min(loads)
