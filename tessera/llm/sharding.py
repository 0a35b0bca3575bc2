"""Shards from fixed virtual slots: records hash to slots, and a small versioned map says where slots live.

The number of slots never changes, so a record keeps its slot for good. Balance comes from the map:
it is made from the bytes that each slot holds, and a later version moves only the slots it has to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import new_path, persist_table
from tessera.sources.tables import read_table


def slot_of(*keys: Column | str, slots: int) -> Column:
    """The virtual slot that a record's keys hash to."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def balanced_map(slot_bytes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next map: ``virtual_slot``, ``bytes``, ``shard``, ``version``.

    ``slot_bytes`` has ``virtual_slot`` and ``bytes``, a row per slot. Slots stay on the shard that
    ``current`` gives them as long as it holds no more than its even share; the others go, largest
    first, to the shard that is lightest then. Without ``current`` all slots are dealt that way.
    The fold runs over the slots alone, whose number is fixed.
    """
    if current is None:
        known = slot_bytes.withColumn("shard", F.lit(None).cast("int")).withColumn("version", F.lit(0))
    else:
        version = F.max("version").over(Window.partitionBy())
        known = slot_bytes.join(current.select("virtual_slot", "shard", version.alias("version")), "virtual_slot", "left")
    held = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    known = known.select(
        "virtual_slot", F.col("bytes").cast("long").alias("bytes"), F.coalesce(F.max("version").over(Window.partitionBy()), F.lit(0)).alias("version"),
        F.when((held <= share) & (F.col("shard") < shards), F.col("shard")).alias("shard"),
    )
    loads = F.expr(f"transform(sequence(0, {shards - 1}), s -> struct(aggregate(filter(slots, x -> x.shard = s), 0L, (sum, x) -> sum + x.bytes) AS load, s AS shard))")
    dealt = F.expr("""
        aggregate(
            array_sort(filter(slots, x -> x.shard IS NULL), (x, y) -> CASE
                WHEN x.bytes > y.bytes THEN -1 WHEN x.bytes < y.bytes THEN 1 WHEN x.slot < y.slot THEN -1 ELSE 1 END),
            struct(loads AS loads, cast(array() AS array<struct<slot: int, shard: int>>) AS placed),
            (done, x) -> transform(array(array_min(done.loads)), light -> struct(
                transform(done.loads, l -> struct(IF(l.shard = light.shard, l.load + x.bytes, l.load) AS load, l.shard AS shard)) AS loads,
                concat(done.placed, array(struct(x.slot AS slot, light.shard AS shard))) AS placed))[0]
        ).placed""")
    slots = known.agg(F.collect_list(F.struct(F.col("virtual_slot").alias("slot"), "bytes", "shard")).alias("slots"))
    placed = slots.withColumn("loads", loads).select(F.explode(dealt).alias("p")).select(F.col("p.slot").alias("virtual_slot"), F.col("p.shard").alias("dealt"))
    return known.join(placed, "virtual_slot", "left").select(
        "virtual_slot", "bytes", F.coalesce("shard", "dealt").alias("shard"), (F.col("version") + 1).alias("version")
    )


def save_map(slot_map: DataFrame, path: str) -> DataFrame:
    """Add a version of the map to the table at ``path`` and return that version read back."""
    slot_map = persist_table(slot_map, "slot-map")
    version = slot_map.agg(F.max("version")).first()[0] or 1
    slot_map.drop("version").write.mode("overwrite").parquet(f"{path}/version={version}")
    return slot_map.sparkSession.read.parquet(path).where(F.col("version") == version)


def shard_records(docs: DataFrame, map_path: str, shards: int = 16, slots: int = 4096, id_col: str = "doc_id", text_col: str = "text", current: DataFrame | None = None) -> DataFrame:
    """Deal all rows to shards of nearly equal bytes; the slot map is stored at ``map_path``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and one more), ``text_crc32``, ``virtual_slot``, ``shard``
    and ``slot``, the row's place in its shard, counted from 0 without gaps. A null text has no bytes and
    checksum 0. Rows of one id and different texts may go to different shards. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    rows = persist_table(rows.withColumn("virtual_slot", slot_of("doc_id", "text_crc32", slots=slots)), "sized-rows")
    held = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    held = persist_table(held, "slot-bytes")
    chosen = save_map(balanced_map(held.select("virtual_slot", "bytes"), shards, current), map_path)
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")
    starts = chosen.join(held.select("virtual_slot", "rows"), "virtual_slot").select("virtual_slot", "shard", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return rows.withColumn("place", place).join(F.broadcast(starts), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", F.col("shard").cast("int").alias("shard"), (F.col("start") + F.col("place")).alias("slot")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 16 shards of nearly equal bytes (``law``)."""
    dealt = shard_records(read_table(spark, root, "documents"), new_path(spark, "slot-maps"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
