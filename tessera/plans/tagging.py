"""Part-of-speech tagging with n-gram taggers and backoff, and transformation-based corrections.

Tagged sentences are long tables ``(sid, pos, word, tag)``. Training is grouping; tagging must use
the tags just predicted for earlier tokens, so each sentence is folded left to right with
``aggregate`` over its tokens, each token carrying its word's small context table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint

DEFAULT_TAG = "NOUN"


def train_ngram(tagged: DataFrame) -> DataFrame:
    """Most frequent tag per context for n = 1, 2, 3; context = word and the n-1 previous tags.

    One row per (n, prev2, prev1, word) with the winning tag (ties to the smallest) and its count.
    """
    w = Window.partitionBy("sid").orderBy("pos")
    t = tagged.select("sid", "pos", "word", "tag", F.lag("tag", 1).over(w).alias("p1"), F.lag("tag", 2).over(w).alias("p2"))
    ctx = t.select(F.inline(F.array(
        F.struct(F.lit(1).alias("n"), F.lit(None).cast("string").alias("prev2"), F.lit(None).cast("string").alias("prev1"), "word", "tag"),
        F.struct(F.lit(2).alias("n"), F.lit(None).cast("string").alias("prev2"), F.col("p1").alias("prev1"), "word", "tag"),
        F.struct(F.lit(3).alias("n"), F.col("p2").alias("prev2"), F.col("p1").alias("prev1"), "word", "tag"),
    )))
    counts = ctx.groupBy("n", "prev2", "prev1", "word", "tag").agg(F.count(F.lit(1)).alias("count"))
    # the winner per context: highest count, ties to the smallest tag
    win = Window.partitionBy("n", "prev2", "prev1", "word").orderBy(F.col("count").desc(), F.col("tag").asc())
    top = counts.withColumn("__r", F.row_number().over(win)).where("__r = 1").drop("__r")
    return top.select(F.col("n").cast("int"), "prev2", "prev1", "word", "tag", "count")


def tag_sentences(sentences: DataFrame, model: DataFrame, default: str = DEFAULT_TAG) -> DataFrame:
    """Tag tokens left to right with trigram -> bigram -> unigram -> default backoff.

    ``sentences`` has (sid, pos, word). The model rows of each word are packed into two maps
    (trigram keyed 'p2|p1', bigram keyed 'p1') and the unigram tag, joined to the tokens by word,
    then each sentence is folded in order so that contexts use predicted tags.
    """
    key = F.concat_ws("|", F.coalesce("prev2", F.lit("^")), F.coalesce("prev1", F.lit("^")))
    per_word = model.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("n") == 3, F.struct(key, F.col("tag"))))).alias("tri"),
        F.map_from_entries(F.collect_list(F.when(F.col("n") == 2, F.struct(F.coalesce("prev1", F.lit("^")), F.col("tag"))))).alias("bi"),
        F.max(F.when(F.col("n") == 1, F.col("tag"))).alias("uni"),
    )
    toks = sentences.join(per_word, "word", "left")
    by_pos = lambda a, b: F.when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0)
    packed = toks.groupBy("sid").agg(F.array_sort(F.collect_list(F.struct("pos", "word", "tri", "bi", "uni")), by_pos).alias("toks"))
    init = F.struct(F.lit("^").alias("p2"), F.lit("^").alias("p1"), F.array().cast("array<string>").alias("tags"))

    def step(acc, t):
        k3 = F.concat_ws("|", acc["p2"], acc["p1"])
        tag = F.coalesce(F.element_at(t["tri"], k3), F.element_at(t["bi"], acc["p1"]), t["uni"], F.lit(default))
        return F.struct(acc["p1"].alias("p2"), tag.alias("p1"), F.concat(acc["tags"], F.array(tag)).alias("tags"))

    folded = packed.select("sid", "toks", F.aggregate("toks", init, step)["tags"].alias("tags"))
    return folded.select("sid", F.posexplode(F.arrays_zip(F.col("toks.pos").alias("pos"), F.col("toks.word").alias("word"), F.col("tags").alias("tag"))).alias("i", "x")).select(
        "sid", F.col("x.pos").alias("pos"), F.col("x.word").alias("token"), F.col("x.tag").alias("tag"))


TEMPLATES = ("prev_tag", "suffix2")


def _contexts(state: DataFrame) -> DataFrame:
    w = Window.partitionBy("sid").orderBy("pos")
    return state.withColumn("prev_tag", F.coalesce(F.lag("pred").over(w), F.lit("^"))).withColumn(
        "suffix2", F.lower(F.substring("word", -2, 2)))


def learn_corrections(tagged: DataFrame, min_net: int = 1) -> DataFrame:
    """Transformation-based learning (Brill 1995): greedily add the rule with the most net fixes.

    Rules change tag a to b in a context: the previous predicted tag, or the word's last two letters.
    ``tagged`` has (sid, pos, word, gold, pred). Each round scores every candidate rule of both
    templates by fixes minus breaks with grouped passes, keeps the best (ties by template, a, b,
    context) and applies it to all tokens at once, until no rule has ``min_net`` net fixes. Each round mends
    at least that many tokens, so learning ends.
    """
    spark = tagged.sparkSession
    state = checkpoint(tagged.select("sid", "pos", "word", "gold", "pred"))
    rules = []
    while True:
        ctx = _contexts(state)
        scored = None
        for t in TEMPLATES:
            fixes = ctx.where(F.col("pred") != F.col("gold")).groupBy(F.col("pred").alias("a"), F.col("gold").alias("b"), F.col(t).alias("c")).agg(
                F.count(F.lit(1)).alias("fixes"))
            breaks = ctx.where(F.col("pred") == F.col("gold")).groupBy(F.col("pred").alias("a"), F.col(t).alias("c")).agg(F.count(F.lit(1)).alias("breaks"))
            one = fixes.join(breaks, ["a", "c"], "left").select(F.lit(t).alias("template"), "a", "b", "c", "fixes", F.coalesce("breaks", F.lit(0)).alias("breaks"))
            scored = one if scored is None else scored.unionByName(one)
        best = scored.withColumn("net", F.col("fixes") - F.col("breaks")).orderBy(F.col("net").desc(), "template", "a", "b", "c").first()
        if best is None or best["net"] < min_net:
            break
        rules.append((len(rules) + 1, best["template"], best["a"], best["b"], best["c"], int(best["fixes"]), int(best["breaks"]), int(best["net"])))
        hit = (F.col("pred") == best["a"]) & (F.col(best["template"]) == best["c"])
        state = checkpoint(ctx.select("sid", "pos", "word", "gold", F.when(hit, F.lit(best["b"])).otherwise(F.col("pred")).alias("pred")))
    return spark.createDataFrame(rules, "round int, template string, from_tag string, to_tag string, context string, fixes bigint, breaks bigint, net bigint")
