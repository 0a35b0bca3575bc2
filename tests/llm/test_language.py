from tessera.llm import language


def test_odd_texts(spark):
    """Made-up sentences in two languages."""
    en, fr = "the quick brown fox jumps over the lazy dog and the other one", "le renard brun et rapide saute par dessus le chien paresseux"
    rows = [(k, (en if k % 2 else fr) + f" {k}", "en" if k % 2 else "fr", k) for k in range(40)]
    known = language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string, score int"))
    assert set(known) == {"en", "fr"}
    odd = [(1, None, 0), (2, "", 0), (3, "12 %% ! ½ ²", 0), (4, "THE LAZY DOG and the other fox", 0), (5, "chien paresseux par dessus le renard " * 5_000, 0), (5, "le chien saute par dessus", 0)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, score int")
    got = [(r.doc_id, r.lang_pred, r.rejected) for r in language.identify_languages(docs, known).collect()]
    assert sorted(got) == [(1, "und", True), (2, "und", True), (3, "und", True), (4, "en", False), (5, "fr", False), (5, "fr", False)]
    named = language.identify_languages(docs.withColumnRenamed("score", "Score"), known, names=("l", "m", "r"))
    assert named.columns == ["doc_id", "text", "Score", "l", "m", "r"] and {r.Score for r in named.collect()} == {0}
    assert language.identify_languages(docs.withColumnRenamed("score", "Score"), known).columns == ["doc_id", "text", "lang_pred", "score", "rejected"]
    assert all(0 <= r.score <= 1 for r in language.identify_languages(docs, known).collect())
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}
    assert language.learn_dictionaries(docs.selectExpr("doc_id", "text", "cast(NULL AS string) AS lang")) == {}


def test_held_out_accuracy(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
    held = language.document_languages(spark, sf).where("held_out").join(docs, "doc_id").collect()
    assert len(held) > 150 and sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
