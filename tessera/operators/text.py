"""Text preparation on DataFrames: tokens, term counts, TF-IDF and comment normalisation.

All of it runs as built-in regular-expression and array functions (JVM-side, no Python). Documents
become a long ``(id, term, count)`` table so that later joins shuffle on terms, never on whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.core import col

# A term: two or more word characters (Unicode letters, digits, underscore).
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# A token: a run of word characters or the symbols % * & #.
TOKEN_PATTERN = r"[\p{L}\p{N}_%*&#]+"


def terms_of(text: Column, lower: bool = True) -> Column:
    """Array of terms of a text (lower-cased by default); null text gives an empty array."""
    base = F.lower(text) if lower else text
    return F.regexp_extract_all(F.coalesce(base, F.lit("")), F.lit(TERM_PATTERN), 0)


def tokens_of(text: Column) -> Column:
    """Array of tokens in order, case kept; null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def remove_words(tokens: Column, words: list[str], case_sensitive: bool = True) -> Column:
    """Drop listed words from a token array, keeping order and repeats."""
    if not words:
        return tokens
    listed = F.array(*[F.lit(w if case_sensitive else w.lower()) for w in words])
    if case_sensitive:
        return F.filter(tokens, lambda t: ~F.array_contains(listed, t))
    return F.filter(tokens, lambda t: ~F.array_contains(listed, F.lower(t)))


def term_counts(df: DataFrame, id_col: str, text_col: str, vocabulary: list[str] | None = None,
                stopwords: list[str] | None = None) -> DataFrame:
    """Bag of words: one row per (id, term) with the term's count in that text."""
    terms = df.select(col(id_col).alias(id_col), F.explode(terms_of(col(text_col))).alias("term"))
    if stopwords:
        terms = terms.where(~F.col("term").isin(list(stopwords)))
    if vocabulary is not None:
        terms = terms.where(F.col("term").isin(list(vocabulary)))
    return terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("count"))


def tfidf(df: DataFrame, id_col: str, text_col: str, stopwords: list[str] | None = None) -> DataFrame:
    """Smoothed TF-IDF, ``tf * (ln((1 + N) / (1 + df)) + 1)``, scaled to unit length per document.

    N counts every document, including those without terms. Document frequencies come from one
    aggregate per term; the join back to the postings is left to adaptive execution, which
    broadcasts the vocabulary when it is small and splits skewed (very common) terms otherwise.
    """
    tf = term_counts(df, id_col, text_col, stopwords=stopwords)
    n_docs = df.select(id_col).count()
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weighted = tf.join(dfreq, "term").select(
        id_col, "term", (F.col("count") * (F.log(F.lit(1.0 + n_docs) / (1 + F.col("df"))) + 1)).alias("w")
    )
    norms = weighted.groupBy(id_col).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighted.join(norms, id_col).select(id_col, "term", (F.col("w") / F.col("norm")).alias("weight"))


def count_vectors(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Raw term counts scaled to unit length: the cosine of these is the cosine of the counts."""
    tf = term_counts(df, id_col, text_col)
    norms = tf.groupBy(id_col).agg(F.sqrt(F.sum(F.col("count") * F.col("count"))).alias("norm"))
    return tf.join(norms, id_col).select(id_col, "term", (F.col("count") / F.col("norm")).alias("weight"))


# What each marker word stands for. A marker is one term, so counts and classifiers see it as a word.
MARKERS = {
    "_url_": r"\b(?:[a-z][a-z0-9+.-]*://|www\.)[^\s<>\"]+",
    "_email_": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "_happy_": r"(?<![\p{L}\p{N}])[:;=][-^']?[)\]D}]+(?![\p{L}\p{N}])",
    "_sad_": r"(?<![\p{L}\p{N}])[:;=][-^']?[(\[{]+(?![\p{L}\p{N}])",
    "_cheeky_": r"(?<![\p{L}\p{N}])[:;=][-^']?[pP](?![\p{L}\p{N}])",
    "_surprised_": r"(?<![\p{L}\p{N}])[:;=][-^']?[oO](?![\p{L}\p{N}])",
    "_swearing_": r"\p{L}*[@#$%&*]{3,}\p{L}*|\p{L}+[@#$%&*]{2,}\p{L}*",
    "_puzzled_": r"(?=[?!]*\?!|[?!]*!\?)[?!]{2,}",
    "_asking_": r"\?{2,}",
    "_shouting_": r"!{2,}",
    "_trailing_": r"\.{2,}|…",
}
#: Words with a letter three times or more in a row keep one of it and get this marker after them.
STRETCHED = "_stretched_"


def normalize_comment(text: Column, ascii_only: bool = True) -> Column:
    """A comment as words and marker words, one space apart.

    Addresses are replaced by their marker, and emoticons, symbol swearing and runs of punctuation by what
    they express. Other signs and digits go; with ``ascii_only`` so do letters beyond A to Z. A null comment
    gives an empty text.
    """
    out = F.coalesce(text, F.lit(""))
    for marker, pattern in MARKERS.items():
        out = F.regexp_replace(out, F.lit(f"(?i){pattern}" if marker == "_url_" else pattern), F.lit(f" {marker} "))
    stretched = r"(?<![\p{L}_])(?=\p{L}*(\p{L})\1\1)(\p{L}+)"
    out = F.regexp_replace(out, stretched, f"$2 {STRETCHED} ")
    out = F.regexp_replace(out, r"(\p{L})\1{2,}", "$1")
    out = F.regexp_replace(out, r"[^A-Za-z_\s]" if ascii_only else r"[^\p{L}_\s]", "")
    out = F.regexp_replace(out, r"(?<!\S)(_[a-z]+_)(?!\S)|_", "$1 ")  # underscores stay in markers only
    return F.trim(F.regexp_replace(out, r"\s+", " "))
