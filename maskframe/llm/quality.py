"""Quality rules and a hashed n-gram likelihood ratio for every document, with DataFrame functions only.

Rules reject short documents and those in which repeated eight-word windows cover much of the text.
The rest is judged by how much likelier its words and word pairs are under trusted documents than
under the whole corpus: both are multinomials over hashed buckets, and a document's score is its mean
log ratio.  One threshold, set by the trusted documents' own scores, decides on all documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from maskframe.llm.corpus import WORD, table

#: Buckets for words and, after them, as many for word pairs.
BUCKETS = 4096
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


def _words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _with(value: Column, body) -> Column:
    """Binds ``value`` to a variable, so that lambdas inside ``body`` do not compute it again."""
    return F.transform(F.array(value), body)[0]


def _repeated_starts(hashes: Column) -> Column:
    """Ascending positions of the hashes that occur twice or more."""
    def twins(s: Column) -> Column:
        def twin(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))

        marked = F.transform(s, lambda x, k: F.when(twin(x, k - 1) | twin(x, k + 1), x["i"]))
        return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))

    return _with(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), twins)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words covered by windows of ``window`` words that occur twice or more in the array."""
    def add(covered: Column, start: Column) -> Column:
        new = start + window - F.greatest(covered["end"], start)
        return F.struct((start + window).alias("end"), (covered["n"] + new).alias("n"))

    def count(hashes: Column) -> Column:
        none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        total = F.aggregate(_repeated_starts(hashes), none, add, lambda covered: covered["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(total)

    hashes = _with(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - window + 1), lambda i: F.xxhash64(F.slice(h, i, window))))
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(_with(hashes, count))


def base_statistics(docs: DataFrame) -> DataFrame:
    """Adds the rule statistics and ``base_failed``; expects ``words``."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(WORD))
    docs = docs.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long"),
        "n_dup_lines": _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("words")).cast("long")})
    return docs.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def _pairs() -> Column:
    """Every word ``a`` with the next one, ``b`` (null after the last)."""
    return F.arrays_zip("words", F.slice("words", 2, F.size("words"))).cast("array<struct<a: string, b: string>>")


def _buckets(a: Column, b: Column) -> tuple[Column, Column]:
    """The buckets of a word and of the pair that it starts."""
    return F.pmod(F.xxhash64(a), F.lit(BUCKETS)), F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)) + BUCKETS


def bucket_counts(docs: DataFrame) -> list[int]:
    """How often each bucket occurs in all of ``docs``: ``2 * BUCKETS`` numbers, whatever the size."""
    one, two = _buckets(F.col("a"), F.col("b"))
    both = F.array(one, F.when(F.col("b").isNotNull(), two))
    grams = docs.select(F.inline(_pairs()).alias("a", "b")).select(F.explode(both).alias("bucket"))
    counts = grams.where("bucket is not null").groupBy("bucket").count()
    out = [0] * (2 * BUCKETS)
    for r in counts.collect():
        out[r["bucket"]] = r["count"]
    return out


def log_ratios(trusted: list[int], raw: list[int]) -> list[float]:
    """Log of trusted over raw probability per bucket, each order a multinomial with one added to every
    count."""
    out = []
    for k in (0, BUCKETS):
        t, r = trusted[k:k + BUCKETS], raw[k:k + BUCKETS]
        shift = math.log(sum(r) + BUCKETS) - math.log(sum(t) + BUCKETS)
        out += [math.log(a + 1) - math.log(b + 1) + shift for a, b in zip(t, r, strict=True)]
    return out


def score(ratios: list[float], prior: int) -> Column:
    """Mean log ratio over a document's words and pairs, as if ``prior`` neutral ones were added, so that
    a few rare words do not condemn a short text."""
    # One string literal that the optimiser folds to an array: far fewer plan nodes than one per number.
    table_ = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")

    def add(total: Column, pair: Column) -> Column:
        one, two = _buckets(pair["a"], pair["b"])
        second = F.when(pair["b"].isNotNull(), F.get(table_, two.cast("int"))).otherwise(0.0)
        return total + F.get(table_, one.cast("int")) + second

    return F.aggregate(_pairs(), F.lit(0.0), add) / (2 * F.size("words") + prior)


def calibrates() -> Column:
    """A third of the trusted documents set the threshold; the others train the ratio."""
    return F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0


def judge(docs: DataFrame, trusted: DataFrame, prior: int = 100, deviations: float = 4.0) -> DataFrame:
    """Adds the rule statistics, ``base_failed``, ``score`` and ``kept`` to every row of ``docs``.

    ``trusted`` lists ``doc_id`` of documents known to be good.  Each of them either trains the target or sets
    the threshold; corpus counts cover all documents.  A document passes if its score is at most
    ``deviations`` standard deviations below the mean of trusted documents that the ratio was not trained on
    (with very few, of the larger part).  Without trusted documents only the rules decide.  A null text has no words and fails; a null id is never trusted.
    """
    # Dealt out by id like the texts, so that no task has to hold the whole list.
    known = trusted.select("doc_id").where("doc_id is not null").distinct().hint("shuffle_hash")

    def good(part: Column) -> DataFrame:
        # Words are split after the join, which shuffles the texts.
        return docs.select("doc_id", "text").where(part).join(known, "doc_id", "left_semi").withColumn("words", _words())

    target = bucket_counts(good(~calibrates()))
    split = docs.withColumn("words", _words())
    judged = base_statistics(split)
    if not any(target):
        judged = judged.withColumn("score", F.lit(0.0))
        verdict = F.lit(True)
    else:
        value = score(log_ratios(target, bucket_counts(split)), prior)

        def scores(part: Column) -> Row:
            return good(part).select(value.alias("s")).agg(F.count("s").alias("n"), F.avg("s").alias("mean"), F.stddev_pop("s").alias("spread")).first()

        own = scores(calibrates())
        if own["n"] < 30:
            own = max(own, scores(~calibrates()), key=lambda r: r["n"])
        judged = judged.withColumn("score", value)
        verdict = F.col("score") >= F.lit(round(own["mean"] - deviations * own["spread"], 6))
    return judged.withColumn("kept", ~F.col("base_failed") & verdict).drop("words")


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and the verdict on every document; trusted are those labelled of high quality."""
    trusted = table(spark, root, "labels").where("quality = 1")
    judged = judge(table(spark, root, "documents").select("doc_id", "text"), trusted)
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "score")
