"""Rule statistics against a direct count, and the likelihood ratio on held-out labels."""
import math
import re
from collections import Counter

import pytest

from maskframe.llm import quality


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered, seen = set(), {}
    for i, w in enumerate(windows):
        seen.setdefault(w, []).append(i)
    for at in seen.values():
        if len(at) > 1:
            covered.update(k for i in at for k in range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_statistics(spark, sf001):
    odd = [None, "", " \n \n", "a", "a b c d e f g h", "a b c d e f g h " * 2, "x\n x\nx\n\nx", "## $ |\n## $ |", "w " * 100,
           "é \U0001f600 中 \x85 \xa0", "a b c d e f g h i a b c d e f g h j k l m n o p q r s t"]
    texts = odd + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[2:8] for r in quality.base_statistics(docs.withColumn("words", quality._words())).drop("words").collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def test_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    half = "pmod(xxhash64(doc_id), 2) = 0"
    judged = quality.judge(docs, labels.where("quality = 1").where(half))
    rows = judged.join(labels, "doc_id").where(f"not {half} and not base_failed").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.4 * len(bad)


def test_score_equals_a_direct_computation(spark):
    texts = {1: "a b c a", 2: "a b d", 3: "e f", 4: "a", 5: "", 6: "g g g g"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.score for r in quality.judge(df, df, prior=10).collect()}
    trained = {r.doc_id for r in df.where(~quality.calibrates()).collect()}
    assert trained
    grams = {i: [(w,) for w in t.split()] + list(zip(t.split(), t.split()[1:])) for i, t in texts.items()}
    raw, good = (Counter(g for i in ids for g in grams[i]) for ids in (texts, trained))
    total = {n: [sum(c for g, c in counts.items() if len(g) == n) + quality.BUCKETS for counts in (good, raw)] for n in (1, 2)}
    for i, own in grams.items():
        ratios = [math.log((good[g] + 1) / total[len(g)][0]) - math.log((raw[g] + 1) / total[len(g)][1]) for g in own]
        assert got[i] == pytest.approx(sum(ratios) / (2 * len(texts[i].split()) + 10), abs=1e-4)


def test_without_trusted_documents(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(40)))), (None, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long")
    assert {r.doc_id: r.kept for r in quality.judge(docs, none).collect()} == {1: True, None: False, 2: False}


def test_every_trusted_document_counts(spark):
    docs = spark.range(25_000).selectExpr("id as doc_id", "'a' as text")
    trained = docs.where(~quality.calibrates()).count()
    ratio = math.log((trained + 1) / (trained + quality.BUCKETS)) - math.log(25_001 / (25_000 + quality.BUCKETS))
    assert quality.judge(docs, docs, prior=0).first().score == pytest.approx(ratio / 2, abs=1e-5)
