"""The quality classifier: accuracy on documents whose labels it never saw, and odd rows."""
import random

import numpy as np
import pyarrow as pa

from maskframe.llm import classifier


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = classifier.classify_documents(spark, root)
    assert found.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    rows = found.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").select("quality", "predicted", "score").collect()
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.quality == label]
        assert len(own) > 100 and np.mean(own) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_scores_equal_weighted_features():
    rng = np.random.default_rng(0)
    model = rng.normal(size=(1 << classifier.BITS) + 1).astype(np.float32)
    texts = pa.array(["a bb ccc ccc", "Ünder the the the", "", None, "x" * 5000, "one"])
    odds = [(model[e] * w).sum() + model[-1] for e, w in classifier.features(texts)]
    assert np.allclose(classifier.probabilities(texts, model), 1 / (1 + np.exp(-np.array(odds))), atol=1e-5)


def test_learns_words_and_odd_rows(spark):
    rng = random.Random(0)
    docs = [(i, " ".join(rng.choices(["red", "blue", "green", "good" if i % 2 else "bad"], k=30)), "x") for i in range(400)]
    docs += [(None, "good good", "x"), (1000, None, "x"), (1000, "", "x"), (1001, "goodly " * 50_000, "x"), (3, "bad", "x")]
    labels = [(i, i % 2) for i in range(300)] + [(None, 1), (1001, None), (7, 5)]
    df = spark.createDataFrame(docs, "doc_id long, text string, score string")
    found = classifier.scored(df, classifier.fit(df, spark.createDataFrame(labels, "doc_id long, label int"))).collect()
    assert len(found) == len(docs)
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in found if r.doc_id and 300 <= r.doc_id < 400]) > 0.95
    assert len({r.score for r in found if r.doc_id == 1000}) == 1
    none = classifier.fit(df, spark.createDataFrame([], "doc_id long, label int"))
    assert {r.score for r in classifier.scored(df, none).collect()} == {0.5}
    assert classifier.scored(df.limit(0), none).count() == 0
