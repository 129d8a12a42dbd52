"""Near-duplicate vectors against all pairs."""
import numpy as np

from maskframe.llm import embeddings


def brute(ids, vectors, least=0.9):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= least
    label = np.array(ids)
    while True:
        new = np.where(near, label[None, :], np.iinfo(np.int64).max).min(1)
        if (new == label).all():
            return near.sum(1) - 1, dict(zip(ids, label.tolist(), strict=True))
        label = new


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(200, 24))
    vectors = [centres[i % 200] + rng.normal(size=24) * rng.choice([0.05, 0.3, 1.0]) for i in range(1500)]
    vectors += [centres[0] + rng.normal(size=24) * 0.1 for _ in range(500)] + [centres[1]] * 300 + [centres[2] * 7, centres[2]]
    vectors = np.array(vectors, np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    odd = [(10**6, None), (10**6 + 1, [0.0] * 24), (10**6 + 2, [float("nan")] * 24), (10**6 + 3, [None] + [1.0] * 23), (10**6 + 4, []),
           (10**6 + 5, [1.0, 2.0]), (None, [1.0] * 24), (10**6 + 6, [float("inf")] + [1.0] * 23)]
    rows = list(zip(ids, vectors.tolist(), strict=True)) + odd
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, shard int")
    got = {r.vec_id: r for r in embeddings.near_duplicates(df, shards=3).collect()}
    links, label = brute(ids, vectors)
    assert len(got) == len(rows)
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _ in odd)
    mine = np.array([got[i].n_links for i in ids])
    assert (mine <= links).all() and mine.sum() >= 0.98 * links.sum()
    assert np.mean([got[i].component_id == label[i] for i in ids]) >= 0.99
    assert all(got[i].kept == (got[i].component_id == i) for i in ids)


def test_recall_on_the_vector_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    ids, vectors = [r.vec_id for r in rows], np.array([r.embedding for r in rows], np.float32)
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark, sf001).collect()}
    links, label = brute(ids, vectors)
    assert sum(got[i].n_links for i in ids) >= 0.95 * links.sum()
    assert np.mean([got[i].component_id == label[i] for i in ids]) >= 0.99


def test_a_large_group_does_not_hide_missed_links(monkeypatch):
    rng = np.random.default_rng(4)
    pairs = np.repeat(rng.normal(size=(200, 24)), 2, axis=0)
    vectors = np.concatenate([np.repeat(rng.normal(size=(1, 24)), 600, axis=0), pairs]) + rng.normal(size=(1000, 24)) * 0.01
    units = embeddings._unit(vectors)

    def narrow_beams_find_the_group_only(units, layers, queries, least, width):
        return [np.flatnonzero((units @ q >= least) & ((np.arange(1000) < 600) | (units @ q > 1 - 1e-12) | (width > 100))) for q in queries]

    monkeypatch.setattr(embeddings, "similar_nodes", narrow_beams_find_the_group_only)
    found = embeddings.similar_nodes(units, [], units, 0.9, embeddings.audited_width(units, [], units, 0.9, 0.98, 128))
    assert [len(f) for f in found] == (units @ units.T >= 0.9).sum(1).tolist()


def test_empty(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
