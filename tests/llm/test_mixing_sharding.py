"""Source mixing and sharding against their stated laws."""
from collections import Counter, defaultdict

from maskframe.llm import mixing
from maskframe.llm.sharding import interleave

WEIGHTS = (3, 1, 2)


def expected_targets(sizes):
    """Shares by weight; what full sources leave is shared again until none is above twice its size."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    left, free, out = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > 2 * sizes[s]}
        if not full:
            return out | {s: left * weight[s] / total for s in free}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    return out


def corpus():
    rows = [(i, ["a", "b", "c", None, "d"][min(i % 7, 4)], " ".join(["w"] * (i * 37 % 900))) for i in range(1500)]
    return rows + [(None, "a", "x y"), (7, "b", "x y z"), (1501, "e", None), (1502, "e", "")]


def test_mix_meets_targets(spark, tmp_path):
    rows = corpus()
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.mix_sources(spark, str(tmp_path)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, s, t in rows:
        sizes[s] += len((t or "").split())
    targets = expected_targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source]
        assert abs(r.target - targets[r.source]) < 1e-6 * max(1, targets[r.source])
        taken[r.source] += r.taken
    for s, t in targets.items():
        assert abs(taken[s] - t) <= 2 * mixing.BLOCK_WORDS
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(spark, str(tmp_path)).collect()))


def test_spans_fill_shards_and_documents(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}", 50 + i % 400) for i in range(900)], "doc_id long, source string, size long")
    placed, spans = mixing.mix(docs, block=32)
    words = Counter()
    for r in spans.collect():
        words[(r.shard, r.slot)] += r.length
    assert max(words.values()) == 32 and sum(v < 32 for v in words.values()) <= 6
    assert {s * mixing.SHARD_BLOCKS + k for s, k in words} == set(range(len(words)))


def test_mixed_documents_hold_their_own_words(spark):
    rows = [(i or None, f"s{i % 4}", f"l{i % 2}", "  ".join(f"{i}.{j}" for j in range(300))) for i in range(60)]
    docs = spark.createDataFrame([*rows, rows[5], (99, None, None, None)], "doc_id long, source string, lang string, text string")
    texts = {r.doc_id: r.text for r in docs.collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {None, 1, 2} <= {r.doc_id for r in mixed.collect()}
    for r in mixed.collect():
        own = r.text.split()
        assert r.text == texts[r.doc_id] or (own and own == [w for w in texts[r.doc_id].split() if w in set(own)])


def test_shards_match_the_mixture(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 5}" if i % 2 else None, "kept") for i in range(5003)] + [(None, "hot", "kept")] * 3
    out = interleave(spark.createDataFrame(rows, "doc_id long, source string, slot string"), shards=8).collect()
    slots, sources, total = defaultdict(list), defaultdict(Counter), Counter(s for _, s, _ in rows)
    for r in out:
        slots[r.shard].append(r.slot)
        sources[r.shard][r.source] += 1
    assert len(out) == len(rows) and all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for counts in sources.values():
        assert all(abs(counts[s] - n / 8) <= 2 for s, n in total.items())
    assert interleave(spark.createDataFrame([], "doc_id long, source string")).collect() == []
