"""The Jaccard join against all pairs of sets."""
import random

from maskframe.llm import graphs, jaccard
from maskframe.llm.jaccard import near_duplicates


def joined(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def brute(docs, width, percent):
    sets = {}
    for doc_id, text in docs:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in joined(sets, links).items()}


def corpus(seed):
    rng = random.Random(seed)
    docs, fresh = [], iter(range(10**6))
    for _ in range(60):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(1, 150))]
        for _ in range(rng.choice([1, 1, 2, 5, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 25))):
                copy[rng.randrange(len(copy))] = f"x{next(fresh)}"
            copy = copy[:len(copy) - rng.choice([0, 0, 1, 3, 8])]
            docs.append(" ".join(copy))
    hub = [f"h{i}" for i in range(100)]
    docs += [" ".join([*hub[:i % 90], f"z{i}", *hub[i % 90 + 1:]]) for i in range(150)]
    docs += ["", None, " ", "one", "ONE", "one two", "One  Two", "one two three", "a b a b a b"]
    rng.shuffle(docs)
    return [(i * 3 + 1, t) for i, t in enumerate(docs)]


def test_matches_all_pairs(spark):
    for seed, width, percent in ((1, 3, 90), (2, 5, 80)):
        docs = corpus(seed)
        df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, chunk string").repartition(5)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, width, percent).collect()} == brute(docs, width, percent)


def test_empty_table_and_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (9, "a b")], "doc_id long, text string")).collect()
    assert sorted(map(str, (r.component_id for r in rows))) == ["4", "4", "4", "None"]


def test_components_of_stars_and_chains(spark):
    links = [(7, i) for i in range(8, 300)] + [(i, i + 1) for i in range(1000, 1060)] + [(1030, 3), (5, 5), (2000, 1999)]
    got = {r.node: r.label for r in graphs.components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == joined(nodes, links) if 5 in nodes else got == {n: c for n, c in joined(nodes | {5}, links).items() if n != 5}


def test_blocks_that_cannot_match_never_meet(spark):
    # Texts of one template share most shingles, but not enough of them.
    rows = [(i, f"town{i} is a small village in the north of the country") for i in range(3000)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found)
    lists = [(7, 4, 7, 1, i, 0) for i in range(3000)] + [(8, 4, 7, 0, i, 0) for i in range(3)] + [(9, 4, 7, 0, 5, 5)] * 4
    lists = spark.createDataFrame(lists, "token long, band int, n long, place int, label long, main long")
    assert {tuple(r) for r in jaccard.matching_blocks(lists, 80).collect()} == {(8, 7, 0, 7, 0)}
