"""Substring removal against a direct pass over all windows."""
import random

from maskframe.llm.substrings import remove_repeats


def brute(docs, width):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def test_matches_brute_force(spark):
    rng = random.Random(5)
    passage = " ".join(rng.choices("abcdefghij", k=30))
    docs = [(i, " ".join(rng.choices("abcdefgh", k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(1000 + i, f"x{i} {passage} y{i}") for i in range(80)]
    docs += [(2000 + i, passage) for i in range(40)]
    docs += [(3000, None), (3001, ""), (3002, " \t\n"), (3003, "a b   c"), (3004, "z " * 5000), (-7, passage)]
    df = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, chunk string").repartition(7)
    for width in (5, 20):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(df, width).collect()}
        assert got == brute(docs, width)


def test_empty_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).collect() == []
    text = " ".join(map(str, range(25)))
    df = spark.createDataFrame([(None, text), (3, text), (3, text)], "doc_id long, text string")
    got = sorted((r.doc_id is None, r.n_removed) for r in remove_repeats(df).collect())
    assert got == [(False, 0), (False, 25), (True, 25)]
