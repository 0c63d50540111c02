"""Connected components and the sketches that drop pairs early."""

import random

import numpy as np

from exposcore.llm import ngram_join
from exposcore.llm.components import components


def reachable(links):
    """Smallest node of every node's component, by plain merging."""
    own = {}
    for a, b in links:
        own.setdefault(a, {a}), own.setdefault(b, {b})
        if own[a] is not own[b]:
            own[a] |= own[b]
            for node in own[b]:
                own[node] = own[a]
    return {node: min(group) for node, group in own.items()}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1070)]
    star = [(i, 2000) for i in range(2001, 2040)]
    links = chain + star + [(rng.randrange(120), rng.randrange(120)) for _ in range(80)]
    links = [(a, b) for a, b in links if a != b]
    rows = components(spark.createDataFrame(links + links[:9] + [(None, 1), (5000, 5000)], "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == reachable(links) and len(rows) == len(reachable(links))
    assert components(spark.createDataFrame(star, "a long, b long")).count() == 40
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_sketches_never_differ_more_than_the_sets():
    rng = np.random.default_rng(8)
    for size in (0, 1, 30, 400, 5000):
        pool = rng.integers(0, 2**64 - 1, 2 * size + 1, np.uint64)
        for _ in range(20):
            a, b = (np.unique(rng.choice(pool, size)) for _ in range(2))
            differ = sum(int(x).bit_count() for x in (ngram_join.sketch(a) ^ ngram_join.sketch(b)).view(np.uint64))
            assert differ <= len(np.setxor1d(a, b))


def test_near_duplicates_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, "x"), (2, text + " end", "x"), (2, "another text of this id", "x"), (3, None, "x"), (4, " \n", "x"), (None, text, "x"), (5, "w1", None), (6, "W1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = {(r["doc"], r["n_shingles"]): r["component"] for r in ngram_join.similar_groups(docs).collect()}
    assert got[(1, 56)] == got[(2, 57)] == got[(2, 1)] == 1 and got[(5, 1)] == got[(6, 1)] == 5
    assert got[(3, 0)] == 3 and got[(4, 0)] == 4 and got[(None, 56)] is None
    assert sorted(r["doc_id"] or 0 for r in ngram_join.keep_one_of_each(docs).collect()) == [0, 1, 3, 4, 5]
    assert ngram_join.similar_groups(docs.limit(0)).count() == 0
