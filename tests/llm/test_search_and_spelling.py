"""Passages of test items, ranked search and spelling variants against brute-force versions.

All texts are made up for the tests."""

import random
import re
from collections import Counter
from math import log

from exposcore.llm import decontamination, ranked_search, spelling

ODD = [None, "", " \n-", "one", "Ça & là 漢字!", "x" * 30_000, "end " * 3000]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def prose(rng, n, letters="abcdeé"):
    return "".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 3))).title() + rng.choice([" ", ", ", ".\n", "-"]) for _ in range(n))


def test_passages_of_items(spark, monkeypatch):
    rng = random.Random(1)
    items = [(i, prose(rng, rng.randint(3, 40), "abcdefgh")) for i in range(30)] + [(30, None), (31, "..."), (None, "no id"), (32, "one"), (33, items_text := prose(rng, 25)), (33, items_text), (34, prose(rng, 5))]
    texts = list(ODD)
    for _ in range(80):
        words = rng.choice(items[:30])[1].split()
        start = rng.randrange(max(1, len(words) - 12))
        texts.append(prose(rng, 20, "abcdefgh") + " " + " ".join(words[start : start + rng.randint(5, 30)]).upper() + " " + prose(rng, rng.randint(0, 30)))
    want = {}
    for k, text in enumerate(texts):
        words, hit, owners = terms(text), set(), set()
        for item, passage in items:
            own = terms(passage) if item is not None else []
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} - {()}
            for i in range(len(words)):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size)), owners.add(item)
        want[k] = (len(words), len(hit), sorted(owners))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, items string").repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.BLOCK_BYTES, 1000):  # at once, and in several passes
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        found = decontamination.find(docs, items).select("row.doc_id", "n_words", decontamination.n_hit(), "items")
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == want
    assert sum(1 for _, hit, _ in want.values() if hit) > 30
    assert decontamination.find(docs, items.limit(0)).filter("size(runs) > 0").count() == 0
    assert decontamination.find(docs.limit(0), items).count() == 0
    kept = {r["doc_id"]: r for r in decontamination.remove(docs, items, max_share=0.9).collect()}
    assert set(kept) == {k for k, (n, hit, _) in want.items() if hit <= 0.9 * n}
    assert all(kept[k]["text"] == texts[k] for k in kept if want[k][1] == 0)
    assert all(len(terms(kept[k]["text"])) == n - hit for k, (n, hit, _) in want.items() if k in kept)


def test_best_documents(spark, monkeypatch):
    rng = random.Random(2)
    texts = [*ODD, *[prose(rng, rng.randint(1, 60)) for _ in range(400)]]
    texts += texts[20:60]  # equal scores
    items = [(i, prose(rng, rng.randint(1, 30))) for i in range(25)] + [(90, None), (91, "?"), (92, "nowhere"), (93, "end end one")]
    documents = [terms(t) for t in texts]
    n_docs, n_terms = sum(1 for d in documents if d), sum(map(len, documents))
    holding = Counter(w for d in documents for w in set(d))
    want = []
    for item, text in items:
        scores = []
        for k, words in enumerate(documents):
            often, shorter = Counter(words), 25 + 75 * len(words) * n_docs // n_terms
            weight = lambda w: int(1000 * log((2 * n_docs + 2) / (2 * holding[w] + 1)))
            score = sum(weight(w) * (1_000_000_000 * often[w] // (1000 * often[w] + 8 * shorter)) for w in terms(text) if often[w])
            scores.append((-score, k))
        want += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:10], 1) if score < 0]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    for name, size in (("BLOCK_POSTINGS", 1_500_000), ("BLOCK_POSTINGS", 500), ("BLOCK_BYTES", 300)):
        monkeypatch.setattr(ranked_search, name, size)
        assert sorted(map(tuple, ranked_search.search(docs, items).collect())) == want
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 9))) for _ in range(150)] + ["z" * n for n in (31, 32, 33, 34, 300, 301)] + ["q" * 31 + "a", "q" * 31 + "b", "q" * 31]
    words = Counter({w: rng.choice([2, 3, 3, 4, 6, 8, 13, 30]) for w in base})
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,), (None,), (None,), ("",)]
    words = {w: n for w, n in words.items() if n >= 3 and len(w) >= 5}
    want = {}
    for w, n in words.items():
        close = [x for x in words if near(w, x)]
        best = min(close, key=lambda x: (-words[x], x), default=None)
        want[w] = (n, len(close), best if best and words[best] >= 2 * n else None)
    got = {r["word"]: r for r in spelling.variants(spark.createDataFrame(rows, "word string")).collect()}
    assert {w: (r["n"], r["n_near"], r["form"]) for w, r in got.items()} == want
    for w, r in got.items():
        while want[w][2]:
            w = want[w][2]
        assert r["root"] == w and r["form_n"] == (words[r["form"]] if r["form"] else None)
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0
    texts = spark.createDataFrame([("Straße, STRAßE 7straße\nStrasse",), (None,), ("",)], "text string")
    assert [tuple(r) for r in spelling.variants_in_documents(texts).collect()] == [("straße", None, "straße", 3, 0, None)]
