"""Corpus operators against brute-force versions on small made-up rows."""

import base64
import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from exposcore.llm import bpe, cap_filters, mixing, ngram_join, pii, quality, token_counts, toxicity, url_rules, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t", "one", "a b a b a b a b", "x" * 5000, "é ß 漢字   end", "line one two\nline one two\n\n"]


def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(n))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_statistics_match_plain_counts(spark):
    texts = [*ODD_TEXTS, "p q r " * 40, prose(1, 300) + " * # |\n" + prose(2, 30) + "\n" + prose(2, 30)]
    rows = quality.with_statistics(documents(spark, texts)).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        words = words_of(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(row[c] for c in quality.STATISTICS) == want, text[:50]


def test_quality_rejects_symbols_and_keeps_prose(spark):
    texts = [prose(i, 120) for i in range(300)] + [prose(900, 200).replace(" ", "%%% ")] + ODD_TEXTS
    kept = {r["doc_id"] for r in quality.keep_good(documents(spark, texts)).collect()}
    assert kept == set(range(300))
    assert quality.keep_good(documents(spark, texts).limit(0)).count() == 0


def test_personal_data_is_found_and_masked(spark):
    # Invented addresses and numbers.
    texts = [*ODD_TEXTS, "é a.b@c.example_x@d.example.org 1.2.3.4 999.1.1.1", "call +1 (555) 010-9999 or 4111 1111 1111 1111 now", "4111111111111112 x 1.2.3.4.5.6.7.8"]
    rows = {r["doc_id"]: [(s["kind"], s["value"]) for s in r["spans"]] for r in pii.find(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(ODD_TEXTS))] == [[]] * len(ODD_TEXTS)
    assert rows[8] == [("email", "a.b@c.example"), ("email", "_x@d.example.org"), ("ip", "1.2.3.4")]
    assert rows[9] == [("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111")]
    assert rows[10] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    clean = {r["doc_id"]: r["text"] for r in pii.sanitise(documents(spark, texts)).collect()}
    assert clean[9] == "call [PHONE] or [CARD] now"
    assert clean[6] == texts[6]


def test_word_that_gives_an_address_away_is_masked(spark):
    # Invented name and address: the name stands beside the address only.
    texts = [prose(i, 12) + " quasimodo q@mail.example " + prose(i + 50, 12) for i in range(6)] + [prose(i + 100, 40) for i in range(200)]
    row = pii.sanitise(documents(spark, texts)).filter("doc_id = 3").first()
    assert "[TERM] [EMAIL]" in row["text"]


def test_word_in_a_passage_of_many_texts_is_masked(spark):
    # Invented name and address: five contexts, one of them in a passage that 100 texts share.
    beside = lambda i: prose(i, 30) + " quasimodo q@mail.example " + prose(i + 50, 30)
    texts = [beside(i) for i in range(4)] + [prose(i + 1000, 20) + " " + beside(4) + " " + prose(i + 2000, 20) for i in range(100)]
    rows = pii.sanitise(documents(spark, texts + [prose(i + 100, 40) for i in range(300)])).filter("doc_id < 104")
    assert rows.filter("contains(text, '[TERM] [EMAIL]')").count() == 104


def test_first_and_last_words_of_a_text_are_masked(spark):
    # Invented names and addresses: one name opens texts, the other closes them.
    texts = ["Quasimodo q@mail.example " + prose(i, 30) for i in range(6)] + [prose(i + 50, 30) + " e@mail.example Esmeralda" for i in range(6)]
    rows = {r["doc_id"]: r["text"] for r in pii.sanitise(documents(spark, texts + [prose(i + 100, 40) for i in range(200)])).collect()}
    assert all(rows[i].startswith("[TERM] [EMAIL] ") and rows[i + 6].endswith(" [EMAIL] [TERM]") for i in range(6))


def test_encoding_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(3)
    texts = [*ODD_TEXTS, "I'LL <|endoftext|>go <|ENDOFTEXT|> ΟΔΟΣ a\x1cb", "ab" * 700, *["".join(rng.choice("aaabethins' .1é") for _ in range(60)) for _ in range(300)]]
    for row in bpe.tokenize(documents(spark, texts), path).collect():
        want = known.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == want
        assert row["decoded"] == known.decode(want, skip_special_tokens=False)


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = random.Random(5), list(ODD_TEXTS)
    passage = prose(77, 60)
    for k in range(12):
        base = prose(k, rng.randint(4, 90)).split()
        for _ in range(6):
            copy = [w if rng.random() > 0.02 else "new" + w for w in base]
            texts.append(" ".join(copy).title() if rng.random() < 0.3 else " ".join(copy))
        texts.append(passage + " " + prose(k + 500, 18))
    sets = []
    for text in texts:
        w = words_of((text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = {r["doc"]: (r["n_shingles"], r["component"]) for r in ngram_join.similar_groups(documents(spark, texts)).collect()}
    assert rows == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_close_vectors_are_found(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(120, 32))
    vectors = np.concatenate([base, base[:60] + 0.03 * rng.normal(size=(60, 32)), base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [0.0] * 32), (502, [float("nan")] * 32), (503, [None] * 32)]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (units @ units.T >= 0.95).sum(axis=1) - 1
    got = {r["vec"]: r for r in cap_filters.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    links = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (links <= want).all() and links.sum() >= 0.9 * want.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["component"] == i for i in range(500, 504))


def test_pairs_at_the_border_are_found_in_a_large_table(spark, tmp_path):
    rng = np.random.default_rng(6)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    base = unit(rng.normal(size=(98_000, 64)))
    one = base[:2000]
    away = rng.normal(size=one.shape)
    away = unit(away - (away * one).sum(axis=1, keepdims=True) * one)
    cosine = rng.uniform(0.951, 0.96, size=(2000, 1))
    vectors = np.concatenate([base, cosine * one + np.sqrt(1 - cosine**2) * away])
    column = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), 64).cast(pa.list_(pa.float64()))
    pq.write_table(pa.table({"vec_id": np.arange(len(vectors)), "embedding": column}), tmp_path / "vectors.parquet", row_group_size=10_000)
    rows = cap_filters.similar_vectors(spark.read.parquet(str(tmp_path / "vectors.parquet")))
    linked = rows.filter("vec >= 98000 and n_links = 1 and component = vec - 98000").count()
    assert linked >= 0.995 * 2000


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/\n", None), (4, "", ""), (5, "http://c.example/", "x\r\n\r\ny")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    rows = {r["page_id"]: r for r in warc.read_records(index, str(tmp_path)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)}
    for i, _, html in pages:
        raw = (html or "").encode()
        assert rows[i]["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode() and rows[i]["payload_bytes"] == len(raw)
    assert rows[5]["payload"] == "x\r\n\r\ny"


def test_totals_survive_repeated_commits(spark, tmp_path):
    counts = lambda *n: spark.createDataFrame([("s", None, "v", k) for k in n], "source string, lang string, version string, n_tokens long")
    totals = token_counts.TokenTotals(spark, str(tmp_path / "totals"))
    for _ in range(2):
        totals.commit("first", counts(10, 20, 30))
    totals.commit("second", inserted=counts(25), deleted=counts(20, 10))
    assert [tuple(r) for r in totals.totals().select("n_docs", "n_tokens").collect()] == [(2, 55)]


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "en", "s1", 10), ("a", "en", "s2", 1000), ("b", "en", "s3", 1000)], "domain string, lang string, source string, tokens long")
    weights = {("a",): 1.0, ("b",): 1.0, ("a", "en", "s1"): 1.0, ("a", "en", "s2"): 1.0}
    got = {r["source"]: round(r["budget"]) for r in mixing.leaf_budgets(leaves, 0.5, 1, weights).collect()}
    assert got == {"s1": 10, "s2": 492, "s3": 502} or got == {"s1": 10, "s2": 493, "s3": 502}


def test_mixture_keeps_to_its_budget(spark):
    docs = documents(spark, [prose(i, 20) for i in range(300)] + ODD_TEXTS)
    rows = mixing.mixture(docs, share=0.5, max_epochs=1)
    total = docs.select(F.sum(F.regexp_count("text", F.lit(r"[^ \x09-\x0D]+")))).first()[0]
    got = rows.agg(F.sum("n_tokens"), F.count("*"), F.count_distinct("doc_id")).first()
    assert 0.35 * total < got[0] <= 0.5 * total and got[1] == got[2]


def test_url_rules(spark):
    urls = ["http://X.net/a", "http://x.net", "https://m.example.net/en/1?q", "no url", None, "http://example.com/de/1", "http://a.org/fr/", "http://badnet/x"]
    rows = {r["url"]: r for r in url_rules.judge(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert [rows[u]["rule"] for u in urls] == ["net/", None, "example.net/en/", None, None, "example.com/de/", "org/fr/", None]
    assert (rows["http://X.net/a"]["host"], rows["http://X.net/a"]["path"], rows[None]["host"]) == ("x.net", "/a", "")


def test_toxicity_on_unseen_documents(spark):
    # Made-up texts; "grubnik" stands for an insult.
    texts = [prose(i, 60) + (" you grubnik" if i % 4 == 0 else " you there") for i in range(400)]
    rows = spark.createDataFrame([(i, t, int(i % 4 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    scored = toxicity.score(rows.filter("doc_id >= 300").drop("label"), rows.filter("doc_id < 300")).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored]) > 0.95


def test_pruned_url_rules_give_the_same_verdicts(spark):
    rng = random.Random(9)
    urls = [f"http://{rng.choice(['a', 'b.a', 'c'])}.{rng.choice(['net', 'org', 'example.com', 'example.net'])}/{rng.choice(['en', 'de', 'fr'])}/{rng.choice('xyz')}/{i % 40}" for i in range(600)]
    known = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_rules.host(F.col("url")).alias("host"), url_rules.path(F.col("url")).alias("path"))
    known = known.withColumn("rule", url_rules.explicit_rule(url_rules.RULES)).withColumn("tokens", url_rules._tokens())
    mined = url_rules.mine(known.filter("rule is not null").withColumn("verdict", F.when(F.startswith("path", F.lit("/de")) | F.contains("path", F.lit("/x")), "block").otherwise("allow")))
    rules = [(set(r["tokens"]), (r["confidence"], r["support"], r["verdict"])) for r in mined.collect()]
    pruned = url_rules.prune(mined)
    assert 0 < pruned.count() < len(rules) / 3
    got = {r["url"]: tuple(r["mined"]) for r in url_rules.best_mined(known, pruned).collect()}
    for row in known.collect():
        want = max((found for tokens, found in rules if tokens <= set(row["tokens"])), default=None)
        assert got.get(row["url"]) == want


def test_capitals_and_clashing_columns(spark):
    capitals = toxicity.FEATURES.index("capitals")
    for text, share in [("äöü", 0), ("äöü" * 500, 0), ("ÄbC", 2 / 3), ("ÄbC" * 500, 2 / 3), ("漢字ß", 0)]:
        assert toxicity.features(text, frozenset())[capitals] == share
    rows = spark.createDataFrame([(i, prose(i, 20), int(i % 2 == 0), 7, "f", "r") for i in range(60)], "doc_id long, text string, label int, length int, features string, row string")
    scored = toxicity.score(rows.drop("label"), rows.select("text", "label"))
    assert scored.columns == ["doc_id", "length", "features", "row", "score"] and scored.filter("length = 7 and features = 'f' and row = 'r'").count() == 60
    assert toxicity.score(rows.drop("label"), rows.select("text", "label").limit(0)).filter("score = 0").count() == 60


def test_many_strata_are_joined_with_the_same_verdicts(spark, monkeypatch):
    texts = [" ".join(f"word{(i * k) % 97}" for k in range(60 + i % 40)) + " #" * (i % 3) for i in range(40)] + [None, "", "$ " * 200]
    stats = quality.with_statistics(documents(spark, texts)).drop("text")
    verdicts = lambda: sorted((r["doc_id"], r["kept"], None if r["distance"] is None else round(r["distance"], 6)) for r in quality.judge(stats, quality.fit(stats)).collect())
    broadcast = verdicts()
    monkeypatch.setattr(quality, "FEW_STRATA", 0)
    assert verdicts() == broadcast and len(broadcast) == len(texts)
