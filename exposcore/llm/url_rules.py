"""URL filters: explicit rules first, mined token combinations for the rest.

Explicit rules name a host and a path and block or allow everything below.
The URLs they decide serve as labels: FP-growth finds combinations of URL
tokens that go with one verdict, and those with enough support and
confidence judge the URLs that no explicit rule covers, found through an
inverted index from token to rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.sources.tables import materialize, table_path

#: Host and path of each explicit rule, with its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.95
DEFAULT = "allow"


def host(url: Column) -> Column:
    """Between ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case; empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """From the host's end to the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def explicit_rule(rules: dict[str, str]) -> Column:
    """The longest rule that covers ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, below = rule.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit("." + name))) & F.startswith("path", F.lit(slash + below))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _tokens() -> Column:
    """Distinct tokens of a URL: every domain it lies in, and its path's words."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat(F.lit("host:"), F.array_join(F.slice(labels, F.size(labels) - k + 1, k), ".")))
    words = F.transform(F.regexp_extract_all(F.lower("path"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.concat(F.lit("path:"), w))
    return F.array_distinct(F.concat(domains, words))


def mine(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules mined from ``tokens`` and ``verdict``: ``tokens``, ``verdict``, ``confidence`` and ``support``.

    ``labelled`` has one row per URL. Without any row there are no rules."""
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), F.col("verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.withColumn("consequent", F.element_at("consequent", 1)).filter(F.startswith("consequent", F.lit("verdict:")))
    return materialize(rules.select(F.col("antecedent").alias("tokens"), F.substr("consequent", F.lit(9)).alias("verdict"), "confidence", "support"))


def prune(mined: DataFrame) -> DataFrame:
    """The mined rules without those that never decide.

    A rule is idle if some of its tokens alone give the same verdict at least
    as surely: that rule covers all its URLs and has at least its support."""
    rules = mined.withColumn("tokens", F.array_sort("tokens"))
    parts = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"), F.col("tokens")[0].alias("token"))
    idle = (
        rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token"))
        .join(parts, "token")
        .filter((F.col("verdict") == F.col("same")) & (F.col("sure") >= F.col("confidence")) & (F.size("part") < F.size("tokens")))
        .filter(F.size(F.array_except("part", "tokens")) == 0)
    )
    return rules.join(idle.select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")


def best_mined(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """``url`` and ``mined``, the surest rule all of whose tokens it has: confidence, support, verdict.

    Every rule is looked up under its rarest token only."""
    common = urls.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("urls"))
    placed = mined.select("*", F.explode("tokens").alias("token")).join(common, "token")
    index = placed.groupBy("tokens", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("urls", "token")).alias("token"))
    index = materialize(index.select("token", F.col("tokens").alias("needed"), F.struct("confidence", "support", "verdict").alias("mined")))
    met = urls.select("url", "tokens", F.explode("tokens").alias("token")).join(index, "token").filter(F.size(F.array_except("needed", "tokens")) == 0)
    return met.groupBy("url").agg(F.max("mined").alias("mined"))


def judge(urls: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of every distinct ``url``.

    ``rule`` is the explicit rule that decided, or null; then the verdict is
    that of the surest mined rule all of whose tokens the URL has, and
    ``allow`` without one. Null and malformed URLs have an empty host and path."""
    known = urls.select("url").distinct().select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    known = known.withColumn("rule", explicit_rule(rules)).withColumn("tokens", _tokens())
    known = materialize(known.withColumn("verdict", F.element_at(F.create_map(*[F.lit(x) for rule in rules.items() for x in rule]), F.col("rule"))))
    mined = prune(mine(known.filter("rule is not null")))
    best = best_mined(known.filter("rule is null"), mined)
    found = known.join(best, "url", "left")
    return found.select("url", "host", "path", "rule", F.coalesce("verdict", "mined.verdict", F.lit(DEFAULT)).alias("verdict"))


def judge_pages(spark: SparkSession, src_dir: str) -> DataFrame:
    """Verdict on the URL of every row of the ``pages`` table."""
    pages = spark.read.parquet(table_path(src_dir, "pages")).select("page_id", "url")
    found = judge(pages).withColumnRenamed("url", "known")
    return pages.join(found, F.col("url").eqNullSafe(F.col("known"))).select("page_id", "host", "path", "rule", "verdict")
