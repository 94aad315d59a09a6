"""Allow or block URLs: listed rules first, mined association rules for the rest.

URLs that a listed rule decides are labelled examples. Their host labels and
path segments are mined with FP-growth for combinations that go with one
verdict; rules below the support or confidence limits, and rules that a
shorter rule with at least their confidence makes redundant, are dropped. The
kept rules form an inverted index under the rarest token of each, so a URL is
compared only with rules whose rarest token it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.llm.tables import keeps_columns

VERDICT_ITEM = "verdict:"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _listed(rules: Sequence[tuple[str, str]], host: Column, path: Column, give: int) -> Column:
    """Of the longest rule that fits, its verdict (``give`` 0) or text (1); null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule[1])):
        domain, _, prefix = rule[1].partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        found = F.when(fits, F.lit(rule[give])).otherwise(found)
    return found


def _tokens(host: Column, path: Column) -> Column:
    labels = F.transform(F.split(host, r"\."), lambda part: F.concat(F.lit("host:"), part))
    segments = F.transform(F.split(path, r"[/.]"), lambda part: F.concat(F.lit("path:"), part))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda token: ~token.isin("host:", "path:")))


def mined_rules(examples: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """``(rule_key, antecedent, verdict, confidence, support)`` from ``(tokens, verdict)``."""
    items = examples.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT_ITEM), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("item"), "confidence", "support"
    ).filter(F.col("item").startswith(VERDICT_ITEM))
    # A rule is redundant if leaving out one of its tokens leaves a rule that is as sure.
    shorter = rules.select("item", F.col("antecedent").alias("_part"), F.col("confidence").alias("_confidence"))
    parts = rules.select("item", "antecedent", "confidence", F.explode("antecedent").alias("_left_out")).withColumn(
        "_part", F.array_remove("antecedent", F.col("_left_out"))
    )
    redundant = parts.join(shorter, ["item", "_part"]).filter("_confidence >= confidence").select("item", "antecedent").distinct()
    counts = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("rule_key"), "freq")
    keyed = (
        rules.join(redundant, ["item", "antecedent"], "left_anti")
        .withColumn("rule_key", F.explode("antecedent"))
        .join(counts, "rule_key")
        .groupBy("item", "antecedent", "confidence", "support")
        .agg(F.min(F.struct("freq", "rule_key")).alias("rarest"))
    )
    return keyed.select(
        F.col("rarest.rule_key").alias("rule_key"),
        "antecedent",
        F.substring("item", len(VERDICT_ITEM) + 1, 100).alias("verdict"),
        "confidence",
        "support",
    )


@keeps_columns
def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    default: str = "allow",
) -> DataFrame:
    """``pages`` (with a column ``url``) plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` is a short list of ``(verdict, "domain/path prefix")``; a rule
    fits its domain and all subdomains, and the longest that fits decides.
    For other URLs the surest mined rule decides (then the best supported,
    then by verdict), and ``default`` where none matches. A null or malformed
    URL has an empty host and path. Repeated rows each keep their row; columns
    of ``pages`` named like a result column are replaced.
    """
    host, path = F.col("host"), F.col("path")
    judged = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = judged.withColumns({"rule": _listed(rules, host, path, 1), "verdict": _listed(rules, host, path, 0)})
    places = judged.select("host", "path", "verdict")
    mined = mined_rules(
        places.filter("verdict is not null").select(_tokens(host, path).alias("tokens"), "verdict"), min_support, min_confidence
    )
    open_places = places.filter("verdict is null").select("host", "path").distinct().withColumn("_tokens", _tokens(host, path))
    best = (
        open_places.withColumn("rule_key", F.explode("_tokens"))
        .join(mined, "rule_key")
        .filter(F.size(F.array_except("antecedent", "_tokens")) == 0)
        .groupBy("host", "path")
        .agg(F.max(F.struct("confidence", "support", "verdict")).alias("_best"))
        .select("host", "path", F.col("_best.verdict").alias("_mined"))
    )
    return judged.join(best, ["host", "path"], "left").select(
        *(c for c in pages.columns if c not in ("host", "path", "rule", "verdict")),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "_mined", F.lit(default)).alias("verdict"),
    )
