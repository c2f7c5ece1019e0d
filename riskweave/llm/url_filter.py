"""Deciding which URLs to crawl or keep: listed rules first, mined ones for the rest.

Listed rules name a host and the start of a path. The URLs that they decide
are the labelled examples from which FP-growth mines token combinations that
nearly always come with one verdict. Each mined rule is filed under the
rarest of its tokens, so a URL meets few rules that don't fit it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.session import written

#: Verdict, host and start of the path. A rule also holds for all subdomains; the longest that fits decides.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: str, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty if it is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", group), F.lit(""))


def listed_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path`` as a struct of ``rule`` and ``verdict``, or null."""
    fits = [
        F.when(((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
               F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, host, path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(url: str) -> Column:
    """The different tokens of a URL, each with the kind of place where it stands.

    These are all labels of the host and its last two together, all folders
    of the path, its ending, the names of all query fields, and the scheme.
    """
    steps = F.split("path", "/")
    of = lambda place, values: F.transform(F.filter(values, lambda v: v != ""), lambda v: F.concat(F.lit(place + "="), v))
    return F.array_distinct(F.concat(
        of("label", F.split("host", r"\.")), of("domain", F.array(F.substring_index("host", ".", -2))),
        of("folder", F.slice(steps, 1, F.size(steps) - 1)), of("ending", F.array(F.regexp_extract("path", r"(\.[A-Za-z0-9]++|/)$", 1))),
        of("query", F.regexp_extract_all(F.regexp_extract(url, r"(?s)^[^?#]*+\?([^#]*+)", 1), F.lit(r"(?:^|&)([^=&]++)"), 1)),
        of("scheme", F.array(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*+)://", 1))),
    ))


def mine_rules(labelled: DataFrame, support: float = 0.005, confidence: float = 0.8, longest: int = 12) -> DataFrame:
    """Rules (``key``, ``tokens``, ``verdict``, ``confidence``, ``support``) from ``tokens`` and ``verdict``.

    A rule is left out if a shorter one with the same verdict is as sure.
    ``key`` is its rarest token. Rules are made from the ``longest`` most
    frequent tokens of each URL that reach ``support``, since n tokens that
    many URLs share have 2^n combinations.
    """
    # At most the mean number of tokens in a URL, divided by ``support``.
    common = [r.token for r in (
        labelled.select(F.explode("tokens").alias("token")).groupBy("token").count()
        .join(F.broadcast(labelled.agg(F.count("*").alias("urls")))).filter(F.col("count") >= support * F.col("urls"))
        .orderBy(F.desc("count"), "token").collect())]
    by_frequency = lambda tokens: F.array_intersect(F.lit(common).cast("array<string>"), tokens)
    items = labelled.select(F.concat(F.slice(by_frequency("tokens"), 1, longest), F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    rules = written(
        mined.filter(F.col("consequent")[0].startswith("verdict=") & ~F.exists("antecedent", lambda t: t.startswith("verdict=")))
        .select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 99).alias("verdict"), "confidence", "support"),
        "url-rules")
    general = rules.select(F.explode("tokens").alias("dropped"), "*").select(
        F.array_remove("tokens", F.col("dropped")).alias("shorter"), "tokens", "verdict", "confidence")
    known = rules.select(F.col("tokens").alias("shorter"), "verdict", F.col("confidence").alias("before"))
    needless = general.join(known, ["shorter", "verdict"]).filter("before >= confidence").select("tokens", "verdict")
    return rules.join(needless, ["tokens", "verdict"], "left_anti").withColumn("key", F.element_at(by_frequency("tokens"), -1))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", support: float = 0.005, confidence: float = 0.8) -> DataFrame:
    """A verdict for every page: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``.

    ``rule`` is the listed rule that decided, else null. Without one, the
    surest mined rule decides (of equals the better supported, then the first
    by its tokens), and without that ``default``. A null URL, or one without
    ``://``, has an empty host and path.
    """
    parts = pages.select(
        F.col(id_col), F.col(url_col).alias("url"), F.translate(url_part(url_col, 1), UPPER, LOWER).alias("host"),
        url_part(url_col, 2).alias("path"))
    judged = written(parts.select(id_col, "host", "path", listed_rule(rules).alias("listed"), F.array_sort(url_tokens("url")).alias("tokens")), "urls")
    labelled = judged.filter("listed is not null").select("tokens", "listed.verdict")
    mined = mine_rules(labelled, support, confidence)
    open_sets = judged.filter("listed is null").select("tokens").distinct()
    best = F.max_by(F.struct("verdict", F.concat_ws(" ", "rule_tokens").alias("mined_rule")),
                    F.struct("confidence", "support", F.concat_ws(" ", "rule_tokens")))
    matched = written(
        open_sets.select("tokens", F.explode("tokens").alias("key"))
        .join(mined.withColumnRenamed("tokens", "rule_tokens"), "key")
        .filter(F.size(F.array_except("rule_tokens", "tokens")) == 0)
        .groupBy("tokens").agg(best.alias("best")), "urls")
    return judged.join(matched, "tokens", "left").select(
        id_col, "host", "path", "listed.rule",
        F.coalesce("listed.verdict", "best.verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("listed").isNull(), F.col("best.mined_rule")).alias("mined_rule"))
