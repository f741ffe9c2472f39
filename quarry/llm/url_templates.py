"""URL filtering by path templates learned from rules.

Every host has a tree of path segments. A segment that varies (most pages have
their own) becomes a wildcard, level by level, so that a few templates stand
for all paths of a host. Sibling templates whose share of blocked pages does
not differ more than chance allows are merged. A template is rejected when its
purity, the smoothed share of blocked pages among those that rules decide, is
one half or more; templates without such pages lean on the same template of
other hosts, and these on all pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import materialize

#: Segments that are told apart; what lies deeper is one wildcard.
LEVELS = 4
#: A segment value stays literal if it holds this share of its branch.
LEAST_SHARE = 0.05
#: Weight, in pages, of what is known elsewhere.
SMOOTHING = 4.0
#: Siblings within this many standard errors are alike.
ALIKE = 2.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    found = F.instr(url, "://") > 0
    rest = F.substring_index(F.substring(url, F.instr(url, "://") + 3, F.length(url)), "#", 1)
    rest = F.substring_index(rest, "?", 1)
    host = F.substring_index(rest, "/", 1)
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(found, lower).otherwise(""), F.when(found, path).otherwise("")


def match_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits (``host/path`` to allow or block) and its verdict."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        at, _, start = rule.partition("/")
        fits.append((((host == at) | host.endswith(f".{at}")) & path.startswith(f"/{start}"), rule))
    pick = lambda value: F.coalesce(*[F.when(fit, F.lit(value(rule))) for fit, rule in fits], F.lit(None).cast("string"))
    return pick(lambda r: r), pick(rules.get)


def _templates(pages: DataFrame) -> DataFrame:
    """``pages`` (host, segments) with ``template``, an array of segments or ``*``."""
    pages = pages.withColumn("template", F.array().cast("array<string>"))
    for level in range(LEVELS):
        segment = F.get("segments", F.lit(level))
        here = pages.withColumn("segment", segment)
        counts = here.where("segment IS NOT NULL").groupBy("host", "template", "segment").count()
        total = counts.groupBy("host", "template").agg(F.sum("count").alias("total"))
        common = (counts.join(total, ["host", "template"]).where((F.col("count") > 1) & (F.col("count") >= LEAST_SHARE * F.col("total")))
                  .select("host", "template", "segment", F.lit(True).alias("literal")))
        step = F.when(F.col("segment").isNull(), F.array().cast("array<string>")).otherwise(F.array(F.when(F.col("literal"), F.col("segment")).otherwise("*")))
        joined = here.join(materialize(common, "segments"), ["host", "template", "segment"], "left")
        pages = joined.withColumn("template", F.concat("template", step)).drop("segment", "literal")
    deeper = F.when(F.size("segments") > LEVELS, F.array(F.lit("**"))).otherwise(F.array().cast("array<string>"))
    return pages.withColumn("template", F.concat("template", deeper))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` (allow or
    block), ``template`` and its ``purity``.

    A rule decides the pages it fits and labels them for the rest. A null url
    or one without ``://`` has an empty host and path and is judged by that
    template; repeated rows count each; an empty table gives no rows; other
    columns are not read.
    """
    host, path = split_url(F.coalesce(F.col(url_column), F.lit("")))
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    parsed = pages.select(id_column, host.alias("host"), path.alias("path")).withColumns({"rule": rule, "ruled": verdict})
    parsed = parsed.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    judged = materialize(_templates(parsed).withColumn("template", F.concat(F.lit("/"), F.array_join("template", "/"))).drop("segments"), "templates")

    blocked = (F.col("ruled") == "block").cast("double")
    leaves = judged.groupBy("host", "template").agg(F.count("ruled").alias("n"), F.coalesce(F.sum(blocked), F.lit(0.0)).alias("bad"))
    parent = F.regexp_replace("template", "/[^/]*$", "")
    everywhere = leaves.groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    overall = leaves.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    prior = ((overall["bad"] or 0) + 1) / ((overall["n"] or 0) + 2)
    family = leaves.groupBy("host", parent.alias("parent")).agg(F.sum("n").alias("kin_n"), F.sum("bad").alias("kin_bad"))
    branches = leaves.withColumn("parent", parent).join(family, ["host", "parent"]).join(everywhere, "template")
    rate = F.col("kin_bad") / F.greatest("kin_n", F.lit(1))
    error = F.sqrt(F.greatest(rate * (1 - rate), F.lit(1e-6)) * F.col("n"))
    alike = F.abs(F.col("bad") - rate * F.col("n")) <= ALIKE * error
    n, bad = (F.when(alike, F.col(f"kin_{c}")).otherwise(F.col(c)) for c in ("n", "bad"))
    elsewhere = (F.col("all_bad") + SMOOTHING * prior) / (F.col("all_n") + SMOOTHING)
    purity = materialize(branches.select("host", "template", ((bad + SMOOTHING * elsewhere) / (n + SMOOTHING)).alias("purity")), "purities")
    learned = F.when(F.col("purity") >= 0.5, "block").otherwise("allow")
    return judged.join(purity, ["host", "template"]).select(id_column, "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "purity")
