"""URL filter: explicit rules first, then path templates judged by their labels.

Urls that a rule decides are the labelled examples. Paths of each host form a
tree, in which variable segments become wildcards from the top down, so that
what follows a wildcard is compared as one place. Branches of a host whose urls
continue in the same forms share their labels; a template is rejected when most
of these are blocked, after smoothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import stored

#: A rule is a host, which covers its subdomains, and the start of a path.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
         "net/es/": "block", "net/fr/": "block"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://" + pattern, 1), F.lit(""))

    host = F.translate(part("([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase)
    return host, part("[^/?#]*([^?#]*)")


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, or null. Rules are a short list kept in the plan."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start),
                           F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def with_templates(shapes: DataFrame, min_children: int, max_share: float, levels: int) -> DataFrame:
    """Add ``template`` to ``shapes(host, shape, urls, ...)``: its path with wildcards for variable segments.

    A place is a host and the template so far. It has few constant segments:
    fewer than ``min_children``, or each with ``max_share`` of the urls.
    """
    columns, place = shapes.columns, ["host", "template"]
    depth = shapes.agg(F.max(F.size(F.split("shape", "/")))).first()[0] or 0
    open_ends = shapes.withColumn("parts", F.split("shape", "/")).withColumn("template", F.lit(""))
    for level in range(1, min(depth, levels + 1)):
        segment = F.get("parts", F.lit(level))
        steps = open_ends.withColumn("segment", segment)
        children = steps.filter("segment is not null").groupBy(*place, "segment").agg(F.sum("urls").alias("of_child"))
        places = children.groupBy(*place).agg(F.count("*").alias("n_children"), F.sum("of_child").alias("of_place"))
        rare = (F.col("n_children") >= min_children) & (F.col("of_child") < max_share * F.col("of_place"))
        constants = (children.filter(~F.col("segment").contains("0")).join(places, place).filter(~rare)
                     .select(*place, "segment", F.lit(True).alias("constant")))
        general = F.when(F.col("constant"), F.col("segment")).otherwise(F.regexp_replace("segment", r"^[^.]+", "*"))
        longer = F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), general))
        open_ends = stored(steps.join(constants, [*place, "segment"], "left").select(*columns, "parts", longer.alias("template")), "url-places")
    rest = F.when(F.size("parts") > levels + 1, "/**").otherwise("")
    return open_ends.select(*columns, F.concat("template", rest).alias("template"))


def alike_branches(forms: DataFrame, tolerance: float) -> DataFrame:
    """Pairs ``host, branch, other`` of branches, from ``forms(host, branch, below, urls, labelled, blocked)``.

    They are alike when at most ``tolerance`` of their urls would have to
    continue in another form to make their shares equal, and their blocked
    shares differ by no more, if both have labelled urls. A single form in
    common says nothing, since most sites have branches of numbered pages. The number of
    branches of a host is bounded like that of constant segments.
    """
    sums = forms.groupBy("host", "branch").agg(*[F.sum(c).alias(f"all_{c}") for c in ("urls", "labelled", "blocked")])
    shares = forms.join(sums, ["host", "branch"]).select(
        "host", "branch", "below", (F.col("urls") / F.col("all_urls")).alias("share"),
        (F.col("all_blocked") / F.nullif("all_labelled", F.lit(0))).alias("blocked_rate"))
    others = shares.select("host", "below", F.col("branch").alias("other"), F.col("share").alias("other_share"),
                           F.col("blocked_rate").alias("other_rate"))
    agree = F.coalesce(F.abs(F.col("blocked_rate") - F.col("other_rate")) <= tolerance, F.lit(True))
    return (shares.join(others, ["host", "below"]).filter((F.col("branch") != F.col("other")) & agree)
            .groupBy("host", "branch", "other").agg(F.sum(F.least("share", "other_share")).alias("common"), F.count("*").alias("n"))
            .filter((F.col("common") >= 1 - tolerance - 1e-9) & (F.col("n") > 1)).select("host", "branch", "other"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, min_children: int = 20, max_share: float = 0.05,
               smoothing: float = 5.0, reject_over: float = 0.7, tolerance: float = 0.25, levels: int = 12) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, blocked_share`` of each url.

    A segment is variable if it holds a number, or if it is one of at least
    ``min_children`` different ones at its place and has under ``max_share`` of
    their urls; what lies deeper than ``levels`` is one wildcard. Branches of a
    host (by their first segment) also count the labelled urls of the branches
    that are like them. ``blocked_share`` is smoothed by as many blocked and as
    many allowed urls as ``smoothing`` says; a template over ``reject_over`` is
    blocked, one without labelled urls (a share of a half) is not.

    Null urls and urls without a host share the empty template. Every row gives
    one row, repeated ids included; other columns are ignored.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    shape = F.regexp_replace("path", "[0-9]+", "0")
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
            .withColumn("shape", shape))
    blocked = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "block"])
    shapes = stored(urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.count("rule").alias("labelled"),
        F.count(F.when(blocked, 1)).alias("blocked")), "url-shapes")
    templates = (with_templates(shapes, min_children, max_share, levels)
                 .withColumn("branch", F.coalesce(F.get(F.split("template", "/"), F.lit(1)), F.lit("")))
                 .withColumn("below", F.expr("substring(template, length(branch) + 2)")))

    forms = stored(templates.groupBy("host", "branch", "below").agg(
        *[F.sum(c).alias(c) for c in ("urls", "labelled", "blocked")]), "url-forms")
    counts = forms.select("host", "branch", "below", "labelled", "blocked")
    borrowed = (alike_branches(forms, tolerance).join(counts.withColumnRenamed("branch", "other"), ["host", "other"])
                .select(*counts.columns))
    purity = (counts.union(borrowed).groupBy("host", "branch", "below")
              .agg(((F.sum("blocked") + smoothing) / (F.sum("labelled") + 2 * smoothing)).alias("blocked_share")))
    judged = (templates.join(purity, ["host", "branch", "below"]).select("host", "shape", "template", "blocked_share"))

    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    by_template = F.when(F.col("blocked_share") > reject_over, "block").otherwise("allow")
    return urls.join(judged, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule",
        F.when(F.col("rule").isNotNull(), by_rule).otherwise(by_template).alias("verdict"), "template", "blocked_share")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of every page's url."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
