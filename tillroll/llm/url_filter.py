"""Filtering pages by URL: given rules first, then path templates learned per host.

URLs that a rule decides, and pages whose own html shows that they are good or bad,
are labelled examples.  Each host's paths form a tree of templates in which variable
segments (numbers, identifiers, long slugs) are wildcards.  A branch whose labels
differ from all its siblings' together by no more than chance is merged with them,
and one without labels follows its siblings where several of them agree.  A template
is rejected when the smoothed share of good labels of its branch is low; pages of
which nothing is known are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host and path prefix to verdict; a rule holds for subdomains too.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between `://` and `/`, `?`, `#` or the end, with A-Z in lower case; and the path after it.

    Both are empty where the URL is null or holds no `://`.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host, or a domain above it, and the start of the path; else null."""

    def fits(rule: str) -> Column:
        domain, _, prefix = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{prefix}")

    return F.coalesce(*[F.when(fits(rule), rule) for rule in sorted(rules, key=len, reverse=True)], F.lit(None).cast("string"))


def path_template(path: Column) -> Column:
    """The path with segments that hold a digit or over 16 characters as wildcards, without empty segments."""
    segments = F.filter(F.split(path, "/"), lambda part: part != "")
    return F.array_join(F.transform(segments, lambda part: F.when(part.rlike("[0-9*]|^.{17}"), "*").otherwise(part)), "/")


def page_label(html: Column, window: int = 1000) -> Column:
    """allow for a page of running text, block for junk, null where the html doesn't tell.

    Junk has few plain words, or the same ones again and again within `window` words.  The
    whole page counts.
    """
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|</?[a-z!][^>]*(?:>|\z)", " ")

    def label(words: Column) -> Column:
        plain = F.size(F.filter(words, lambda word: word.rlike(r"^\p{Punct}*[\p{L}\p{M}'’-]+\p{Punct}*$"))) / F.size(words)
        starts = F.sequence(F.lit(1), F.size(words), F.lit(window))
        different = F.transform(starts, lambda start: F.size(F.array_distinct(F.slice(words, start, window))))
        distinct = F.aggregate(different, F.lit(0), lambda total, n: total + n) / F.size(words)
        return F.when(F.size(words) < 30, None).when((plain < 0.5) | (distinct < 0.2), "block").when((plain >= 0.7) & (distinct >= 0.3), "allow")

    return F.get(F.transform(F.array(F.split(F.trim(text), r"\s+")), label), 0)


def rejected_templates(urls: DataFrame, smoothing: float = 2.0, least_purity: float = 0.4, deviations: float = 2.0) -> DataFrame:
    """host, template and purity of the templates to reject.

    `urls`: host, template and label (allow, block or null).  `smoothing`: the
    number of labels, half of them good, that every branch starts with.
    `deviations`: standard deviations up to which a branch counts as similar.
    """
    good, labels = F.count_if(F.col("label") == "allow"), F.count("label")
    templates = urls.groupBy("host", "template").agg(good.alias("good"), labels.alias("labels"))
    # The parent has a wildcard in the place of the template's last literal segment.
    templates = templates.withColumn("parent", F.regexp_replace("template", r"[^/*]+((?:/\*)*)$", r"*$1"))
    parents = templates.groupBy("host", "parent").agg(F.sum("good").alias("all_good"), F.sum("labels").alias("all_labels"))
    share = F.try_divide("all_good", "all_labels")
    similar = F.abs(F.try_divide("good", "labels") - share) <= deviations * F.sqrt(F.try_divide(share * (1 - share), F.col("labels")))
    joins = (F.col("labels") == 0) | similar
    branches = templates.join(parents, ["host", "parent"]).withColumn("branch", F.when(joins, F.col("parent")).otherwise(F.col("template")))
    merged = branches.groupBy("host", "branch").agg(
        ((F.sum("good") + smoothing / 2) / (F.sum("labels") + smoothing)).alias("purity"), F.count_if(F.col("labels") > 0).alias("agreeing")
    )
    known = (F.col("labels") > 0) | (F.col("agreeing") > 1)
    return branches.join(merged.where(F.col("purity") < least_purity), ["host", "branch"]).where(known).select("host", "template", "purity")


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block), template and purity of every page's URL.

    One row per input row.  A null URL has an empty host and path and is allowed.
    Columns of `pages` other than page_id, url and html are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    urls = urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("template", path_template(F.col("path")))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    label = F.coalesce(by_rule, page_label(F.col("html")))
    rejected = rejected_templates(urls.select("host", "template", label.alias("label")))
    learned = F.when(F.col("purity").isNotNull(), "block").otherwise("allow")
    return urls.join(rejected, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, learned).alias("verdict"), "template", "purity"
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), RULES)
