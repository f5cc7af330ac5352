"""Web addresses judged by rules and by a tree of path templates learned from labelled pages.

Each host has a tree of paths.  From the top down, a branch keeps its own node
only if its labelled pages are bad clearly more or less often than those of
all its siblings together; the others, and so segments that vary from page
to page, become one wildcard branch.  What is left are templates such as
``/en/*``.  A template is rejected when the smoothed share of bad pages among its
labelled ones is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmgraph.llm.staging import lower_ascii, stored

#: Standard errors by which a branch must differ from its siblings.
DISTINCT = 3.0
#: Pages at the overall share that are added to each template's labelled pages.
SMOOTHING = 10.0
#: Smoothed share of bad pages from which a template is rejected.
REJECTED = 0.5

#: Verdict, host and beginning of the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z as a-z, and path of an address; both empty where it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matched_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's.
    Of rules of one length, that with the longer host is taken.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _templated(pages: DataFrame) -> DataFrame:
    """Add ``template`` to rows of ``host, path, bad``.

    Levels end with the longest labelled path; a page leaves them with its own last segment.
    """
    segments = F.array_remove(F.split("path", "/"), "")
    pages = stored(pages.withColumns({"segments": segments, "template": F.lit("")}), "paths")
    levels = pages.where("bad is not null").agg(F.max(F.size("segments"))).first()[0] or 0
    ended = []
    for depth in range(levels):
        goes_on = F.size("segments") > depth
        ended.append(pages.where(~goes_on))
        pages = pages.where(goes_on).withColumn("segment", F.get("segments", F.lit(depth)))
        branches = pages.where("bad is not null").groupBy("host", "template", "segment").agg(
            F.count("*").alias("n"), F.sum("bad").alias("n_bad")
        )
        siblings = branches.groupBy("host", "template").agg(F.sum("n").alias("all"), F.sum("n_bad").alias("all_bad"))
        share = (F.col("all_bad") + 1) / (F.col("all") + 2)
        apart = F.abs(F.col("n_bad") - F.col("n") * share) > DISTINCT * F.sqrt(F.col("n") * share * (1 - share)) + 0.5
        own = branches.join(siblings, ["host", "template"]).where(apart)
        own = stored(own.select("host", "template", "segment", F.col("segment").alias("own")), "branches")
        pages = pages.join(own, ["host", "template", "segment"], "left").withColumn(
            "template", F.concat("template", F.lit("/"), F.coalesce("own", F.lit("*")))
        )
        pages = stored(pages.drop("own", "segment"), "templates")
    return reduce(DataFrame.unionByName, ended, pages)


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, template, bad_share``.

    ``labelled`` has ``page_id`` and ``bad`` (0 or 1) of some pages, each once.  The
    longest fitting rule decides; where none fits, ``rule`` is null and the page's
    template does.  Addresses that are null or have no host share one template.
    Without labels nothing is blocked but by rules.  Repeated rows are judged
    alike; other columns are ignored.
    """
    host, path = host_and_path(F.col(url_column))
    rows = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    labels = labelled.select("page_id", F.col("bad").cast("int").alias("bad"))
    rows = _templated(rows.join(labels, "page_id", "left"))
    templates = rows.where("bad is not null").groupBy("host", "template").agg(
        F.count("*").alias("n"), F.sum("bad").alias("n_bad")
    )
    overall = templates.agg(F.coalesce(F.sum("n_bad") / F.sum("n"), F.lit(0.0)).alias("overall")).first()["overall"]
    share = (F.col("n_bad") + SMOOTHING * overall) / (F.col("n") + SMOOTHING)
    templates = stored(templates.select("host", "template", share.alias("bad_share")), "judged-templates")
    rule = matched_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_share") >= REJECTED, "block").otherwise("allow")
    return rows.join(templates, ["host", "template"], "left").select(
        "page_id",
        "host",
        "path",
        rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], learned).alias("verdict"),
        "template",
        F.coalesce("bad_share", F.lit(overall)).alias("bad_share"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged; a page is bad if the document that its address names is toxic or of low quality."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    document = F.regexp_extract(host_and_path(F.col("url"))[1], r"/(\d{1,18})(?:[/.]|$)", 1).try_cast("long")
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0)
    labelled = pages.select("page_id", document.alias("doc_id")).join(labels, "doc_id").select("page_id", bad.alias("bad"))
    return judge_urls(pages, labelled.groupBy("page_id").agg(F.max("bad").alias("bad")))
