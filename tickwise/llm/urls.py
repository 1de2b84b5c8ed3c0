"""URL filters: given rules first, then a tree of path templates learned from labelled URLs.

Paths of a host form a tree of segments. A place in the tree where many different
segments follow is variable, such as an article's number, and becomes a wildcard; what
is left are templates like ``/en/*``. Sibling templates whose share of bad URLs does not
differ from their parent's by more than chance are merged. A template is rejected when
its smoothed share of bad URLs is high; the share of the host, and that of all hosts,
stand in where a template has few labels.

All steps are aggregations over distinct paths followed by joins with their much smaller
results, so a host that holds a third of all pages is summed up before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FAN_OUT = 12
LEVELS = 10
PRIOR_WEIGHT = 5.0
SIMILAR_Z = 2.0
REJECT = 0.6


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty without ``://``."""
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or NULLs. A rule fits its host and all subdomains, and paths that start with its own."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, str(rule)).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def templates(paths: DataFrame) -> DataFrame:
    """Distinct (host, path) with their template, and the template of their parent.

    The tree is built from the top: which places are variable at one level is counted
    below the templates of the level above, so that all branches under a wildcard count
    together. A level costs one pass over the distinct paths. What follows
    the first ``LEVELS`` segments counts as one more segment.
    """
    start = F.lit("")
    tree = stored(paths.select("host", "path", F.split("path", "/", LEVELS + 1).alias("parts"), start.alias("template"), start.alias("parent")), "url-tree")
    for depth in range(tree.agg(F.max(F.size("parts"))).first()[0] or 0):
        part = F.get("parts", F.lit(depth))
        branches = tree.where(part.isNotNull()).select("host", "template", part.alias("part")).distinct()
        variable = branches.groupBy("host", "template").count().where(F.col("count") > FAN_OUT).select("host", "template", F.lit("*").alias("wild"))
        name = F.when(part.rlike("[0-9]"), "*").otherwise(F.coalesce("wild", part))
        longer = F.concat("template", F.lit("/" if depth else ""), name)
        tree = stored(
            tree.join(variable, ["host", "template"], "left").select(
                "host", "path", "parts",
                F.when(part.isNotNull(), longer).otherwise(F.col("template")).alias("template"),
                F.when(part.isNotNull(), F.col("template")).otherwise(F.col("parent")).alias("parent"),
            ),
            "url-tree",
        )
    return tree.drop("parts")


def learn(urls: DataFrame) -> DataFrame:
    """Purity of path templates from (host, path, bad): ``bad`` is 1, 0 or NULL for a URL without a label.

    Returns (host, path, template, bad_share) for every distinct host and path.
    """
    paths = urls.groupBy("host", "path").agg(F.sum("bad").alias("bad"), F.count("bad").alias("n"))
    tree = templates(paths)
    counted = tree.join(paths, ["host", "path"]).groupBy("host", "parent", "template").agg(
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.sum("n").alias("n")
    )
    parents = counted.groupBy("host", "parent").agg(F.sum("bad").alias("parent_bad"), F.sum("n").alias("parent_n"))
    hosts = parents.groupBy("host").agg(F.sum("parent_bad").alias("host_bad"), F.sum("parent_n").alias("host_n"))
    everywhere = hosts.agg(((F.sum("host_bad") + 1) / (F.sum("host_n") + 2)).alias("share"))
    share = F.try_divide("parent_bad", "parent_n")
    error = F.sqrt(F.try_divide(share * (1 - share), F.col("n")))
    similar = F.coalesce((F.col("n") == 0) | (F.abs(F.try_divide("bad", "n") - share) <= SIMILAR_Z * error), F.lit(True))
    branch = F.when(similar, F.lit("")).otherwise(F.col("template"))
    marked = counted.join(parents, ["host", "parent"]).select("host", "parent", "template", "bad", "n", branch.alias("branch"))
    merged = marked.groupBy("host", "parent", "branch").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    host_share = (F.col("host_bad") + PRIOR_WEIGHT * F.col("share")) / (F.col("host_n") + PRIOR_WEIGHT)
    scored = (
        marked.select("host", "parent", "template", "branch").join(merged, ["host", "parent", "branch"]).join(hosts, "host")
        .join(F.broadcast(everywhere))
        .select("host", "template", ((F.col("bad") + PRIOR_WEIGHT * host_share) / (F.col("n") + PRIOR_WEIGHT)).alias("bad_share"))
    )
    return tree.select("host", "path", "template").join(scored, ["host", "template"]).select("host", "path", "template", "bad_share")


def judge(pages: DataFrame, rules: Sequence[Rule], id_column: str = "page_id", url_column: str = "url", bad: Column | None = None) -> DataFrame:
    """A verdict for every URL: (id, host, path, rule, verdict, template, bad_share).

    A rule's verdict stands; other URLs are blocked when their template's smoothed share
    of bad URLs is at least ``REJECT``. ``bad`` labels the URLs to learn from (1, 0 or
    NULL); without it the rules' own verdicts are the labels. NULL URLs and those without
    ``://`` have an empty host and path, and are judged like any other template.
    """
    host, path = host_and_path(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"), (bad if bad is not None else F.lit(None)).cast("int").alias("given"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"rule": rule, "ruled": verdict})
    label = F.col("given") if bad is not None else (F.col("ruled") == "block").cast("int")
    learned = learn(urls.select("host", "path", label.alias("bad")))
    learned_verdict = F.when(F.col("bad_share") >= REJECT, "block").otherwise("allow")
    return urls.join(learned, ["host", "path"], "left").select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("ruled", learned_verdict).alias("verdict"), "template", "bad_share"
    )
