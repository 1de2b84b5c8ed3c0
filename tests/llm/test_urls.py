"""Rules against a plain reading of each URL, and templates learned from labelled URLs."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tickwise.llm import urls
from tickwise.llm.queries import URL_RULES
from tickwise.llm.urls import judge

URLS = [
    None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/es/1?x#y", "https://example.org/en/12", "https://example.org/en/2", "https://notexample.org/es/",
    "http://a.com/fr/x", "http://a.com/de/x", "http://a.com/de", "http://org", "http://org/", "http://org?x=/es/", "x://y.net/a://b.org/", "http://É.org/É#", "http://a.com/\n/fr/",
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(str(r)), default=None)
    return host, path, best and str(best), best and best.verdict


def test_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS * 2)), "page_id long, url string")
    found = judge(pages, URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [plain(u)[:3] for u in URLS * 2]
    assert all(r.verdict == (plain(u)[3] or r.verdict) and r.verdict in ("allow", "block") for r, u in zip(found, URLS * 2))
    assert judge(pages.limit(0), URL_RULES).collect() == []


def test_templates_learn_from_labels(spark):
    rows = [(f"http://a.net/{kind}/{i}/view", None if i % 3 == 0 else int(kind == "spam")) for kind in ("spam", "news") for i in range(60)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, bad int")
    found = judge(pages, [], bad=F.col("bad")).collect()
    assert {(r.template, r.verdict) for r in found} == {("/spam/*/view", "block"), ("/news/*/view", "allow")}


def test_wildcards_nest(spark):
    """Made-up pages under two variable segments; only the last one tells spam."""
    rows = [(f"http://b.net/u/name{chr(97 + i % 26)}{chr(97 + i // 26)}/title-{chr(97 + i % 25)}{'x' * (i // 25)}/{kind}".replace("name", "n"), int(kind == "spam") if i % 2 else None) for i in range(200) for kind in ("spam", "view")]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, bad int")
    found = judge(pages, [], bad=F.col("bad")).collect()
    assert {(r.template, r.verdict) for r in found} == {("/u/*/*/spam", "block"), ("/u/*/*/view", "allow")}


def _plain_shares(rows):
    """Templates and smoothed shares of bad URLs by plain loops over (host, path, bad)."""
    paths = {(h, p) for h, p, _ in rows}
    template, parent = dict.fromkeys(paths, ""), dict.fromkeys(paths, "")
    for depth in range(max(p.count("/") for _, p in paths) + 1):
        below = defaultdict(set)
        live = [k for k in paths if k[1].count("/") >= depth]
        for k in live:
            below[k[0], template[k]].add(k[1].split("/")[depth])
        named = {k: "*" if len(below[k[0], template[k]]) > urls.FAN_OUT or re.search("[0-9]", k[1].split("/")[depth]) else k[1].split("/")[depth] for k in live}
        for k in live:
            parent[k], template[k] = template[k], template[k] + "/" * (depth > 0) + named[k]
    bad, n = defaultdict(float), defaultdict(float)
    for h, p, label in rows:
        if label is not None:
            for key in ((), (h,), (h, "parent", parent[h, p]), (h, parent[h, p], template[h, p])):
                bad[key] += label
                n[key] += 1
    smooth = lambda key, prior: (bad[key] + urls.PRIOR_WEIGHT * prior) / (n[key] + urls.PRIOR_WEIGHT)
    apart, merged = {}, defaultdict(lambda: [0.0, 0.0])
    for h, p in paths:
        own, up = (h, parent[h, p], template[h, p]), (h, "parent", parent[h, p])
        share = bad[up] / n[up] if n[up] else 0
        apart[own] = n[own] > 0 and abs(bad[own] / n[own] - share) > urls.SIMILAR_Z * (share * (1 - share) / n[own]) ** 0.5
    for own, alone in apart.items():
        branch = own if alone else own[:2]
        merged[branch][0] += bad[own]
        merged[branch][1] += n[own]
    out = {}
    for h, p in paths:
        own = (h, parent[h, p], template[h, p])
        some = merged[own if apart[own] else own[:2]]
        host = smooth((h,), (bad[()] + 1) / (n[()] + 2))
        out[h, p] = (template[h, p], (some[0] + urls.PRIOR_WEIGHT * host) / (some[1] + urls.PRIOR_WEIGHT))
    return out


def test_shares_equal_plain_version(spark):
    draw = random.Random(8)
    word = lambda kinds: "".join(draw.choice("abc") for _ in range(kinds))
    rows = [(draw.choice(["a", "a", "b"]), "/" + "/".join(word(draw.choice([1, 4])) for _ in range(draw.randrange(5))), draw.choice([0, 1, None])) for _ in range(600)]
    rows += [("c", "", 1), ("c", "/x", None), ("d", "/1/2/", 0)]
    found = urls.learn(spark.createDataFrame(rows, "host string, path string, bad int")).collect()
    expected = _plain_shares(rows)
    assert len(found) == len(expected)
    for r in found:
        assert (r.template, round(r.bad_share, 9)) == (expected[r.host, r.path][0], round(expected[r.host, r.path][1], 9))
