"""Crawl rules against a plain loop, and learnt verdicts on held-out URLs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from supportlake.llm import url_filter
from supportlake.llm.url_filter import Rule

RULES = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
         Rule("net", "/es/", "block")]
ODD_URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1?q=://x", "https://aexample.com/en/", "x://com",
            "https://a.example.com/en/\n2#top", "ftp://b.net?es=/es/", "http://b.net/es/" + "a/" * 20000, "https://É.net/es/1",
            "http://example.com/en", "https://a.b.www.example.com/en/x", "https://u@example.com:80/en/"]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found.group(1), found.group(2)) if found else ("", "")
    host = re.sub("[A-Z]", lambda x: x.group().lower(), host)
    fits = [rule for rule in RULES if (host == rule.host or host.endswith("." + rule.host)) and path.startswith(rule.path)]
    best = max(fits, key=lambda rule: len(rule.host + rule.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_longest_rule_decides(spark):
    rows = spark.createDataFrame(list(enumerate(ODD_URLS)), "page_id long, url string")
    found = url_filter.judge_urls(rows, RULES, url_filter.fit_url_filter(rows.withColumn("blocked", F.lit(None).cast("boolean"))))
    for row in found.collect():
        host, path, rule, verdict = plain(ODD_URLS[row["page_id"]])
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict or "allow")


@pytest.fixture(scope="module")
def labelled():
    """Made-up URLs: blocked when the host has many digits or the ending is 'bad', with one wrong label in 50."""
    rng = random.Random(3)
    out = []
    for k in range(3000):
        digits = rng.random() < 0.4
        name = "".join(rng.choices("0123456789" if digits else "abcdefghij", k=12))
        ending = rng.choice(["com", "org", "bad"])
        out.append((k, f"https://{name}.{ending}/a/{k}", (digits or ending == "bad") != (rng.random() < 0.02)))
    return out


def test_learnt_verdicts_hold_on_unseen_urls(spark, labelled):
    rows = spark.createDataFrame(labelled, "features long, url string, blocked boolean")
    held_out = F.col("features") % 5 == 0
    fitted = url_filter.fit_url_filter(rows.where(~held_out))
    judged = fitted.blocks(rows.where(held_out).withColumn("row", F.lit(1)), out="verdict")
    assert judged.columns == ["features", "url", "blocked", "row", "verdict"]
    assert judged.agg(F.avg((F.col("verdict") == F.col("blocked")).cast("double"))).first()[0] > 0.95


def test_labels_of_one_kind_and_no_rows(spark, labelled):
    rows = spark.createDataFrame(labelled, "id long, url string, blocked boolean")
    only = url_filter.fit_url_filter(rows.where("blocked"))
    assert only.blocks(rows.limit(3)).where("blocked").count() == 3
    none = url_filter.fit_url_filter(rows.where("false"))
    assert url_filter.judge_urls(rows.where("false"), RULES, none).count() == 0
