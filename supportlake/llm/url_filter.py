"""Which URLs to crawl: curated rules first, and gradient-boosted trees for the rest.

The trees see only the URL's own characters and which share of the labelled URLs
with the same host ending or first directory was blocked.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType

from supportlake.session import ensure_checkpoint_dir

#: Labelled URLs that the trees are fitted on, at most (about: they are chosen by hash).
TRAINING_URLS = 200_000
#: Labelled URLs that a suffix needs before its own share outweighs the overall one.
PRIOR_URLS = 10


class Rule(NamedTuple):
    """Verdict (allow or block) for a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """Host in lower case (A-Z only): after the first '://' up to a slash, question mark, hash or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; empty for null and without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The rule that fits with the longest host and path together: struct of rule (text) and verdict, or null.

    ``rules`` is a curated list of up to some thousand entries; of equally long ones the longer host wins.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.host) + len(rule.path), len(rule.host))):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


@F.pandas_udf(DoubleType())
def _entropy(texts: pd.Series) -> pd.Series:
    """Bits per byte of each text."""
    out = np.zeros(len(texts))
    for place, text in enumerate(texts):
        counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))
        shares = counts[counts > 0] / max(counts.sum(), 1)
        out[place] = -(shares * np.log2(shares)).sum()
    return pd.Series(out)


def _lexical(url: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    host, path = url_host(url), url_path(url)

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    return {"chars": F.length(url).cast("double"), "host_chars": F.length(host).cast("double"),
            "host_labels": count(host, r"[^.]+"), "host_hyphens": count(host, "-"), "depth": count(path, r"[^/]+"),
            "digits": count(url, r"[0-9]") / F.greatest(F.length(url), F.lit(1)), "entropy": _entropy(url),
            "parameters": F.when(F.contains(url, F.lit("?")), count(F.regexp_replace(url, r"(?s)^[^?]*\?|#.*$", ""), r"[^&]+"))
            .otherwise(0.0)}


def _suffixes(url: Column) -> dict[str, Column]:
    """Keys that URLs share: the last one and two labels of the host, the first directory, and ending with directory."""
    host, path = url_host(url), url_path(url)
    ending, directory = F.substring_index(host, ".", -1), F.regexp_extract(path, r"^/[^/]*/", 0)
    return {"ending": ending, "domain": F.substring_index(host, ".", -2), "directory": directory,
            "section": F.concat(ending, directory)}


@dataclass
class UrlFilter:
    """Trees with the suffix statistics they read; without trees every URL gets the one verdict seen."""

    trees: GBTClassificationModel | None
    statistics: dict[str, DataFrame]
    blocked_share: float

    def features(self, urls: DataFrame, url_col: str) -> DataFrame:
        """The rows as a struct ``row``, and the trees' input."""
        url = F.col(url_col)
        table = urls.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in _lexical(url).items()],
                            *[c.alias(f"{name}_key") for name, c in _suffixes(url).items()])
        names = list(_lexical(url))
        for name, seen in self.statistics.items():
            # Spark broadcasts these tables only if they turn out small, and splits frequent keys otherwise.
            table = table.join(seen, f"{name}_key", "left").withColumn(
                f"{name}_blocked", F.coalesce(f"{name}_blocked", F.lit(self.blocked_share)))
            names.append(f"{name}_blocked")
        return VectorAssembler(inputCols=names, outputCol="features").transform(table).drop(
            *names, *[f"{name}_key" for name in self.statistics])

    def blocks(self, urls: DataFrame, url_col: str = "url", out: str = "blocked") -> DataFrame:
        """All rows and columns with the trees' verdict as boolean ``out``."""
        if self.trees is None:
            return urls.withColumn(out, F.lit(self.blocked_share > 0.5))
        judged = self.trees.transform(self.features(urls, url_col))
        kept = [F.col("row").getField(name).alias(name) for name in urls.columns if name != out]
        return judged.select(*kept, (F.col("prediction") > 0.5).alias(out))


def fit_url_filter(labelled: DataFrame, url_col: str = "url", blocked_col: str = "blocked", trees: int = 20, depth: int = 4,
                   most_urls: int = TRAINING_URLS) -> UrlFilter:
    """Learn which URLs to block from labelled ones (boolean ``blocked_col``; rows without a label are left out).

    One half of the URLs, by hash, gives the suffix statistics. The trees learn from the other half, or about
    ``most_urls`` of it, so no URL's own label is among its features. Null URLs count as empty. With labels of one
    kind there are no trees, and every URL gets that verdict; without any label all are allowed.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    known = labelled.where(F.col(blocked_col).isNotNull()).select(
        F.coalesce(url_col, F.lit("")).alias("url"), F.col(blocked_col).cast("double").alias("label"),
        F.pmod(F.xxhash64(F.coalesce(url_col, F.lit(""))), F.lit(1 << 21)).alias("hash"))
    first, second = known.where("hash % 2 = 0"), known.where("hash % 2 = 1")
    seen = known.agg(F.count("*"), F.avg("label"), F.count_if(F.col("hash") % 2 == 1),
                     F.count_distinct(F.when(F.col("hash") % 2 == 1, F.col("label")))).first()
    n, share, n_second, classes = seen
    fitted = UrlFilter(None, {}, float(share or 0.0))
    if not n or classes < 2:
        return fitted
    for name, key in _suffixes(F.col("url")).items():
        fitted.statistics[name] = first.groupBy(key.alias(f"{name}_key")).agg(
            ((F.sum("label") + PRIOR_URLS * share) / (F.count("*") + PRIOR_URLS)).alias(f"{name}_blocked")).checkpoint()
    chosen = second.where(F.col("hash") < int(min(1.0, most_urls / n_second) * (1 << 21)))
    rows = fitted.features(chosen, "url").select("features", F.col("row.label").alias("label")).checkpoint()
    fitted.trees = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(rows)
    return fitted


def judge_urls(pages: DataFrame, rules: list[Rule], fitted: UrlFilter, url_col: str = "url") -> DataFrame:
    """All rows and columns with host, path, rule (null if none fits) and verdict (allow or block)."""
    added = {"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}
    judged = fitted.blocks(pages, url_col, "_blocked").withColumns(added)
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumns({
        "rule": rule["rule"],
        "verdict": F.coalesce(rule["verdict"], F.when(F.col("_blocked"), "block").otherwise("allow"))}).drop("_blocked")
