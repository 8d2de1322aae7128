"""Decide by URL which pages to crawl: explicit rules first, a learned model for the rest.

The model is a gradient-boosted tree ensemble over lexical features of the URL.
It learns from the URLs that the rules decide and judges those they do not cover.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import stored
from shopflow.session import work_root
from shopflow.sources.tables import read_table

#: Most labelled URLs that the trees are fitted on; all of them count for the suffix statistics.
TRAINING_URLS = 200_000
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "entropy", "parameters", "suffix_urls", "suffix_blocked", "section_blocked"]


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        on_host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return on_host & F.col("path").startswith(self.path)


RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of ``url``; both empty if it is null or has no ``://``."""
    part = lambda group: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def apply_rules(urls: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Add ``rule`` and ``ruled``, the text and verdict of the longest rule that fits, else null."""
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for each in sorted(rules, key=lambda r: len(r.text)):
        rule = F.when(each.fits(), each.text).otherwise(rule)
        ruled = F.when(each.fits(), each.verdict).otherwise(ruled)
    return urls.withColumns({"rule": rule, "ruled": ruled})


def _entropy(text: str) -> Column:
    """Bits per character."""
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.length(text) - F.length(F.replace(F.col(text), c)))
    bits = F.aggregate(counts, F.lit(0.0), lambda total, n: total + F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0))
    return F.when(F.length(text) > 0, F.log2(F.length(text).cast("double")) - bits / F.length(text)).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    count = lambda text, letters: F.length(text) - F.length(F.translate(text, letters, ""))
    query = F.regexp_extract("url", r"(?s)\?([^#]*)", 1)
    return urls.withColumns(
        {
            "url_length": F.length("url"),
            "host_length": F.length("host"),
            "path_length": F.length("path"),
            "host_depth": count("host", "."),
            "path_depth": count("path", "/"),
            "digit_ratio": count("url", string.digits) / F.greatest(F.length("url"), F.lit(1)),
            "entropy": _entropy("url"),
            "parameters": F.when(query == "", 0).otherwise(count(query, "&") + 1),
            "suffix": F.substring_index("host", ".", -1),
            "section": F.split_part("path", F.lit("/"), F.lit(2)),
        }
    )


def _with_block_rates(urls: DataFrame, column: str, counts: bool = False) -> DataFrame:
    """Add the share of blocked URLs among the labelled ones with the same ``column``, drawn to one half where few are known."""
    blocked = (F.sum(F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)) + 1) / (F.count("ruled") + 2)
    rates = urls.groupBy(column).agg(blocked.alias(f"{column}_blocked"), *([F.log1p(F.count("*")).alias(f"{column}_urls")] if counts else []))
    return urls.join(rates, column)


def judge_urls(pages: DataFrame, rules: list[UrlRule], training_urls: int = TRAINING_URLS, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict`` and ``blocked``, the model's probability.

    ``verdict`` is that of the longest fitting rule, else the model's.  The trees
    are fitted on at most about ``training_urls`` labelled URLs.  Where the rules
    decide URLs of one kind only, their verdict holds for the rest; where they
    decide none, the rest is allowed.  Null and empty URLs are judged like any
    other.  Ids may be null or repeated; other columns are ignored.
    """
    host, path = split_url(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("page_id"), F.coalesce(url_column, F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    urls = lexical_features(apply_rules(urls, rules))
    urls = _with_block_rates(_with_block_rates(stored(urls, "urls"), "suffix", counts=True), "section")
    urls = stored(urls, "url-features")
    known = {row["ruled"]: row["count"] for row in urls.where("ruled is not null").groupBy("ruled").count().collect()}
    if len(known) < 2:
        learned, blocked = F.lit(next(iter(known), "allow")), F.lit(None).cast("double")
        scored = urls
    else:
        work_root(pages.sparkSession)
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="lexical").transform(urls)
        labelled = vectors.where("ruled is not null").select("lexical", (F.col("ruled") == "block").cast("double").alias("label"))
        share = min(1.0, training_urls / sum(known.values()))
        labelled = labelled.sample(fraction=share, seed=7) if share < 1 else labelled
        trees = GBTClassifier(featuresCol="lexical", labelCol="label", maxIter=15, maxDepth=4, stepSize=0.3, seed=7)
        scored = trees.fit(labelled).transform(vectors)
        learned, blocked = F.when(F.col("prediction") == 1, "block").otherwise("allow"), vector_to_array("probability")[1]
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), blocked.alias("blocked"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page of ``folder``."""
    return judge_urls(read_table(spark, folder, "pages"), RULES)
