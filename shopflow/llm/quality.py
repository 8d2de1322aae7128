"""Rule-based quality filter that runs its rules as a short-circuit cascade.

A bounded sample of whole documents shows what each rule costs and how many
documents it rejects.  The rules then run in the order of rejections per cost,
and a document that one rule rejects is spared the later ones.  The order changes
only the work and which reason is reported, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import BLANKS, read_documents, stored

SAMPLE_DOCUMENTS = 4000
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A document is rejected when ``rejects`` holds; it may use the text and all measures."""

    name: str
    rejects: Column


def standard_rules() -> list[Rule]:
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    capitals = F.length(F.regexp_replace("text", r"\P{Lu}+", ""))
    worded = F.size(F.filter("words", lambda w: w.rlike(r"\p{L}")))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > F.col("n_words")),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > F.col("n_lines")),
        Rule("word_length", ~F.col("word_chars").between(F.col("n_words") * 2, F.col("n_words") * 20)),
        Rule("capitals", capitals * 2 > letters),
        Rule("few_letters", worded * 10 < F.col("n_words") * 7),
    ]


def _repeat_words() -> Column:
    """Words inside windows whose hash occurs twice or more; ``windows`` pairs hashes and places in order."""
    same = lambda x, other: F.coalesce(x["gram"] == other["gram"], F.lit(False))
    ordered = F.col("windows")
    twice = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))
    places = F.sort_array(F.transform(twice, lambda x: x["place"]))
    start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
    add = lambda acc, at: F.struct((acc["total"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("total"), at.alias("last"))
    return F.aggregate(places, start, add, lambda acc: acc["total"])


def measures(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Text statistics of every document, with its text and words."""
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    step = texts.withColumns({"words": words, "lines": lines})
    step = step.withColumns({"n_words": F.size("words").cast("long"), "n_lines": F.size("lines").cast("long")})
    grams = F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    step = step.withColumns(
        {
            "grams": F.when(F.size("words") > WINDOW, grams),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        }
    ).drop("lines")
    paired = F.sort_array(F.transform("grams", lambda gram, i: F.struct(gram.alias("gram"), i.alias("place"))))
    step = step.withColumn("windows", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), paired)).drop("grams")
    return step.withColumn("n_repeat_words", F.coalesce(_repeat_words(), F.lit(0)).cast("long")).drop("windows")


def order_rules(documents: DataFrame, rules: list[Rule], sample: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """Sort ``rules`` by rejected documents per second on a random sample of about ``sample`` documents."""
    total = documents.count()
    drawn = documents if total <= sample else documents.sample(fraction=sample / total, seed=7)
    drawn = stored(measures(drawn), "quality-sample")

    def timed(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = drawn.agg(F.sum(rejects.cast("int"))).first()[0] or 0
        return time.perf_counter() - began, rejected

    timed(F.lit(False))
    idle = timed(F.lit(False))[0]
    worth = {}
    for rule in rules:
        seconds, rejected = timed(rule.rejects)
        worth[rule.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def judge(documents: DataFrame, rules: list[Rule] | None = None, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """One row per document: ``doc_id``, its measures, ``base_failed``, ``kept`` and ``reason``.

    Documents under 20 words, or with over 30 % of their words in repeated
    windows of eight, fail outright; so null and empty texts do.  All others pass
    through the cascade.  ``reason`` names the first rule that rejects a document,
    null if none does.  Ids may be null or repeated; other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    ordered = order_rules(documents, rules or standard_rules(), sample)
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    reason = F.when(F.col("base_failed"), F.lit("base"))
    for rule in ordered:
        reason = reason.when(rule.rejects, F.lit(rule.name))
    judged = measures(documents).withColumn("base_failed", failed).withColumn("reason", reason)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", F.col("reason").isNull().alias("kept"), "reason")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of ``folder`` by the standard rules."""
    return judge(read_documents(spark, folder))
