"""Keyword search over a table of texts: matching, BM25 ranking, shares, facets, pages.

Tokens are single Han characters and lower-cased runs of other letters and
digits.  A row matches a query when it shares a token with the keyword.
Scores are BM25 with ``k1 = 1.2`` and ``b = 0.75``, the statistics taken over
the rows in the query's scope (a day of sales, or one language of
documents).  The search, its statistics and its pages are all DataFrame
joins and aggregations, so a batch of logged queries runs as one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.shares import rounded_tenths, tenths_to_percent, truncated_tenths
from shopflow.functions.text import keyword_tokens, tokens
from shopflow.session import materialize

K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6


def row_terms(rows: DataFrame, id_col: str, scope_col: str, text_col: str, copies: str | None = None) -> DataFrame:
    """Per row and distinct token: ``id, scope, token, tf, len, copies``.

    ``len`` is the row's token count; the column ``copies`` tells how many texts the row stands for.
    """
    toks = rows.select(
        F.col(id_col).alias("id"),
        F.col(scope_col).alias("scope"),
        (F.col(copies) if copies else F.lit(1)).alias("copies"),
        tokens(F.col(text_col)).alias("_t"),
    )
    flat = toks.select("id", "scope", "copies", F.size("_t").alias("len"), F.explode("_t").alias("token"))
    return flat.groupBy("id", "scope", "token", "len", "copies").agg(F.count("*").alias("tf"))


def corpus_stats(rows: DataFrame, scope_col: str, text_col: str, copies: str | None = None) -> DataFrame:
    """Per scope: ``docs``, the number of texts, and ``avglen``, their mean token count."""
    length, weight = F.size(tokens(F.col(text_col))), F.col(copies) if copies else F.lit(1)
    known = F.when(length.isNotNull(), weight)
    return rows.groupBy(F.col(scope_col).alias("scope")).agg(
        F.sum(weight).alias("docs"), (F.sum(known * length) / F.sum(known)).alias("avglen")
    )


def _bm25(tf: Column, length: Column, n: Column, big_n: Column, avglen: Column) -> Column:
    idf = F.log(F.lit(1.0) + (big_n - n + F.lit(0.5)) / (n + F.lit(0.5)))
    norm = F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * length / avglen)
    return idf * tf * F.lit(K1 + 1.0) / (tf + norm)


def score_matches(queries: DataFrame, terms: DataFrame, stats: DataFrame) -> DataFrame:
    """BM25 scores of every (query, row) pair sharing a token.

    ``queries``: ``qid, scope, kw`` (array of keyword tokens); ``terms`` as
    from :func:`row_terms`; ``stats`` as from :func:`corpus_stats`.  Output
    ``qid, id, score`` with the score rounded to six decimals.  Document
    frequencies are counted only for tokens some query uses.
    """
    q = queries.select("qid", "scope", F.explode(F.array_distinct("kw")).alias("token")).distinct()
    used = q.select("scope", "token").distinct()
    hit_terms = terms.join(used, ["scope", "token"], "left_semi")
    dfreq = hit_terms.groupBy("scope", "token").agg(F.sum("copies").alias("doc_freq"))
    pairs = q.join(hit_terms, ["scope", "token"]).join(dfreq, ["scope", "token"]).join(stats, "scope")
    contrib = _bm25(F.col("tf"), F.col("len"), F.col("doc_freq"), F.col("docs"), F.col("avglen"))
    scored = pairs.groupBy("qid", "id").agg(F.sum(contrib).alias("score"))
    return scored.select("qid", "id", F.round("score", SCORE_DECIMALS).alias("score"))


def top_ranked(scored: DataFrame, last: int) -> DataFrame:
    """The ``last`` best matches of a single query with their ranks.

    A bounded top-k (``TakeOrderedAndProject``) keeps at most ``last`` rows
    per task, so a page never needs a full sort of the matches.
    """
    top = scored.orderBy(F.desc("score"), F.asc("id")).limit(last)
    w = Window.orderBy(F.desc("score"), F.asc("id"))
    return top.withColumn("rank", F.row_number().over(w).cast("long"))


POSITION_BITS = 33


def rank_matches(scored: DataFrame) -> DataFrame:
    """Number each query's matches from 1 by score descending, ties by id ascending.

    A query's matches can be a large share of a day's rows, so the ranking
    is not a window over each query (one task per query).  Instead the
    matches are sorted globally (range-partitioned, so every task sorts a
    slice), each row takes its position within its sorted slice, and a small
    table of per-slice counts, one row per slice and query, turns positions
    into ranks.  The sorted rows are stored once, so the positions the two
    branches read are the same.
    """
    order = [F.asc("qid"), F.desc("score"), F.asc("id")]
    tagged = scored.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id())
    tagged = materialize(
        tagged.select(
            "*",
            F.shiftright(F.col("_mono"), POSITION_BITS).alias("_slice"),
            (F.col("_mono") - F.shiftleft(F.shiftright(F.col("_mono"), POSITION_BITS), POSITION_BITS)).alias("_pos"),
        ).drop("_mono")
    )
    slices = tagged.groupBy("qid", "_slice").agg(F.min("_pos").alias("_start"), F.count("*").alias("_n"))
    before = Window.partitionBy("qid").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("qid", "_slice", "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = tagged.join(offsets, ["qid", "_slice"])
    rank = (F.col("_pos") - F.col("_start") + F.col("_offset") + F.lit(1)).cast("long")
    return ranked.withColumn("rank", rank).drop("_slice", "_pos", "_start", "_offset")


def one_query(spark, scope_value, keyword) -> DataFrame:
    """A query table with one query (``qid`` 0) for ``scope_value`` and ``keyword``."""
    base = spark.range(1).select(F.lit(0).cast("long").alias("qid"))
    return base.select("qid", F.lit(scope_value).alias("scope"), keyword_tokens(F.lit(keyword)).alias("kw"))


def share_columns(n_total: Column, n_young: Column, n_old: Column, n_male: Column) -> list:
    """The age-band and gender shares of a search: one decimal, remainders to 100."""
    young = rounded_tenths(n_young, n_total)
    old = rounded_tenths(n_old, n_total)
    male = truncated_tenths(n_male, n_total)
    return [
        tenths_to_percent(young).alias("under_20"),
        tenths_to_percent(F.lit(1000) - young - old).alias("age_20_29"),
        tenths_to_percent(old).alias("age_30_plus"),
        tenths_to_percent(male).alias("male"),
        tenths_to_percent(F.lit(1000) - male).alias("female"),
    ]


def match_counts(matched_rows: DataFrame, key_cols) -> DataFrame:
    """Per query key: total matches and the counts behind the shares."""
    age = F.col("user_age")
    return matched_rows.groupBy(*key_cols).agg(
        F.count("*").alias("total"),
        F.count_if(age < 20).alias("_young"),
        F.count_if(age >= 30).alias("_old"),
        F.count_if(F.col("user_gender") == F.lit("M")).alias("_male"),
    )


def shares_of(counts: DataFrame, key_cols) -> DataFrame:
    total = F.col("total")
    return counts.select(
        *key_cols,
        total.cast("long").alias("total"),
        *share_columns(total, F.col("_young"), F.col("_old"), F.col("_male")),
    )


def terms_facet(matched_rows: DataFrame, field: str, k: int, name: str) -> DataFrame:
    """The ``k`` largest buckets of ``field`` among matches, by count then key; NULLs skipped."""
    counts = matched_rows.where(F.col(field).isNotNull()).groupBy(field).agg(F.count("*").alias("count"))
    w = Window.orderBy(F.desc("count"), F.asc(field))
    top = counts.orderBy(F.desc("count"), F.asc(field)).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    key = F.col(field).cast("string")
    return ranked.select(F.lit(name).alias("facet"), "rank", key.alias("key"), F.col("count").cast("long"))


def page_bounds(page_no: Column, page_size: Column):
    """``(first, last)`` ranks of a page; pages start at 1."""
    page_no, page_size = page_no.cast("long"), page_size.cast("long")
    return (page_no - F.lit(1)) * page_size + F.lit(1), page_no * page_size


def rows_on_page(total: Column, page_no: Column, page_size: Column) -> Column:
    """How many of ``total`` ranked hits fall on a page."""
    before = (page_no.cast("long") - F.lit(1)) * page_size
    return F.greatest(F.lit(0), F.least(page_size, total - before)).cast("long")
