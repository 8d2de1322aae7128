"""Keyword search jobs over the sale-detail table and the document table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.text import keyword_tokens, tokens
from shopflow.operators import search
from shopflow.plans.orders import REPORT_DATE, sale_detail_rows
from shopflow.session import materialize
from shopflow.sources import tables

KEYWORD = "Green Tea 耳机"
PAGE_NO = 1
PAGE_SIZE = 10
DOC_LANG = "en"
DOC_KEYWORD = "stouea thorat"


def _day_rows(spark: SparkSession, folder: str, date: str) -> DataFrame:
    """The day's sale rows, computed once: the ranking statistics, the matches and the page all read them."""
    return materialize(sale_detail_rows(spark, folder).where(F.col("dt") == F.lit(date).cast("date")))


def _matches(rows: DataFrame, keyword: str) -> DataFrame:
    kw = keyword_tokens(F.lit(keyword))
    return rows.where(F.arrays_overlap(tokens(F.col("sku_name")), kw))


def _scored(rows: DataFrame, date: str, keyword: str) -> DataFrame:
    terms = search.row_terms(rows, "order_detail_id", "dt", "sku_name")
    stats = search.corpus_stats(rows, "dt", "sku_name")
    queries = search.one_query(rows.sparkSession, date, keyword).withColumn("scope", F.col("scope").cast("date"))
    return search.score_matches(queries, terms, stats)


def sale_search(spark: SparkSession, folder: str, date: str = REPORT_DATE, keyword: str = KEYWORD) -> DataFrame:
    """Hit count and age and gender shares of a keyword search over a day's sales."""
    counts = search.match_counts(_matches(_day_rows(spark, folder, date), keyword), [])
    shares = search.shares_of(counts, [])
    return shares.select(
        F.lit(date).cast("date").alias("dt"), F.lit(keyword).cast("string").alias("keyword"), "*"
    )


def sale_relevance_rank(
    spark: SparkSession, folder: str, date: str = REPORT_DATE, keyword: str = KEYWORD
) -> DataFrame:
    """Every match of a keyword on a day with its BM25 score and rank."""
    ranked = search.rank_matches(_scored(_day_rows(spark, folder, date), date, keyword))
    return ranked.select(F.col("id").alias("order_detail_id"), "score", "rank")


def sale_page(
    spark: SparkSession,
    folder: str,
    date: str = REPORT_DATE,
    keyword: str = KEYWORD,
    page_no: int = PAGE_NO,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """One page of a keyword search's ranked hits with their sale details."""
    if page_no < 1 or page_size < 1:
        raise ValueError("pages start at 1 and hold at least one row")
    rows = _day_rows(spark, folder, date)
    top = search.top_ranked(_scored(rows, date, keyword), page_no * page_size)
    page = top.where(F.col("rank") > (page_no - 1) * page_size)
    detail = page.join(rows, page["id"] == rows["order_detail_id"])
    return detail.select(
        "rank", "order_detail_id", "order_id", "sku_name", "sku_price", "user_gender", "user_age", "dt"
    )


def sale_terms_facet(spark: SparkSession, folder: str, date: str = REPORT_DATE, keyword: str = KEYWORD) -> DataFrame:
    """The age and gender facets of a keyword search's hits."""
    matched = _matches(_day_rows(spark, folder, date), keyword)
    ages = search.terms_facet(matched, "user_age", 100, "age")
    genders = search.terms_facet(matched, "user_gender", 2, "gender")
    return ages.unionByName(genders)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    req = tables.search_requests(spark, folder)
    day = F.when(
        F.col("dt").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(F.col("dt"), "yyyy-MM-dd")
    )
    valid = day.isNotNull() & (F.coalesce(F.col("page_no"), F.lit(0)) >= 1) & (
        F.coalesce(F.col("page_size"), F.lit(0)) >= 1
    )
    return req.select(
        F.col("request_id").alias("qid"),
        day.alias("scope"),
        keyword_tokens(F.col("keyword")).alias("kw"),
        "page_no",
        "page_size",
        valid.alias("valid"),
    )


def _request_names(spark: SparkSession, folder: str):
    """Requests, the sale rows of the valid ones' days, those days' product names, and (request, name) scores.

    Many sales share a product name, so requests are matched with the names of a
    day, each with its number of sales, and never with the sales themselves.
    """
    req = _requests(spark, folder)
    ok = req.where("valid")
    rows = sale_detail_rows(spark, folder).join(ok.select(F.col("scope").alias("dt")).distinct(), "dt", "left_semi")
    rows = materialize(rows.select("order_detail_id", "dt", "sku_name", "user_age", "user_gender"))
    names = materialize(search.match_counts(rows, ["dt", "sku_name"]))
    terms = search.row_terms(names, "sku_name", "dt", "sku_name", "total")
    stats = search.corpus_stats(names, "dt", "sku_name", "total")
    scored = search.score_matches(ok.select("qid", "scope", "kw"), terms, stats)
    scored = scored.join(ok.select("qid", F.col("scope").alias("dt")), "qid").withColumnRenamed("id", "sku_name")
    return req, rows, names, scored


def search_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged dashboard search answered in one batch."""
    req, _rows, names, scored = _request_names(spark, folder)
    figures = ["total", "_young", "_old", "_male"]
    counts = scored.join(names, ["dt", "sku_name"]).groupBy("qid").agg(*[F.sum(c).alias(c) for c in figures])
    shares = search.shares_of(counts, ["qid"])
    joined = req.join(shares, "qid", "left")
    ok = F.col("valid")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    figures = ["under_20", "age_20_29", "age_30_plus", "male", "female"]
    return joined.select(
        F.col("qid").alias("request_id"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
        F.when(ok, total).alias("total"),
        *[F.when(ok, F.col(c)).alias(c) for c in figures],
        F.when(ok, search.rows_on_page(total, F.col("page_no"), F.col("page_size"))).alias("page_rows"),
    )


def search_request_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The requested page of every valid logged search, tagged with its request id.

    Names of one score form a block of ranks.  Only the sales of blocks that reach
    into the page are fetched and ranked.
    """
    req, rows, names, scored = _request_names(spark, folder)
    scored = materialize(scored)
    first, last = search.page_bounds(F.col("page_no"), F.col("page_size"))
    blocks = scored.join(names, ["dt", "sku_name"]).groupBy("qid", "score").agg(F.sum("total").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy("qid").orderBy(F.desc("score")))
    pages = req.where("valid").select("qid", first.alias("_first"), last.alias("_last"))
    blocks = blocks.withColumn("_before", upto - F.col("_n")).join(pages, "qid")
    blocks = blocks.where((F.col("_before") < F.col("_last")) & (F.col("_before") + F.col("_n") >= F.col("_first")))
    skipped = F.min("_before").over(Window.partitionBy("qid"))
    blocks = blocks.select("qid", "score", "_first", "_last", skipped.alias("_skipped"))
    hits = scored.join(blocks, ["qid", "score"]).join(rows.select("dt", "sku_name", F.col("order_detail_id").alias("id")), ["dt", "sku_name"])
    ranked = search.rank_matches(hits.drop("dt", "sku_name")).withColumn("rank", F.col("rank") + F.col("_skipped"))
    return ranked.where(F.col("rank").between(F.col("_first"), F.col("_last"))).select(
        F.col("qid").alias("request_id"), "rank", F.col("id").alias("order_detail_id"), "score"
    )


def faceted_search(
    spark: SparkSession,
    folder: str,
    lang: str = DOC_LANG,
    keyword: str = DOC_KEYWORD,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Filter documents by language, match a keyword, count, facet by source, take the best page."""
    docs = tables.documents(spark, folder).where(F.col("lang") == F.lit(lang))
    docs = docs.select("doc_id", "lang", "source", "n_chars", "text")
    kw = keyword_tokens(F.lit(keyword))
    toks = docs.select("doc_id", "source", "n_chars", tokens(F.col("text")).alias("_t"))
    toks = toks.select(
        "doc_id",
        "source",
        "n_chars",
        F.size("_t").alias("len"),
        F.transform(kw, lambda t: F.size(F.filter(F.col("_t"), lambda x: x == t))).alias("_tf"),
    )
    # Each whole text is tokenized once; the narrow per-document counts feed
    # the statistics, the matches and the scores.
    toks = materialize(toks)
    stats = toks.agg(F.count("*").alias("docs"), F.avg("len").alias("avglen")).select(
        F.lit(lang).alias("scope"), "*"
    )
    terms = toks.select(
        F.col("doc_id").alias("id"),
        F.lit(lang).alias("scope"),
        "len",
        F.posexplode("_tf").alias("_i", "tf"),
    ).where(F.col("tf") > 0)
    terms = terms.select("id", "scope", "len", "tf", F.lit(1).alias("copies"), F.element_at(kw, F.col("_i") + 1).alias("token"))
    queries = search.one_query(spark, lang, keyword)
    scored = search.score_matches(queries, terms, stats)
    matched = toks.where(F.exists("_tf", lambda x: x > 0))
    totals = matched.agg(F.count("*").cast("long").alias("total"), F.min("n_chars").cast("long").alias("min_chars"))
    buckets = (
        matched.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.count("*").cast("long").alias("count"))
        .orderBy(F.desc("count"), F.asc("source"))
        .limit(10)
    )
    facet = buckets.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("k"), "source", "count"))),
            lambda e: F.struct(e["source"].alias("source"), e["count"].alias("count")),
        ).alias("facet")
    )
    best = scored.orderBy(F.desc("score"), F.asc("id")).limit(page_size)
    hits = best.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("k"), "id"))),
            lambda e: e["id"],
        ).alias("hits")
    )
    return totals.select("total", "min_chars", facet.scalar().alias("facet"), hits.scalar().alias("hits"))
