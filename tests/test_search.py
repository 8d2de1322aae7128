"""Tokens, shares, BM25 ranking and pages on hand-made sale rows."""

import math

from pyspark.sql import functions as F

from shopflow.functions.shares import rounded_percent, truncated_percent
from shopflow.functions.text import keyword_tokens, tokens
from shopflow.operators import search


def test_tokens(spark):
    row = spark.range(1).select(tokens(F.lit("Kefa Lite 笔记本电脑 500g White-X")).alias("t")).first()
    assert row.t == ["kefa", "lite", "笔", "记", "本", "电", "脑", "500g", "white", "x"]
    empty = spark.range(1).select(keyword_tokens(F.lit(None).cast("string")).alias("t"), keyword_tokens(F.lit("  ")).alias("u")).first()
    assert empty.t == [] and empty.u == []


def test_shares(spark):
    r = spark.range(1).select(
        truncated_percent(F.lit(2), F.lit(3)).alias("male"),
        rounded_percent(F.lit(2), F.lit(3)).alias("young"),
        rounded_percent(F.lit(1), F.lit(3)).alias("old"),
        truncated_percent(F.lit(1), F.lit(0)).alias("none"),
    ).first()
    assert (r.male, r.young, r.old, r.none) == (66.6, 66.7, 33.3, None)


def _rows(spark):
    data = [
        ("1", "green tea green", 18, "M"),
        ("2", "green tea", 19, "M"),
        ("3", "black tea", 30, "F"),
        ("4", "红茶 black", None, None),
    ]
    return spark.createDataFrame(
        [(i, n, a, g, "2024-05-08") for i, n, a, g in data],
        "order_detail_id string, sku_name string, user_age int, user_gender string, dt string",
    ).withColumn("dt", F.col("dt").cast("date"))


def test_bm25_ranks_by_score_then_id(spark):
    rows = _rows(spark)
    terms = search.row_terms(rows, "order_detail_id", "dt", "sku_name")
    stats = search.corpus_stats(rows, "dt", "sku_name")
    q = search.one_query(spark, "2024-05-08", "Green 茶").withColumn("scope", F.col("scope").cast("date"))
    ranked = search.rank_matches(search.score_matches(q, terms, stats)).orderBy("rank").collect()
    # Brute-force BM25 over the same four rows.
    docs = {"1": ["green", "tea", "green"], "2": ["green", "tea"], "3": ["black", "tea"], "4": ["红", "茶", "black"]}
    avglen = sum(len(t) for t in docs.values()) / len(docs)
    want = {}
    for doc_id, toks in docs.items():
        score = 0.0
        for term in ("green", "茶"):
            tf = toks.count(term)
            if tf:
                n = sum(term in t for t in docs.values())
                idf = math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
                score += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(toks) / avglen))
        if score:
            want[doc_id] = round(score, 6)
    order = sorted(want, key=lambda d: (-want[d], d))
    assert [r.id for r in ranked] == order
    assert {r.id: r.score for r in ranked} == want
    assert [r.rank for r in ranked] == [1, 2, 3]


def test_counts_and_facets(spark):
    matched = _rows(spark).where(F.arrays_overlap(tokens(F.col("sku_name")), keyword_tokens(F.lit("TEA"))))
    shares = search.shares_of(search.match_counts(matched, []), []).first()
    assert (shares.total, shares.under_20, shares.age_20_29, shares.age_30_plus) == (3, 66.7, 0.0, 33.3)
    assert (shares.male, shares.female) == (66.6, 33.4)
    ages = [(r.rank, r.key, r["count"]) for r in search.terms_facet(matched, "user_age", 100, "age").orderBy("rank").collect()]
    assert ages == [(1, "18", 1), (2, "19", 1), (3, "30", 1)]
    genders = [(r.key, r["count"]) for r in search.terms_facet(matched, "user_gender", 2, "gender").orderBy("rank").collect()]
    assert genders == [("M", 2), ("F", 1)]


def test_no_tokens_match_nothing(spark):
    matched = _rows(spark).where(F.arrays_overlap(tokens(F.col("sku_name")), keyword_tokens(F.lit(""))))
    shares = search.shares_of(search.match_counts(matched, []), []).first()
    assert shares.total == 0 and shares.male is None and shares.under_20 is None


def test_page_rows(spark):
    r = spark.range(1).select(
        search.rows_on_page(F.lit(25), F.lit(3), F.lit(10)).alias("last"),
        search.rows_on_page(F.lit(25), F.lit(4), F.lit(10)).alias("beyond"),
    ).first()
    assert (r.last, r.beyond) == (5, 0)


def test_rank_matches_equals_a_sorted_numbering(spark):
    import random

    rng = random.Random(7)
    rows = [(q, f"{i:05d}", float(rng.randint(0, 40))) for q in range(3) for i in range(rng.randint(1, 2500))]
    scored = spark.createDataFrame(rows, "qid long, id string, score double").repartition(11)
    got = {(r.qid, r.id): r.rank for r in search.rank_matches(scored).collect()}
    want = {}
    for q in range(3):
        mine = sorted((r for r in rows if r[0] == q), key=lambda r: (-r[2], r[1]))
        want.update({(q, r[1]): i + 1 for i, r in enumerate(mine)})
    assert got == want
