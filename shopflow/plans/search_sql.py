"""DuckDB statements that state what the search jobs return.

Defaults as in the Spark jobs: report date 2024-05-08, keyword
'Green Tea 耳机', first page of 10; documents in language 'en' searched for
'stouea thorat'.  Tokens are built the same way as in Spark: each Han
character alone, other letters and digits in lower-cased runs.
"""

from __future__ import annotations

from shopflow.plans.orders_sql import ORDERS, SALE_ROWS


def _tokens(text: str) -> str:
    spaced = f"regexp_replace({text}, '(\\p{{Han}})', ' \\1 ', 'g')"
    return f"list_transform(regexp_extract_all({spaced}, '[\\p{{L}}\\p{{N}}]+'), lambda t: lower(t))"


KEYWORD = "'Green Tea 耳机'"

DAY_MATCHES = (
    "WITH "
    + ORDERS
    + SALE_ROWS
    + f""",
kw AS (SELECT list_distinct({_tokens(KEYWORD)}) AS kw),
day AS (SELECT *, {_tokens("sku_name")} AS toks FROM sale_rows WHERE dt = DATE '2024-05-08'),
hits AS (SELECT day.* FROM day, kw WHERE len(list_intersect(day.toks, kw.kw)) > 0),
stats AS (SELECT count(*) AS docs, avg(len(toks)) AS avglen FROM day),
kwt AS (SELECT unnest(kw) AS token FROM kw),
dfreq AS (SELECT kwt.token, count(*) AS n FROM kwt JOIN day ON list_contains(day.toks, kwt.token) GROUP BY kwt.token),
contrib AS (
  SELECT day.order_detail_id, dfreq.token,
         len(list_filter(day.toks, lambda x: x = dfreq.token)) AS tf, len(day.toks) AS dl, dfreq.n
  FROM day JOIN dfreq ON list_contains(day.toks, dfreq.token)
),
scored AS (
  SELECT order_detail_id,
         round(sum(ln(1 + (stats.docs - n + 0.5) / (n + 0.5)) * tf * 2.2
                   / (tf + 1.2 * (0.25 + 0.75 * dl / stats.avglen))), 6) AS score
  FROM contrib, stats GROUP BY order_detail_id
),
ranked AS (SELECT *, row_number() OVER (ORDER BY score DESC, order_detail_id) AS rank FROM scored)"""
)


def _shares(n: str, young: str, old: str, male: str) -> str:
    t = f"nullif({n}, 0)"
    y = f"floor(({young} * 2000 + {t}) / (2 * {t}))"
    o = f"floor(({old} * 2000 + {t}) / (2 * {t}))"
    m = f"floor({male} * 1000 / {t})"
    return (
        f"CAST({y} / 10.0 AS DOUBLE) AS under_20, CAST((1000 - {y} - {o}) / 10.0 AS DOUBLE) AS age_20_29, "
        f"CAST({o} / 10.0 AS DOUBLE) AS age_30_plus, CAST({m} / 10.0 AS DOUBLE) AS male, "
        f"CAST((1000 - {m}) / 10.0 AS DOUBLE) AS female"
    )


SALE_SEARCH_SQL = DAY_MATCHES + f""",
c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE user_age < 20) AS y, count(*) FILTER (WHERE user_age >= 30) AS o,
         count(*) FILTER (WHERE user_gender = 'M') AS m
  FROM hits
)
SELECT DATE '2024-05-08' AS dt, {KEYWORD} AS keyword, CAST(n AS BIGINT) AS total, {_shares("n", "y", "o", "m")} FROM c"""

SALE_RELEVANCE_RANK_SQL = DAY_MATCHES + """
SELECT order_detail_id, score, CAST(rank AS BIGINT) AS rank FROM ranked"""

SALE_PAGE_SQL = DAY_MATCHES + """
SELECT CAST(r.rank AS BIGINT) AS rank, d.order_detail_id, d.order_id, d.sku_name, d.sku_price, d.user_gender,
       d.user_age, d.dt
FROM ranked r JOIN day d USING (order_detail_id) WHERE r.rank BETWEEN 1 AND 10"""

SALE_TERMS_FACET_SQL = DAY_MATCHES + """,
ages AS (
  SELECT 'age' AS facet, row_number() OVER (ORDER BY count(*) DESC, user_age) AS rank,
         CAST(user_age AS VARCHAR) AS key, count(*) AS count
  FROM hits WHERE user_age IS NOT NULL GROUP BY user_age
),
genders AS (
  SELECT 'gender' AS facet, row_number() OVER (ORDER BY count(*) DESC, user_gender) AS rank,
         user_gender AS key, count(*) AS count
  FROM hits WHERE user_gender IS NOT NULL GROUP BY user_gender
)
SELECT facet, CAST(rank AS INTEGER) AS rank, key, CAST(count AS BIGINT) AS count FROM ages WHERE rank <= 100
UNION ALL
SELECT facet, CAST(rank AS INTEGER), key, CAST(count AS BIGINT) FROM genders WHERE rank <= 2"""

REQUEST_MATCHES = (
    "WITH "
    + ORDERS
    + SALE_ROWS
    + f""",
req AS (
  SELECT request_id, page_no, page_size,
         CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS day,
         coalesce(list_distinct({_tokens("keyword")}), []) AS kw
  FROM search_requests
),
ok AS (SELECT * FROM req WHERE day IS NOT NULL AND coalesce(page_no, 0) >= 1 AND coalesce(page_size, 0) >= 1),
rows_t AS (SELECT *, {_tokens("sku_name")} AS toks FROM sale_rows WHERE dt IN (SELECT day FROM ok)),
stats AS (SELECT dt, count(*) AS docs, avg(len(toks)) AS avglen FROM rows_t GROUP BY dt),
qt AS (SELECT DISTINCT request_id, day, unnest(kw) AS token FROM ok),
dfreq AS (
  SELECT t.dt, t.token, count(*) AS n
  FROM (SELECT DISTINCT day AS dt, token FROM qt) t JOIN rows_t r ON r.dt = t.dt AND list_contains(r.toks, t.token)
  GROUP BY t.dt, t.token
),
contrib AS (
  SELECT qt.request_id, r.order_detail_id, len(list_filter(r.toks, lambda x: x = qt.token)) AS tf, len(r.toks) AS dl,
         dfreq.n, stats.docs, stats.avglen
  FROM qt JOIN rows_t r ON r.dt = qt.day AND list_contains(r.toks, qt.token)
  JOIN dfreq ON dfreq.dt = qt.day AND dfreq.token = qt.token
  JOIN stats ON stats.dt = qt.day
),
scored AS (
  SELECT request_id, order_detail_id,
         round(sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avglen))), 6) AS score
  FROM contrib GROUP BY request_id, order_detail_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, order_detail_id) AS rank FROM scored
)"""
)

SEARCH_REQUEST_ANSWERS_SQL = REQUEST_MATCHES + f""",
c AS (
  SELECT s.request_id, count(*) AS n, count(*) FILTER (WHERE r.user_age < 20) AS y,
         count(*) FILTER (WHERE r.user_age >= 30) AS o, count(*) FILTER (WHERE r.user_gender = 'M') AS m
  FROM scored s JOIN rows_t r USING (order_detail_id) GROUP BY s.request_id
),
joined AS (
  SELECT req.request_id, ok.request_id IS NOT NULL AS valid, coalesce(c.n, 0) AS n, c.y, c.o, c.m,
         req.page_no, req.page_size
  FROM req LEFT JOIN ok USING (request_id) LEFT JOIN c ON c.request_id = req.request_id
),
answered AS (
  SELECT request_id, valid, CAST(n AS BIGINT) AS total, {_shares("n", "y", "o", "m")},
         CAST(greatest(0, least(page_size, n - (page_no - 1) * page_size)) AS BIGINT) AS page_rows
  FROM joined
)
SELECT request_id, CASE WHEN valid THEN 'ok' ELSE 'invalid' END AS status,
       CASE WHEN valid THEN total END AS total, CASE WHEN valid THEN under_20 END AS under_20,
       CASE WHEN valid THEN age_20_29 END AS age_20_29, CASE WHEN valid THEN age_30_plus END AS age_30_plus,
       CASE WHEN valid THEN male END AS male, CASE WHEN valid THEN female END AS female,
       CASE WHEN valid THEN page_rows END AS page_rows
FROM answered"""

SEARCH_REQUEST_PAGES_SQL = REQUEST_MATCHES + """
SELECT r.request_id, CAST(r.rank AS BIGINT) AS rank, r.order_detail_id, r.score
FROM ranked r JOIN ok USING (request_id)
WHERE r.rank > (ok.page_no - 1) * ok.page_size AND r.rank <= ok.page_no * ok.page_size"""

DOC_KEYWORD = "'stouea thorat'"

FACETED_SEARCH_SQL = f"""WITH
kw AS (SELECT list_distinct({_tokens(DOC_KEYWORD)}) AS kw),
docs AS (SELECT doc_id, source, n_chars, {_tokens("text")} AS toks FROM documents WHERE lang = 'en'),
stats AS (SELECT count(*) AS docs, avg(len(toks)) AS avglen FROM docs),
hits AS (SELECT docs.* FROM docs, kw WHERE len(list_intersect(docs.toks, kw.kw)) > 0),
kwt AS (SELECT unnest(kw) AS token FROM kw),
dfreq AS (SELECT kwt.token, count(*) AS n FROM kwt JOIN docs ON list_contains(docs.toks, kwt.token) GROUP BY kwt.token),
contrib AS (
  SELECT docs.doc_id, len(list_filter(docs.toks, lambda x: x = dfreq.token)) AS tf, len(docs.toks) AS dl, dfreq.n
  FROM docs JOIN dfreq ON list_contains(docs.toks, dfreq.token)
),
scored AS (
  SELECT doc_id, round(sum(ln(1 + (stats.docs - n + 0.5) / (n + 0.5)) * tf * 2.2
                           / (tf + 1.2 * (0.25 + 0.75 * dl / stats.avglen))), 6) AS score
  FROM contrib, stats GROUP BY doc_id
),
facet AS (
  SELECT source, count(*) AS count FROM hits WHERE source IS NOT NULL GROUP BY source
  ORDER BY count DESC, source LIMIT 10
)
SELECT CAST((SELECT count(*) FROM hits) AS BIGINT) AS total,
       CAST((SELECT min(n_chars) FROM hits) AS BIGINT) AS min_chars,
       coalesce((SELECT list({{'source': source, 'count': CAST(count AS BIGINT)}} ORDER BY count DESC, source) FROM facet), [])
         AS facet,
       coalesce((SELECT list(doc_id ORDER BY score DESC, doc_id) FROM
                 (SELECT * FROM scored ORDER BY score DESC, doc_id LIMIT 10)), []) AS hits"""

STATEMENTS = {
    "sale_search": SALE_SEARCH_SQL,
    "sale_relevance_rank": SALE_RELEVANCE_RANK_SQL,
    "sale_page": SALE_PAGE_SQL,
    "sale_terms_facet": SALE_TERMS_FACET_SQL,
    "search_request_answers": SEARCH_REQUEST_ANSWERS_SQL,
    "search_request_pages": SEARCH_REQUEST_PAGES_SQL,
    "faceted_search": FACETED_SEARCH_SQL,
}
