"""The dashboard's headline figures for one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.plans import activity, orders

# Fixed ids and display names of the three headline figures, in dashboard order.
HEADLINES = (
    (1, "dau", "新增日活"),
    (2, "new_mid", "新增设备"),
    (3, "order_amount", "新增交易额"),
)


# Display titles and option names of the search report's shares, age first, then gender,
# each option with the share column that fills it.
SEARCH_STATS = (
    ("用户年龄占比", (("20岁以下", "under_20"), ("20岁到30岁", "age_20_29"), ("30岁及30岁以上", "age_30_plus"))),
    ("用户性别占比", (("男", "male"), ("女", "female"))),
)


def realtime_totals(spark: SparkSession, folder: str, date: str = activity.REPORT_DATE) -> DataFrame:
    """Active devices, new devices and order amount of ``date`` as three ordered rows.

    Each figure is a one-row aggregate; the three are stacked with a union.
    """
    figures = {
        "dau": activity.dau_total(spark, folder, date).select(F.col("dau").cast("double").alias("value")),
        "new_mid": activity.new_devices(spark, folder, date).select(F.col("new_mid").cast("double").alias("value")),
        "order_amount": orders.gmv_total(spark, folder, date).select(
            F.col("order_amount").cast("double").alias("value")
        ),
    }
    parts = [
        figures[key].select(F.lit(pos).alias("pos"), F.lit(key).alias("id"), F.lit(name).alias("name"), "value")
        for pos, key, name in HEADLINES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def hour_comparison_maps(spark: SparkSession, folder: str, metric: str = "dau", date: str = activity.REPORT_DATE) -> DataFrame:
    """The comparison chart's payload: one row with ``yesterday`` and ``today`` maps from hour to value.

    ``metric`` is ``dau`` (first-launch devices) or ``order_amount``; any
    other name is rejected rather than silently answered with order value.
    Hours without a value are absent from the maps, as the chart fills them.
    """
    if metric == "dau":
        hours = activity.dau_hour_comparison(spark, folder, date)
    elif metric == "order_amount":
        hours = orders.gmv_hour_comparison(spark, folder, date)
    else:
        raise ValueError(f"unknown metric {metric!r}; use 'dau' or 'order_amount'")

    def as_map(col: str):
        entries = F.collect_list(F.when(F.col(col) != 0, F.struct(F.col("hour"), F.col(col).cast("double"))))
        return F.map_from_entries(F.array_sort(entries)).alias(col)

    return hours.agg(as_map("yesterday"), as_map("today")).select(
        F.lit(date).cast("date").alias("dt"), F.lit(metric).alias("metric"), "yesterday", "today"
    )


def sale_search_report(
    spark: SparkSession,
    folder: str,
    date: str = activity.REPORT_DATE,
    keyword: str = "Green Tea 耳机",
    page_no: int = 1,
    page_size: int = 10,
) -> DataFrame:
    """The search answer as the dashboard receives it: one JSON text with total, stat and detail.

    ``stat`` lists the age bands, then the genders, each as a title with
    name/value options; ``detail`` is the requested page in rank order.
    """
    from shopflow.plans import search

    shares = search.sale_search(spark, folder, date, keyword)
    page = search.sale_page(spark, folder, date, keyword, page_no, page_size)
    detail = page.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", F.struct(*[c for c in page.columns if c != "rank"]).alias("row")))),
            lambda e: e["row"],
        ).alias("detail")
    )

    stat = F.array(
        *[
            F.struct(
                F.lit(title).alias("title"),
                F.array(*[F.struct(F.lit(name).alias("name"), F.col(col).alias("value")) for name, col in options]).alias(
                    "options"
                ),
            )
            for title, options in SEARCH_STATS
        ]
    )
    body = F.struct(F.col("total"), stat.alias("stat"), detail.scalar().alias("detail"))
    return shares.select("dt", "keyword", F.to_json(body).alias("report"))
