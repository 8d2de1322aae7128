"""The sale-detail wide table: orders joined to their lines and buyers.

All joins are equi-joins on order id or user id; the stream join adds a
time-range condition on the two ingest times.  Order ids and user ids are
long-tailed but not hot enough to need salting; adaptive execution splits
any skewed shuffle partition at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.timefields import days_div_365

MONEY = "decimal(18,2)"
AMOUNT_SUM = "decimal(28,2)"
JOIN_TTL_SECONDS = 100

SALE_COLUMNS = (
    "order_detail_id",
    "order_id",
    "order_status",
    "create_time",
    "user_id",
    "sku_id",
    "sku_name",
    "sku_price",
    "user_gender",
    "user_age",
    "user_level",
    "dt",
)


def order_line_full_outer(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders paired with their lines, keeping lone orders and lone lines.

    Columns ``order_id, line_id, line_order_id, order_status, sku_id`` plus the
    fields the sale-detail shape needs (prefixed ``o_`` and ``l_``).
    """
    o = orders.select(
        F.col("id").alias("order_id"),
        F.col("order_status"),
        F.col("create_time").alias("o_create_time"),
        F.col("user_id").alias("o_user_id"),
        F.col("create_date").alias("o_create_date"),
        F.col("ingest_ts").alias("o_ingest_ts"),
    )
    ln = lines.select(
        F.col("id").alias("line_id"),
        F.col("order_id").alias("line_order_id"),
        F.col("sku_id"),
        F.col("sku_name").alias("l_sku_name"),
        F.col("order_price").alias("l_order_price"),
        F.col("ingest_ts").alias("l_ingest_ts"),
    )
    return o.join(ln, o["order_id"] == ln["line_order_id"], "full_outer")


def order_line_pairs_view(pairs: DataFrame) -> DataFrame:
    """The published columns of the full outer pairing."""
    return pairs.select("order_id", "line_id", "line_order_id", "order_status", "sku_id")


def interval_pairs(orders: DataFrame, lines: DataFrame, ttl_seconds: int = JOIN_TTL_SECONDS) -> DataFrame:
    """Order and line pairs whose ingest times lie within ``ttl`` of each other, edges included.

    Carries the order and line fields the sale row needs, so shaping the
    pairs needs no further join.
    """
    o = orders.select(
        F.col("id").alias("order_id"),
        F.col("ingest_ts").alias("order_ingest_ts"),
        "order_status",
        "create_time",
        "user_id",
        F.col("create_date").alias("dt"),
    )
    ln = lines.select(
        F.col("id").alias("line_id"),
        F.col("order_id").alias("line_order_id"),
        F.col("ingest_ts").alias("line_ingest_ts"),
        "sku_id",
        "sku_name",
        F.col("order_price").alias("sku_price"),
    )
    ttl = F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    cond = (
        (o["order_id"] == ln["line_order_id"])
        & (ln["line_ingest_ts"] >= o["order_ingest_ts"] - ttl)
        & (ln["line_ingest_ts"] <= o["order_ingest_ts"] + ttl)
    )
    return o.join(ln, cond, "inner").drop("line_order_id")


def order_line_interval_join(orders: DataFrame, lines: DataFrame, ttl_seconds: int = JOIN_TTL_SECONDS) -> DataFrame:
    """The published columns of the interval join: ``order_id, line_id`` and both ingest times."""
    pairs = interval_pairs(orders, lines, ttl_seconds)
    return pairs.select("order_id", "line_id", "order_ingest_ts", "line_ingest_ts")


def orders_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with at least one line, as a semi join: ``id, create_date, total_amount``."""
    keys = lines.select(F.col("order_id").alias("id"))
    return orders.join(keys, "id", "left_semi").select("id", "create_date", "total_amount")


def sale_detail_project(pairs: DataFrame) -> DataFrame:
    """Shape full-outer pairs into sale rows; a missing line gives price 0.00."""
    price = F.when(F.col("line_id").isNull(), F.lit(0).cast(MONEY)).otherwise(F.col("l_order_price"))
    return pairs.select(
        F.col("line_id").alias("order_detail_id"),
        F.coalesce(F.col("order_id"), F.col("line_order_id")).alias("order_id"),
        "order_status",
        F.col("o_create_time").alias("create_time"),
        F.col("o_user_id").alias("user_id"),
        "sku_id",
        F.col("l_sku_name").alias("sku_name"),
        price.cast(MONEY).alias("sku_price"),
        F.col("o_create_date").alias("dt"),
    )


def latest_user_state(changes: DataFrame) -> DataFrame:
    """Per user id the change with the largest ``(entry_id, pos)``, whole row, no mixing."""
    payload = F.struct("login_name", "nick_name", "user_level", "birthday", "gender", "change_time")
    latest = changes.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(payload, F.struct("entry_id", "pos")).alias("_s")
    )
    return latest.select(
        "id",
        "_s.login_name",
        "_s.nick_name",
        "_s.user_level",
        "_s.birthday",
        "_s.gender",
        "_s.change_time",
    )


def resolve_users(state: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each user's attributes: the streamed state if present, else the snapshot, never mixed.

    Whole-row structs are coalesced, so a NULL in the stream row is kept.
    """
    s = state.select(
        "id",
        F.struct(
            "gender",
            "user_level",
            F.try_to_date(F.col("birthday"), "yyyy-MM-dd").alias("birthday"),
        ).alias("_s"),
    )
    snap = snapshot.select(
        F.col("id").cast("string").alias("id"),
        F.struct("gender", "user_level", F.col("birthday").cast("date").alias("birthday")).alias("_p"),
    )
    both = s.join(snap, "id", "full_outer")
    pick = F.coalesce(F.col("_s"), F.col("_p"))
    return both.select(
        "id",
        pick["gender"].alias("gender"),
        pick["user_level"].alias("user_level"),
        pick["birthday"].alias("birthday"),
        F.when(F.col("_s").isNotNull(), F.lit("stream")).otherwise(F.lit("snapshot")).alias("source"),
    )


def enrich_users(sales: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    """Add ``user_gender, user_level, user_age`` from the user dimension; unknown buyers keep the sale.

    ``as_of`` is a date text; when None the sale's own ``dt`` is used.
    """
    u = users.select(
        F.col("id").alias("_uid"),
        F.col("gender").alias("user_gender"),
        F.col("user_level"),
        F.col("birthday").alias("_birthday"),
    )
    joined = sales.join(u, sales["user_id"] == u["_uid"], "left")
    ref = F.col("dt") if as_of is None else F.lit(as_of).cast("date")
    return joined.withColumn("user_age", days_div_365(F.col("_birthday"), ref)).select(*SALE_COLUMNS)


def user_versions(changes: DataFrame) -> DataFrame:
    """Validity intervals of each user's state from the change feed.

    For every distinct change time of a user the state in force is the change
    with the largest ``(entry_id, pos)`` among those at or before that time; it
    holds until the user's next change time.  Output ``_uid, valid_from,
    valid_to, _c`` with ``valid_to`` NULL for the current state.  The window is
    per user and a user's changes are few, so no window group grows with the
    sales.
    """
    ch = changes.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_uid"),
        "change_time",
        F.struct(
            "entry_id",
            "pos",
            F.struct(
                "gender",
                "user_level",
                F.try_to_date(F.col("birthday"), "yyyy-MM-dd").alias("birthday"),
            ).alias("state"),
        ).alias("_k"),
    )
    upto = Window.partitionBy("_uid").orderBy("change_time").rangeBetween(Window.unboundedPreceding, 0)
    in_force = ch.withColumn("_k", F.max("_k").over(upto)).groupBy("_uid", "change_time").agg(
        F.max("_k").alias("_k")
    )
    nxt = Window.partitionBy("_uid").orderBy("change_time")
    return in_force.select(
        "_uid",
        F.col("change_time").alias("valid_from"),
        F.lead("change_time").over(nxt).alias("valid_to"),
        F.col("_k.state").alias("_c"),
    )


def user_state_as_of(pairs: DataFrame, changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Buyer attributes at each row's ``join_ts``: the state in force then, else the snapshot.

    ``pairs`` needs ``user_id`` and ``join_ts``; each row matches at most one
    validity interval, so the join adds no rows.  Adds ``user_gender,
    user_level, birthday``.
    """
    iv = user_versions(changes)
    cond = (
        (pairs["user_id"] == iv["_uid"])
        & (iv["valid_from"] <= pairs["join_ts"])
        & (iv["valid_to"].isNull() | (pairs["join_ts"] < iv["valid_to"]))
    )
    with_state = pairs.join(iv, cond, "left").drop("_uid", "valid_from", "valid_to")
    snap = snapshot.select(
        F.col("id").cast("string").alias("_sid"),
        F.struct("gender", "user_level", F.col("birthday").cast("date").alias("birthday")).alias("_p"),
    )
    with_snap = with_state.join(snap, with_state["user_id"] == snap["_sid"], "left").drop("_sid")
    pick = F.coalesce(F.col("_c"), F.col("_p"))
    return with_snap.withColumns(
        {
            "user_gender": pick["gender"],
            "user_level": pick["user_level"],
            "birthday": pick["birthday"],
        }
    ).drop("_c", "_p")


def sale_detail_rows(
    orders: DataFrame,
    lines: DataFrame,
    changes: DataFrame,
    snapshot: DataFrame,
    ttl_seconds: int = JOIN_TTL_SECONDS,
) -> DataFrame:
    """The sale-detail wide table over whole inputs, as the streaming job builds it.

    Pairs of the interval join are shaped as sale rows; buyer attributes are
    the user's state at the later ingest time of the pair; age is taken at
    the sale's ``dt``.
    """
    pairs = interval_pairs(orders, lines, ttl_seconds).select(
        F.col("line_id").alias("order_detail_id"),
        "order_id",
        "order_status",
        "create_time",
        "user_id",
        "sku_id",
        "sku_name",
        "sku_price",
        "dt",
        F.greatest("order_ingest_ts", "line_ingest_ts").alias("join_ts"),
    )
    out = user_state_as_of(pairs, changes, snapshot)
    return out.withColumn("user_age", days_div_365(F.col("birthday"), F.col("dt"))).select(*SALE_COLUMNS)


def buyer_demographics(sales: DataFrame) -> DataFrame:
    """Sale rows per day, gender and age band: distinct buyers, lines and amount."""
    gender = F.when(F.col("user_gender").isin("M", "F"), F.col("user_gender")).otherwise(F.lit("unknown"))
    age = F.col("user_age")
    band = (
        F.when(age.isNull(), F.lit("unknown"))
        .when(age < 20, F.lit("under_20"))
        .when(age < 30, F.lit("20_29"))
        .otherwise(F.lit("30_plus"))
    )
    grouped = sales.select("dt", gender.alias("gender"), band.alias("age_band"), "user_id", "sku_price")
    return grouped.groupBy("dt", "gender", "age_band").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count("*").alias("lines"),
        F.sum("sku_price").cast(AMOUNT_SUM).alias("amount"),
    )
