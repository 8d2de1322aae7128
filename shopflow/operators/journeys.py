"""What people do one after another: visits, the way to an order, and the channel that led there.

A single emulator device sends a tenth of all logs, and a few shared accounts
place a tenth of all orders.  No job here therefore sorts the whole record of a device or
account in one task: records are reduced within short spans of time first, and
only one row per span is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.timefields import MS_PER_HOUR, utc_date_of_ms
from shopflow.operators import logs

SESSION_GAP_MS = 30 * 60 * 1000
LOOKBACK_MS = 24 * MS_PER_HOUR
MINUTE_MS = 60 * 1000
AMOUNT_SUM = "decimal(28,2)"

LAUNCH, VIEW, CART, ORDER = STEPS = (1, 2, 3, 4)


def device_records(raw: DataFrame) -> DataFrame:
    """Launches and events of all devices from one parse: ``mid, uid, ts, launch, evid``, each message once."""
    launch = F.coalesce(F.col("_type") == F.lit(logs.STARTUP), F.lit(False)).alias("launch")
    found = logs.decoded_fields(raw, ("mid", "uid", "evid")).where(F.col("valid") & logs.has_device(F.col("mid")))
    return found.select("seq", "mid", "uid", "ts", launch, "evid").distinct().drop("seq")


def device_sessions(records: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Visits of each device: its records in time order, cut where more than ``gap_ms`` lie between two.

    Records of one span of ``gap_ms`` always belong together, so a session is a chain of spans.
    A span keeps a row per account, from which the session's accounts are counted.
    """
    span = F.floor(F.col("ts") / gap_ms).alias("span")
    named = lambda event: F.count_if(~F.col("launch") & (F.col("evid") == event))
    spans = records.groupBy("mid", span, "uid").agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.count_if("launch").alias("launches"),
        F.count_if(~F.col("launch")).alias("events"),
        named("clickItem").alias("item_clicks"),
        named("addCart").alias("cart_adds"),
        named("coupon").alias("coupons"),
    )
    edges = spans.groupBy("mid", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("mid").orderBy("span")
    before = F.lag("last").over(in_order)
    begins = edges.withColumn("begin", F.when(before.isNull() | (F.col("first") - before > gap_ms), F.col("first")))
    starts = begins.select("mid", "span", F.last("begin", ignorenulls=True).over(in_order).alias("session_start"))
    total = lambda name: F.sum(name).alias(name)
    sessions = spans.join(starts, ["mid", "span"]).groupBy("mid", "session_start").agg(
        F.max("last").alias("session_end"),
        total("launches"),
        total("events"),
        F.count_distinct("uid").alias("accounts"),
        total("item_clicks"),
        total("cart_adds"),
        total("coupons"),
    )
    day = utc_date_of_ms(F.col("session_start")).alias("log_date")
    return sessions.select("mid", "session_start", "session_end", day, "launches", "events", "accounts", "item_clicks", "cart_adds", "coupons")


def order_ms(create_time: Column) -> Column:
    """An order's creation time, read as UTC, in epoch milliseconds; null if it cannot be read."""
    return F.unix_millis(F.try_to_timestamp(create_time, F.lit("yyyy-MM-dd HH:mm:ss")))


def funnel_steps(records: DataFrame, orders: DataFrame) -> DataFrame:
    """The records that can take an account a step further: ``uid, ts, step``."""
    step = F.when(F.col("launch"), LAUNCH).when(F.col("evid") == "clickItem", VIEW).when(F.col("evid") == "addCart", CART)
    taken = records.select("uid", "ts", step.alias("step"))
    placed = orders.select(F.col("user_id").alias("uid"), order_ms(F.col("create_time")).alias("ts"), F.lit(ORDER).alias("step"))
    return taken.unionByName(placed).dropna()


def purchase_funnel(steps: DataFrame) -> DataFrame:
    """Accounts per UTC day that launch, then view, then fill the cart, then order: ``log_date, launched, viewed, carted, ordered``.

    For each minute it is worked out how far an account gets from each of the steps
    at which it may enter the minute; a day then follows these at most 1,440 answers in order.
    """
    steps = steps.distinct()
    reached = F.transform(F.sequence(F.lit(0), F.lit(len(STEPS))), lambda entered: entered.cast("int"))
    advance = lambda state, record: F.transform(state, lambda at: F.when(at == record["step"] - 1, record["step"]).otherwise(at))
    minute = F.floor(F.col("ts") / MINUTE_MS).alias("minute")
    minutes = steps.groupBy("uid", minute).agg(F.sort_array(F.collect_list(F.struct("ts", "step"))).alias("records"))
    minutes = minutes.select("uid", "minute", F.aggregate("records", reached, advance).alias("leads_to"))
    day = utc_date_of_ms(F.col("minute") * MINUTE_MS).alias("log_date")
    days = minutes.groupBy("uid", day).agg(F.sort_array(F.collect_list(F.struct("minute", "leads_to"))).alias("minutes"))
    last = F.aggregate("minutes", F.lit(0), lambda at, minute: F.get(minute["leads_to"], at))
    passed = days.select("log_date", last.alias("last")).where(F.col("last") > 0)
    names = ("launched", "viewed", "carted", "ordered")
    return passed.groupBy("log_date").agg(*(F.count_if(F.col("last") >= step).alias(name) for step, name in zip(STEPS, names)))


def last_before(orders: DataFrame, marks: DataFrame, lookback_ms: int) -> DataFrame:
    """Each order with the last mark of its account, at most ``lookback_ms`` before it: ``uid, order, mark``.

    ``orders`` has ``uid, ts, order`` and ``marks`` has ``uid, ts, mark``, where ``mark`` starts with ``ts, seq``: of marks at
    the same time the later message counts.  An order looks through its own hour and then at the last
    mark of each earlier hour.  Orders without a mark keep a null.
    """
    searching = (F.col("uid").isNotNull()) & F.col("ts").isNotNull()
    rows = orders.where(searching).unionByName(marks.where("uid is not null"), allowMissingColumns=True)
    rows = rows.withColumn("hour", F.floor(F.col("ts") / MS_PER_HOUR))
    within = Window.partitionBy("uid", "hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = rows.withColumn("near", F.max("mark").over(within)).where("order is not null")
    hours = rows.groupBy("uid", "hour").agg(F.max("mark").alias("latest"))
    earlier = Window.partitionBy("uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("uid", "hour", F.max("latest").over(earlier).alias("earlier"))
    found = near.join(hours, ["uid", "hour"]).withColumn("mark", F.coalesce("near", "earlier"))
    found = found.select("uid", "order", F.when(F.col("ts") - F.col("mark.ts") <= lookback_ms, F.col("mark")).alias("mark"))
    return found.unionByName(orders.where(~searching).select("uid", "order"), allowMissingColumns=True)


def channel_sales(orders: DataFrame, launches: DataFrame, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Orders, buyers and amount by creation day and the channel of the buyer's last launch before the order.

    A launch counts up to ``lookback_ms`` before the order.  Orders without a launch share the row without channel.
    """
    placed = orders.where("create_date is not null").select(
        F.col("user_id").alias("uid"), order_ms(F.col("create_time")).alias("ts"), F.struct("create_date", "total_amount").alias("order")
    )
    launched = launches.select("uid", "ts", F.struct("ts", "seq", "ch").alias("mark"))
    credited = last_before(placed, launched, lookback_ms).select("uid", "order.*", "mark.ch")
    amount = F.coalesce(F.sum("total_amount"), F.lit(0)).cast(AMOUNT_SUM).alias("order_amount")
    return credited.groupBy("create_date", "ch").agg(F.count("*").alias("orders"), F.count_distinct("uid").alias("buyers"), amount)


def coupon_payback(events: DataFrame, alerts: DataFrame, orders: DataFrame, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """What each day's coupon claims bring in orders, accounts caught in an alert of that day apart.

    An order is credited to its buyer's last claim, up to ``lookback_ms`` before it, whatever became of the order.
    """
    claims = events.where("evid = 'coupon' and uid is not null").select("uid", "ts", "seq", "log_date")
    caught = alerts.select("log_date", F.explode("uids").alias("uid")).distinct().withColumn("caught", F.lit(True))
    claims = claims.join(caught, ["log_date", "uid"], "left").withColumn("flagged", F.col("caught").isNotNull())
    placed = orders.select(F.col("user_id").alias("uid"), order_ms(F.col("create_time")).alias("ts"), F.struct("total_amount").alias("order"))
    marks = claims.select("uid", "ts", F.struct("ts", "seq", "log_date", "flagged").alias("mark"))
    credited = last_before(placed, marks, lookback_ms).where("mark is not null").select("uid", "order.*", "mark.log_date", "mark.flagged")
    sales = credited.groupBy("log_date", "flagged").agg(
        F.count("*").alias("orders"), F.count_distinct("uid").alias("buyers"), F.sum("total_amount").alias("amount")
    )
    counts = claims.groupBy("log_date", "flagged").agg(F.count("*").alias("claims"), F.count_distinct("uid").alias("accounts"))
    none = F.lit(0)
    return counts.join(sales, ["log_date", "flagged"], "left").select(
        "log_date",
        "flagged",
        "claims",
        "accounts",
        F.coalesce("orders", none).cast("long").alias("orders"),
        F.coalesce("buyers", none).cast("long").alias("buyers"),
        F.coalesce("amount", none).cast(AMOUNT_SUM).alias("order_amount"),
    )
