"""How rows of the shop database changed over time, read from its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators import cdc

USER_COLUMNS = ("login_name", "nick_name", "user_level", "birthday", "gender")
REACHED = {"paid": "PAID", "shipped": "SHIPPED", "cancelled": "CANCELLED"}


def user_history(entries: DataFrame, snapshot: DataFrame, snapshot_time: str) -> DataFrame:
    """Every state of every user with the time it held: ``id, valid_from, valid_to`` and the attributes.

    States follow the feed.  One ends at the earliest start among the later ones, as commit times may run
    backwards; a state that none of its time is left to is dropped.  A delete ends the state before it.
    """
    changes = cdc.change_rows(entries, [cdc.USER_TABLE], ["INSERT", "UPDATE", "DELETE"])
    deleted = F.col("op") == F.lit("DELETE")
    values = {name: cdc.image_value(F.col("after"), name) for name in USER_COLUMNS}
    values["birthday"] = F.try_to_date(F.when(values["birthday"].rlike(r"^\d{4}-\d{2}-\d{2}$"), values["birthday"]), "yyyy-MM-dd")
    states = changes.select(
        cdc.image_value(F.when(deleted, F.col("before")).otherwise(F.col("after")), "id").alias("id"),
        "entry_id",
        "pos",
        F.col("change_time").alias("valid_from"),
        deleted.alias("deleted"),
        *(value.alias(name) for name, value in values.items()),
    )
    first = snapshot.select(
        F.col("id").cast("string").alias("id"),
        F.lit(snapshot_time).cast("timestamp").alias("valid_from"),
        F.lit(False).alias("deleted"),
        *USER_COLUMNS,
    )
    # Without a feed position the snapshot comes first.
    states = states.distinct().unionByName(first, allowMissingColumns=True).where("id is not null")
    later = Window.partitionBy("id").orderBy("entry_id", "pos").rowsBetween(1, Window.unboundedFollowing)
    states = states.withColumn("valid_to", F.min("valid_from").over(later))
    held = states.where(~F.col("deleted") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    return held.select("id", "valid_from", "valid_to", *USER_COLUMNS)


def lower_medians(values: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys`` the value at half the count, rounded up, in ascending order: ``keys, median``.

    Equal values are counted before they are shuffled, and the counts are summed in order, so no group is held whole.
    """
    counts = values.where("value is not null").groupBy(*keys, "value").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("value"))
    total = F.sum("n").over(Window.partitionBy(*keys))
    placed = counts.select(*keys, "value", upto.alias("upto"), total.alias("total"))
    return placed.where(F.col("upto") * 2 >= F.col("total")).groupBy(*keys).agg(F.min("value").alias("median"))


def order_fulfilment(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Per creation day: orders, how many were ever paid, shipped or cancelled, and the median seconds to payment and shipping."""
    changes = cdc.change_rows(entries, [cdc.ORDER_TABLE], ["INSERT", "UPDATE"])
    changes = changes.select(
        cdc.image_value(F.col("after"), "id").alias("id"), cdc.image_value(F.col("after"), "order_status").alias("status"), "change_time"
    )
    times = [F.min(F.when(F.col("status") == status, F.col("change_time"))).alias(name) for name, status in REACHED.items()]
    reached = changes.where(F.col("status").isin(*REACHED.values())).groupBy("id").agg(*times)
    created = F.try_to_timestamp("create_time", F.lit("yyyy-MM-dd HH:mm:ss"))
    dated = orders.where("create_date is not null").select("id", "create_date", created.alias("created")).join(reached, "id", "left")
    seconds = lambda start, end: F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000)
    taken = dated.select(
        "create_date",
        F.explode(
            F.array(
                F.struct(F.lit("pay_seconds").alias("part"), seconds("created", "paid").alias("value")),
                F.struct(F.lit("ship_seconds").alias("part"), seconds("paid", "shipped").alias("value")),
            )
        ).alias("taken"),
    )
    medians = lower_medians(taken.select("create_date", "taken.*"), "create_date", "part")
    medians = medians.groupBy("create_date").pivot("part", ["pay_seconds", "ship_seconds"]).agg(F.first("median"))
    counts = dated.groupBy("create_date").agg(F.count("*").alias("orders"), *(F.count(name).alias(name) for name in REACHED))
    return counts.join(medians, "create_date", "left").select("create_date", "orders", *REACHED, "pay_seconds", "ship_seconds")


def order_backlog(entries: DataFrame) -> DataFrame:
    """Orders and amount standing in each status at the end of every day: ``dt, order_status, orders, order_amount``.

    A day knows the changes committed before its end; of those to one order the last in the feed decides.
    Only the days on which an order's state changes are shuffled, as a plus for its new status
    and a minus for the old one, and running sums of these fill the days between.
    """
    changes = cdc.order_changes(entries).where("last.change_time is not null")
    changes = changes.select("id", "last", F.to_date("last.change_time").alias("dt"))
    daily = changes.groupBy("id", "dt").agg(F.max("last").alias("last"))
    by_day = Window.partitionBy("id").orderBy("dt")
    amount = F.coalesce(F.col("state.total_amount").try_cast(cdc.MONEY), F.lit(0))
    states = daily.select("dt", F.max("last").over(by_day).alias("state"), F.lead("dt").over(by_day).alias("until"))
    states = states.where(F.col("state.op") != "DELETE").select("dt", "until", "state.order_status", amount.alias("amount"))
    moves = F.array(F.struct("dt", F.lit(1).alias("n"), "amount"), F.struct(F.col("until").alias("dt"), F.lit(-1).alias("n"), (-F.col("amount")).alias("amount")))
    moves = states.select("order_status", F.inline(moves)).where("dt is not null")
    moves = moves.groupBy("order_status", "dt").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    by_status = Window.partitionBy("order_status").orderBy("dt")
    last_day = changes.agg(F.max("dt")).scalar()
    standing = moves.select(
        "order_status",
        F.sum("n").over(by_status).alias("orders"),
        F.sum("amount").over(by_status).cast("decimal(28,2)").alias("order_amount"),
        F.sequence("dt", F.coalesce(F.date_sub(F.lead("dt").over(by_status), 1), last_day)).alias("days"),
    )
    return standing.where("orders > 0").select(F.explode("days").alias("dt"), "order_status", "orders", "order_amount")


def feed_breaks(entries: DataFrame) -> DataFrame:
    """Changes that do not follow from the last known state of their row.

    Returns ``entry_id, row_no, table_name, id, previous_entry_id, reason, differing``.  The reason is ``exists``
    for an insert of a row that is there, ``deleted`` for a change of one that is not, and ``differs`` where
    the image before the change is not the one after the previous change; ``differing`` lists those columns.
    """
    cells = lambda image: F.transform(F.coalesce(image, F.array()), lambda c: F.struct(c["name"].alias("name"), F.when(~F.coalesce(c["is_null"], F.lit(False)), c["value"]).alias("value")))
    image = F.when(F.col("op") == "INSERT", F.col("after")).otherwise(F.col("before"))
    changes = cdc.change_rows(entries, ops=["INSERT", "UPDATE", "DELETE"]).select(
        "entry_id", "pos", "table_name", "op", cdc.image_value(image, "id").alias("id"), cells(F.col("before")).alias("before"), cells(F.col("after")).alias("after")
    )
    in_order = Window.partitionBy("table_name", "id").orderBy("entry_id", "pos")
    changes = changes.where("id is not null and table_name is not null")
    changes = changes.withColumn("previous", F.lag(F.struct("entry_id", "pos", "op", "after")).over(in_order))
    # A redelivered change directly follows its first copy, whose own predecessor is the true one.
    copy = (F.col("previous.entry_id") == F.col("entry_id")) & (F.col("previous.pos") == F.col("pos"))
    inserted, gone = F.col("op") == "INSERT", F.col("previous.op") == "DELETE"
    unlike = F.array_union(F.array_except("before", "previous.after"), F.array_except("previous.after", "before"))
    differing = F.array_sort(F.array_distinct(F.transform(unlike, lambda c: c["name"])))
    reason = F.when(inserted & ~gone, "exists").when(~inserted & gone, "deleted").when(F.size("differing") > 0, "differs")
    found = changes.where(F.col("previous").isNotNull() & ~copy).withColumn("differing", differing).withColumn("reason", reason)
    return found.where("reason is not null").select(
        "entry_id",
        F.col("pos").alias("row_no"),
        "table_name",
        "id",
        F.col("previous.entry_id").alias("previous_entry_id"),
        "reason",
        F.when(F.col("reason") == "differs", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("differing"),
    )
