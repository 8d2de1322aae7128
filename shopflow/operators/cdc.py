"""The shop database's change feed: routing, flattening and typed rows.

An entry carries ``rows``, each with a before- and after-image given as an
array of ``(name, value, is_null, updated)`` columns.  A *change row* is one
element of ``rows`` of a ROWDATA entry of schema ``shopdb``; its position
``pos`` extends the entry id into a feed order.  Redelivered entries repeat
whole rows with the same ``entry_id``; keyed reductions by
``(entry_id, pos)`` are therefore unaffected by them, and counting
operators remove the copies after narrowing the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import mask_phone

SHOP_SCHEMA = "shopdb"
ROWDATA = "ROWDATA"

ORDER_TABLE = "order_info"
LINE_TABLE = "order_detail"
USER_TABLE = "user_info"

# Subscribed (table, operation) pairs and the topic each goes to.
SUBSCRIPTIONS = (
    (ORDER_TABLE, "INSERT", "order_info"),
    (LINE_TABLE, "INSERT", "order_detail"),
    (USER_TABLE, "INSERT", "user_info"),
    (USER_TABLE, "UPDATE", "user_info"),
)

ORDER_FIELDS = (
    "id",
    "user_id",
    "province_id",
    "consignee",
    "consignee_tel",
    "order_status",
    "payment_way",
    "delivery_address",
    "create_time",
    "total_amount",
)
LINE_FIELDS = ("id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num")
USER_FIELDS = ("id", "login_name", "nick_name", "user_level", "birthday", "gender")

MONEY = "decimal(18,2)"


def image_value(image: Column, name: str) -> Column:
    """Column ``name`` of a row image as text; NULL when flagged null or absent."""
    cell = F.try_element_at(F.filter(image, lambda c: c["name"] == F.lit(name)), F.lit(1))
    return F.when(~F.coalesce(cell["is_null"], F.lit(False)), cell["value"])


def image_json(image: Column) -> Column:
    """A row image as one JSON object of text values (JSON null where flagged null)."""
    entries = F.transform(
        image,
        lambda c: F.struct(c["name"].alias("key"), F.when(~c["is_null"], c["value"]).alias("value")),
    )
    return F.to_json(F.map_from_entries(entries))


def shop_entries(entries: DataFrame, tables=None, ops=None) -> DataFrame:
    """ROWDATA entries of the shop schema, optionally limited to tables and operations.

    The predicates are plain column comparisons, so they reach the Parquet scan.
    """
    cond = (F.col("entry_type") == F.lit(ROWDATA)) & (F.col("schema_name") == F.lit(SHOP_SCHEMA))
    if tables:
        cond = cond & F.col("table_name").isin(list(tables))
    if ops:
        cond = cond & F.col("event_type").isin(list(ops))
    return entries.where(cond)


def change_rows(entries: DataFrame, tables=None, ops=None) -> DataFrame:
    """One row per change row: ``entry_id, pos, table_name, op, change_time, before, after``."""
    kept = shop_entries(entries, tables, ops).select(
        "entry_id",
        "table_name",
        F.col("event_type").alias("op"),
        F.col("execute_time").alias("change_time"),
        F.posexplode("rows").alias("pos", "row"),
    )
    return kept.select(
        "entry_id",
        F.col("pos").cast("int").alias("pos"),
        "table_name",
        "op",
        "change_time",
        F.col("row.before").alias("before"),
        F.col("row.after").alias("after"),
    )


def route_and_flatten(entries: DataFrame) -> DataFrame:
    """Subscribed change rows as messages: ``entry_id, pos, topic, ingest_ts, value``.

    Inserts of orders and order lines and inserts and updates of users are
    kept; every other entry is dropped.  ``value`` is the after-image as JSON.
    """
    topic = None
    for table, op, name in SUBSCRIPTIONS:
        cond = (F.col("table_name") == F.lit(table)) & (F.col("op") == F.lit(op))
        topic = F.when(cond, F.lit(name)) if topic is None else topic.when(cond, F.lit(name))
    tables = sorted({t for t, _o, _n in SUBSCRIPTIONS})
    ops = sorted({o for _t, o, _n in SUBSCRIPTIONS})
    rows = change_rows(entries, tables, ops).withColumn("topic", topic).where(F.col("topic").isNotNull())
    out = rows.select(
        "entry_id",
        "pos",
        "topic",
        F.col("change_time").alias("ingest_ts"),
        image_json(F.col("after")).alias("value"),
    )
    return out.distinct()


def latest_by_id(rows: DataFrame) -> DataFrame:
    """Per ``id`` the row with the largest ``(entry_id, pos)``; copies of an entry tie harmlessly."""
    payload = [c for c in rows.columns if c != "id"]
    best = F.max_by(F.struct(*payload), F.struct("entry_id", "pos")).alias("_best")
    return rows.groupBy("id").agg(best).select("id", "_best.*")


def order_images(entries: DataFrame, fields=ORDER_FIELDS) -> DataFrame:
    """After-images of order inserts, phone masked: ``entry_id, pos, change_time, <fields>``."""
    rows = change_rows(entries, [ORDER_TABLE], ["INSERT"])
    cols = []
    for f in fields:
        value = image_value(F.col("after"), f)
        cols.append((mask_phone(value) if f == "consignee_tel" else value).alias(f))
    return rows.select("entry_id", "pos", "change_time", *cols)


def shape_orders(images: DataFrame, keep=()) -> DataFrame:
    """Type order images (phone already masked): the published order columns, then those in ``keep``.

    Images read with fewer fields give the columns that these fields allow.
    """
    create_time = F.col("create_time")
    day_part = F.split_part(create_time, F.lit(" "), F.lit(1))
    time_part = F.split_part(create_time, F.lit(" "), F.lit(2))
    typed = {"total_amount": F.col("total_amount").try_cast(MONEY).alias("total_amount")}
    dated = [
        F.try_to_date(day_part, "yyyy-MM-dd").alias("create_date"),
        F.when(time_part != F.lit(""), F.substring(time_part, 1, 2)).alias("create_hour"),
    ]
    return images.select(
        *[typed.get(f, F.col(f)) for f in ORDER_FIELDS if f in images.columns],
        *(dated if "create_time" in images.columns else []),
        F.col("change_time").alias("ingest_ts"),
        *keep,
    )


def parse_orders(entries: DataFrame, fields=ORDER_FIELDS) -> DataFrame:
    """Typed orders, one per id: the insert with the largest ``(entry_id, pos)`` wins.

    Only ``fields`` (which hold ``id``) are read and shuffled.  The phone is masked
    before the reduction, so no unmasked value crosses the shuffle.
    """
    return shape_orders(latest_by_id(order_images(entries, fields)))


def order_table_rows(images: DataFrame) -> DataFrame:
    """Typed orders of :func:`order_images`, one per id, with ``_entry_id, _pos`` of the deciding insert for later merges."""
    return shape_orders(latest_by_id(images), [F.col("entry_id").alias("_entry_id"), F.col("pos").alias("_pos")])


def line_images(entries: DataFrame, fields=LINE_FIELDS) -> DataFrame:
    rows = change_rows(entries, [LINE_TABLE], ["INSERT"])
    return rows.select("entry_id", "pos", "change_time", *[image_value(F.col("after"), f).alias(f) for f in fields])


def shape_lines(images: DataFrame) -> DataFrame:
    typed = {
        "order_price": F.col("order_price").try_cast(MONEY).alias("order_price"),
        "sku_num": F.col("sku_num").try_cast("int").alias("sku_num"),
    }
    columns = [typed.get(f, F.col(f)) for f in LINE_FIELDS if f in images.columns]
    return images.select(*columns, F.col("change_time").alias("ingest_ts"))


def parse_order_lines(entries: DataFrame, fields=LINE_FIELDS) -> DataFrame:
    """Typed order lines with ``fields``, one per line id, the insert with the largest ``(entry_id, pos)`` winning."""
    return shape_lines(latest_by_id(line_images(entries, fields)))


def parse_user_changes(entries: DataFrame) -> DataFrame:
    """User inserts and updates, one row per change row in feed order (nothing merged)."""
    rows = change_rows(entries, [USER_TABLE], ["INSERT", "UPDATE"])
    out = rows.select(
        "entry_id",
        "pos",
        *[image_value(F.col("after"), f).alias(f) for f in USER_FIELDS],
        "op",
        "change_time",
    )
    return out.distinct()


PAYMENT_TABLE = "payment_info"
PAYMENT_FIELDS = ("id", "order_id", "total_amount", "payment_time")


def payment_images(entries: DataFrame) -> DataFrame:
    """After-images of payments: ``entry_id, pos, change_time, id, order_id, total_amount, payment_time``."""
    rows = change_rows(entries, [PAYMENT_TABLE], ["INSERT"])
    return rows.select("entry_id", "pos", "change_time", *[image_value(F.col("after"), f).alias(f) for f in PAYMENT_FIELDS])


STATE_FIELDS = ("user_id", "order_status", "operate_time", "province_id", "total_amount")


def order_changes(entries: DataFrame) -> DataFrame:
    """Inserts, updates and deletes of orders as ``id, last, applied``.

    ``last`` is the change, led by its feed position; ``applied`` lists that position.
    """
    rows = change_rows(entries, [ORDER_TABLE], ["INSERT", "UPDATE", "DELETE"])
    image = F.when(F.col("op") == F.lit("DELETE"), F.col("before")).otherwise(F.col("after"))
    fields = [image_value(F.col("after"), f).alias(f) for f in STATE_FIELDS]
    return rows.select(
        image_value(image, "id").alias("id"),
        F.struct("entry_id", "pos", "op", "change_time", *fields).alias("last"),
        F.array(F.struct("entry_id", "pos")).alias("applied"),
    )


def merge_order_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Per ``id`` (and ``keys``) the last change and the positions of all, each once.

    An order has a handful of changes, so the positions stay few; they tell a
    redelivered change from a new one in whatever batch it comes.
    """
    return changes.groupBy("id", *keys).agg(
        F.max("last").alias("last"), F.array_distinct(F.flatten(F.collect_set("applied"))).alias("applied")
    )


def current_orders(merged: DataFrame) -> DataFrame:
    """Orders of :func:`merge_order_changes` whose last change is not a delete; ``changes`` counts them."""
    return merged.where(F.col("last.op") != F.lit("DELETE")).select(
        "id",
        "last.user_id",
        "last.order_status",
        "last.operate_time",
        "last.province_id",
        F.col("last.total_amount").try_cast(MONEY).alias("total_amount"),
        F.size("applied").cast("long").alias("changes"),
        F.col("last.change_time").alias("last_change_time"),
    )


def order_current_state(entries: DataFrame) -> DataFrame:
    """Current orders after applying inserts, updates and deletes in feed order."""
    return current_orders(merge_order_changes(order_changes(entries)))


def order_rejects(images: DataFrame) -> DataFrame:
    """Order inserts with a value that cannot be read: ``entry_id, pos, reason``.

    Only those without an id are kept out of the order table; the others are
    there with a null in place of the value.
    """
    day = F.try_to_date(F.split_part("create_time", F.lit(" "), F.lit(1)), "yyyy-MM-dd")
    reason = (
        F.when(F.col("id").isNull(), "no_id")
        .when(F.col("create_time").isNotNull() & day.isNull(), "bad_create_time")
        .when(F.col("total_amount").isNotNull() & F.col("total_amount").try_cast(MONEY).isNull(), "bad_amount")
    )
    return images.select("entry_id", "pos", reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()
