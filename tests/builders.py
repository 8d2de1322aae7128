"""Small input tables built by the tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

APP_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

COL = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("is_null", T.BooleanType()),
        T.StructField("updated", T.BooleanType()),
    ]
)
ROW = T.StructType([T.StructField("before", T.ArrayType(COL)), T.StructField("after", T.ArrayType(COL))])
CDC_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("execute_time", T.TimestampType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("rows", T.ArrayType(ROW)),
    ]
)

EPOCH = dt.datetime(1970, 1, 1)


def at(text: str) -> dt.datetime:
    """A naive UTC timestamp from 'yyyy-MM-dd HH:mm:ss[.fff]'."""
    return dt.datetime.fromisoformat(text)


def ms(ts: dt.datetime) -> int:
    return int((ts - EPOCH).total_seconds() * 1000)


def body(**fields) -> str:
    return json.dumps(fields, separators=(",", ":"))


def startup(mid, uid="1", **extra) -> str:
    return body(mid=mid, uid=uid, appid="app", area="a", os="ios", ch="c", type="startup", vs="1.0", ts=1, **extra)


def event(mid, evid, uid="1", itemid=1, **extra) -> str:
    return body(type="event", evid=evid, pgid=1, npgid=2, itemid=itemid, mid=mid, uid=uid, appid="app", **extra)


def logs_df(spark, rows):
    """``rows``: (seq, 'yyyy-MM-dd HH:mm:ss.fff', body)."""
    return spark.createDataFrame([(s, at(t), b) for s, t, b in rows], APP_LOG_SCHEMA)


def image(**cols):
    return [(k, "" if v is None else str(v), v is None, False) for k, v in cols.items()]


def entry(entry_id, when, table=None, op=None, rows=(), schema="shopdb", kind="ROWDATA"):
    """One change-feed entry; ``rows`` holds (before, after) images."""
    return (
        entry_id,
        "bin.000001",
        entry_id * 100,
        at(when),
        kind,
        schema if kind == "ROWDATA" else None,
        table,
        op,
        [(list(b), list(a)) for b, a in rows] if kind == "ROWDATA" else None,
    )


def insert(entry_id, when, table, *afters, schema="shopdb"):
    return entry(entry_id, when, table, "INSERT", [([], a) for a in afters], schema=schema)


def entries_df(spark, entries):
    return spark.createDataFrame(list(entries), CDC_SCHEMA)


def order_image(order_id, create_time, amount="10.00", tel="13800000000", user_id="1", province_id="1", status="CREATED"):
    return image(
        id=order_id,
        consignee="Li",
        consignee_tel=tel,
        total_amount=amount,
        order_status=status,
        user_id=user_id,
        payment_way="card",
        delivery_address="Road 1",
        create_time=create_time,
        province_id=province_id,
    )


def line_image(line_id, order_id, sku_name="Green Tea", price="5.00", num="1", sku_id="9"):
    return image(id=line_id, order_id=order_id, sku_id=sku_id, sku_name=sku_name, img_url="u", order_price=price, sku_num=num)


def user_image(user_id, gender="M", level="1", birthday="2000-01-01"):
    return image(id=user_id, login_name="l", nick_name="n", user_level=level, birthday=birthday, gender=gender)
