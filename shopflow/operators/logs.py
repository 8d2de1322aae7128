"""App log ingest: validity, stamping, routing, decoding and rejects.

A message is *valid* when its body, trimmed, is one JSON object.  The
collector's receive time replaces the client's ``ts``.  A message whose
``type`` is exactly ``startup`` is a startup log; every other valid message
is an event log.  Replayed messages repeat whole rows with the same ``seq``,
so removing duplicates after projecting to the needed fields is exact and
keeps the shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.jsonfields import field_text, is_json_object, stamped_json, with_body_variant
from shopflow.functions.timefields import epoch_ms, utc_date_of_ms, utc_hour_of_ms

STARTUP = "startup"
EVENT = "event"
STARTUP_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "vs")
EVENT_FIELDS = ("mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid")

REASON_NOT_JSON = "not_json"
REASON_NO_DEVICE = "no_device"


def received_between(logs: DataFrame, start=None, end=None) -> DataFrame:
    """Keep messages received in ``[start, end)``; pushed down to the scan as a range filter."""
    if start is not None:
        logs = logs.where(F.col("received_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        logs = logs.where(F.col("received_at") < F.lit(end).cast("timestamp"))
    return logs


def decoded_fields(raw: DataFrame, fields) -> DataFrame:
    """Parse each body once into a variant, then read ``fields`` from it as text."""
    parsed = with_body_variant(raw, "seq", "received_at")
    v = F.col("_v")
    cols = [
        F.col("seq"),
        epoch_ms(F.col("received_at")).alias("ts"),
        is_json_object(v).alias("valid"),
        field_text(v, "type").alias("_type"),
    ]
    cols += [field_text(v, name).alias(name) for name in fields]
    return parsed.select(*cols)


def decode_logs(raw: DataFrame, fields) -> DataFrame:
    """Raw messages with the parse applied once: ``seq, received_at, body, ts, valid, _type, <fields>``.

    A micro-batch that needs both the usable logs and the rejects decodes
    once and reads both from this frame.  Only messages that can become
    rejects keep their ``body``, so the frame is small enough to be stored.
    """
    parsed = with_body_variant(raw, "seq", "received_at", "body")
    v = F.col("_v")
    cols = [
        F.col("seq"),
        F.col("received_at"),
        F.col("body"),
        epoch_ms(F.col("received_at")).alias("ts"),
        is_json_object(v).alias("valid"),
        field_text(v, "type").alias("_type"),
    ]
    cols += [field_text(v, name).alias(name) for name in fields if name != "mid"]
    cols.append(field_text(v, "mid").alias("mid"))
    usable = F.col("valid") & has_device(F.col("mid"))
    return parsed.select(*cols).withColumn("body", F.when(~usable, F.col("body")))


def startups_of(decoded: DataFrame, fields=STARTUP_FIELDS) -> DataFrame:
    """Startup logs of a device from :func:`decode_logs` output, as :func:`startup_logs` gives them."""
    df = decoded.where(F.col("valid") & (F.col("_type") == F.lit(STARTUP)))
    return with_calendar(df.select("seq", "ts", *fields)).distinct().where(has_device(F.col("mid")))


def received_events_of(decoded: DataFrame, fields=EVENT_FIELDS) -> DataFrame:
    """Event logs of a device from :func:`decode_logs` output as they came, replayed messages repeated."""
    kind = F.col("_type").isNull() | (F.col("_type") != F.lit(STARTUP))
    df = decoded.where(F.col("valid") & kind & has_device(F.col("mid")))
    if "type" in fields:
        df = df.withColumn("type", F.col("_type"))
    return with_calendar(df.select("seq", "ts", *fields))


def events_of(decoded: DataFrame, fields=EVENT_FIELDS) -> DataFrame:
    """Event logs of a device from :func:`decode_logs` output, as :func:`event_logs` gives them."""
    return received_events_of(decoded, fields).distinct()


def not_json_rows(decoded: DataFrame) -> DataFrame:
    """Messages whose body is not one JSON object, from :func:`decode_logs` output, as rejects."""
    dt = utc_date_of_ms(F.col("ts"))
    bad = decoded.where(~F.col("valid"))
    return bad.select("seq", "received_at", dt.alias("dt"), "body", F.lit(REASON_NOT_JSON).alias("reason")).distinct()


def startup_rejects_of(decoded: DataFrame) -> DataFrame:
    """Startup logs without a device from :func:`decode_logs` output, as rejects with their reason."""
    return _device_rejects(decoded, F.col("_type") == F.lit(STARTUP))


def event_rejects_of(decoded: DataFrame) -> DataFrame:
    """Event logs without a device from :func:`decode_logs` output, as rejects with their reason."""
    return _device_rejects(decoded, F.col("_type").isNull() | (F.col("_type") != F.lit(STARTUP)))


def _device_rejects(decoded: DataFrame, kind: Column) -> DataFrame:
    df = decoded.where(F.col("valid") & kind & ~has_device(F.col("mid")))
    dt = utc_date_of_ms(F.col("ts"))
    return df.select("seq", "received_at", dt.alias("dt"), "body", F.lit(REASON_NO_DEVICE).alias("reason")).distinct()


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``log_date`` and two-digit ``log_hour`` of the UTC receive time."""
    return df.withColumns({"log_date": utc_date_of_ms(F.col("ts")), "log_hour": utc_hour_of_ms(F.col("ts"))})


def has_device(mid: Column) -> Column:
    """A device id is present when it is a non-empty text (spaces count as text)."""
    return mid.isNotNull() & (F.length(mid) > 0)


def startup_launches(raw: DataFrame, fields=STARTUP_FIELDS) -> DataFrame:
    """Startup logs of a device as they came, replayed messages repeated, for jobs that copies do not affect."""
    df = decoded_fields(raw, fields).where(F.col("valid") & (F.col("_type") == F.lit(STARTUP)) & has_device(F.col("mid")))
    return with_calendar(df.select("seq", "ts", *fields))


def event_candidates(raw: DataFrame, fields=EVENT_FIELDS) -> DataFrame:
    """Valid event logs (type missing or anything but exactly 'startup'), each seq once."""
    df = decoded_fields(raw, fields).where(
        F.col("valid") & (F.col("_type").isNull() | (F.col("_type") != F.lit(STARTUP)))
    )
    return with_calendar(df.select("seq", "ts", *fields)).distinct()


def startup_logs(raw: DataFrame, fields=STARTUP_FIELDS) -> DataFrame:
    """Startup logs of a device: ``seq, ts, <fields>, log_date, log_hour``."""
    return startup_launches(raw, fields).distinct()


def event_logs(raw: DataFrame, fields=EVENT_FIELDS) -> DataFrame:
    """Event logs of a device: ``seq, ts, <fields>, log_date, log_hour``."""
    return event_candidates(raw, fields).where(has_device(F.col("mid")))


def parse_startup_logs(raw: DataFrame) -> DataFrame:
    """Typed startup rows in the published column order."""
    return startup_logs(raw).select("seq", *STARTUP_FIELDS, "ts", "log_date", "log_hour")


def parse_event_logs(raw: DataFrame) -> DataFrame:
    """Typed event rows in the published column order."""
    return event_logs(raw).select("seq", *EVENT_FIELDS, "ts", "log_date", "log_hour")


def log_rejects(raw: DataFrame, kind: str | None = None) -> DataFrame:
    """Messages the jobs cannot use: ``seq, received_at, dt, body, reason``.

    ``not_json`` is tested before ``no_device``; each message gets at most one
    reason.  ``kind`` limits ``no_device`` rejects to startup or event logs and
    drops ``not_json`` ones, as a per-topic parser sees only routed messages.
    """
    parsed = with_body_variant(raw, "seq", "received_at", "body")
    v = F.col("_v")
    df = parsed.select(
        "seq",
        "received_at",
        "body",
        is_json_object(v).alias("valid"),
        field_text(v, "type").alias("_type"),
        field_text(v, "mid").alias("mid"),
    )
    reason = (
        F.when(~F.col("valid"), F.lit(REASON_NOT_JSON))
        .when(~has_device(F.col("mid")), F.lit(REASON_NO_DEVICE))
    )
    df = df.withColumn("reason", reason).where(F.col("reason").isNotNull())
    if kind == STARTUP:
        df = df.where(F.col("valid") & (F.col("_type") == F.lit(STARTUP)))
    elif kind == EVENT:
        df = df.where(F.col("valid") & (F.col("_type").isNull() | (F.col("_type") != F.lit(STARTUP))))
    dt = utc_date_of_ms(epoch_ms(F.col("received_at")))
    return df.select("seq", "received_at", dt.alias("dt"), "body", "reason").distinct()


def reject_counts(raw: DataFrame) -> DataFrame:
    """Unusable messages per receive day and reason: ``dt, reason, n``."""
    return log_rejects(raw).groupBy("dt", "reason").agg(F.count("*").alias("n"))


def stamp_and_route(raw: DataFrame) -> DataFrame:
    """Valid messages with ``ts`` set to the receive time, tagged with their topic.

    Columns ``seq, received_at, topic, value, dt``.  ``value`` keeps every
    other field's name and JSON value.
    """
    return route_parsed(with_body_variant(raw, "seq", "received_at"))


def parse_bodies(raw: DataFrame) -> DataFrame:
    """Raw messages with the parsed body ``_v``, for jobs that route and reject from one parse."""
    return with_body_variant(raw, "seq", "received_at", "body")


def _topic_of(variant: Column) -> Column:
    return F.when(field_text(variant, "type") == F.lit(STARTUP), F.lit(STARTUP)).otherwise(F.lit(EVENT))


def route_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`stamp_and_route` over rows that already carry the parsed body ``_v``."""
    v = F.col("_v")
    ts = epoch_ms(F.col("received_at"))
    df = parsed.where(is_json_object(v)).select(
        "seq", "received_at", _topic_of(v).alias("topic"), stamped_json(v, ts).alias("value"), utc_date_of_ms(ts).alias("dt")
    )
    return df.distinct()


def sorted_messages(parsed: DataFrame) -> DataFrame:
    """All messages of :func:`parse_bodies` output, each once: ``seq, received_at, topic, value, dt``.

    Valid ones are as in :func:`route_parsed`; the others have no ``topic`` and their body as ``value``.
    """
    v = F.col("_v")
    ts = epoch_ms(F.col("received_at"))
    marked = parsed.select("seq", "received_at", "body", "_v", is_json_object(v).alias("valid"))
    return marked.select(
        "seq",
        "received_at",
        F.when(F.col("valid"), _topic_of(v)).alias("topic"),
        F.when(F.col("valid"), stamped_json(v, ts)).otherwise(F.col("body")).alias("value"),
        utc_date_of_ms(ts).alias("dt"),
    ).distinct()


def not_json_of(parsed: DataFrame) -> DataFrame:
    """Messages whose body is not one JSON object, from :func:`parse_bodies` output, as rejects."""
    bad = parsed.where(~is_json_object(F.col("_v")))
    dt = utc_date_of_ms(epoch_ms(F.col("received_at")))
    return bad.select("seq", "received_at", dt.alias("dt"), "body", F.lit(REASON_NOT_JSON).alias("reason")).distinct()


def archive_lines(raw: DataFrame) -> DataFrame:
    """The archive's content: ``dt, line``, one stamped JSON line per valid message."""
    return stamp_and_route(raw).select("dt", F.col("value").alias("line"))
