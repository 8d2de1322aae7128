"""shopflow: real-time shop analytics on Spark.

App logs and the shop database's change feed go in; daily active devices,
order value by day and hour, coupon-abuse alerts, a sale-detail wide table
and keyword search over it come out.  Every job is a DataFrame plan, so the
same operators serve batch tables and Structured Streaming micro-batches.
"""

from shopflow.session import build_session, work_root

__all__ = ["build_session", "work_root"]
