"""All DuckDB check statements by query name."""

from __future__ import annotations

from shopflow.plans import activity_sql, journeys_sql, orders_sql, search_sql
