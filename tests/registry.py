"""Query names mapped to the library functions that compute them, for the SQL checks."""

from shopflow.plans import alerts, history, journeys, orders, reports, search, sinks

JOBS = {
    "startup_log_parse": sinks.startup_log_parse,
    "event_log_parse": sinks.event_log_parse,
    "daily_partition_scan": sinks.daily_partition_scan,
    "order_parse_mask": orders.order_parse_mask,
    "order_batch_upsert": sinks.order_batch_upsert,
    "order_detail_parse": orders.order_detail_parse,
    "user_change_parse": orders.user_change_parse,
    "gmv_total": orders.gmv_total,
    "gmv_hourly": orders.gmv_hourly,
    "gmv_hour_comparison": orders.gmv_hour_comparison,
    "sales_by_province": orders.sales_by_province,
    "realtime_totals": reports.realtime_totals,
    "approx_top_skus": orders.approx_top_skus,
    "order_line_full_outer": orders.order_line_full_outer,
    "sale_detail_project": orders.sale_detail_project,
    "order_line_interval_join": orders.order_line_interval_join,
    "orders_with_lines": orders.orders_with_lines,
    "user_latest_state": orders.user_latest_state,
    "user_dimension_resolve": orders.user_dimension_resolve,
    "sale_user_enrich": orders.sale_user_enrich,
    "daily_buyer_demographics": orders.daily_buyer_demographics,
    "sale_document_upsert": sinks.sale_document_upsert,
    "device_day_activity": alerts.device_day_activity,
    "coupon_window_candidates": alerts.coupon_window_candidates,
    "alert_minute_throttle": alerts.alert_minute_throttle,
    "coupon_account_rings": alerts.coupon_account_rings,
    "sale_search": search.sale_search,
    "sale_relevance_rank": search.sale_relevance_rank,
    "sale_page": search.sale_page,
    "sale_terms_facet": search.sale_terms_facet,
    "search_request_answers": search.search_request_answers,
    "search_request_pages": search.search_request_pages,
    "faceted_search": search.faceted_search,
    "payment_reconciliation": history.payment_reconciliation,
    "device_sessions": journeys.device_sessions,
    "purchase_funnel": journeys.purchase_funnel,
    "channel_sales": journeys.channel_sales,
    "user_history": history.user_history,
    "order_fulfilment_daily": history.order_fulfilment_daily,
    "sku_bought_together": history.sku_bought_together,
    "coupon_ring_alerts": alerts.coupon_ring_alerts,
    "coupon_payback_daily": journeys.coupon_payback_daily,
    "order_backlog_daily": history.order_backlog_daily,
    "change_feed_breaks": history.change_feed_breaks,
    "buyer_value_segments": history.buyer_value_segments,
}
