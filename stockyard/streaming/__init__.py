"""Structured Streaming versions of the order, delivery and purchase-file loads."""

from stockyard.streaming.jobs import (
    compact_update_log,
    delivery_days_latest_stream,
    delivery_days_stream,
    latest_rows,
    ods_orders_stream,
    order_line_totals_stream,
    purchase_docs_stream,
    table_stream,
)

__all__ = [
    "compact_update_log",
    "delivery_days_latest_stream",
    "delivery_days_stream",
    "latest_rows",
    "ods_orders_stream",
    "order_line_totals_stream",
    "purchase_docs_stream",
    "table_stream",
]
