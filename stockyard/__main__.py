"""Command line: run one report over a folder of tables and write or show its result.

    python -m stockyard list
    python -m stockyard run delivery-days --tables /data/trading --out /data/reports/delivery_days
    python -m stockyard run top-item-per-city --tables /data/trading --show 20

``--out`` must name a folder that does not exist yet; the result is written there as
Parquet (or ``--format json|csv``). Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockyard.plans import json_reports, pivots, purchase_docs, reports, totals
from stockyard.session import build_session

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "contacts": reports.contacts_with_company,
    "shared-phone": reports.shared_phone,
    "lapsed-customers": reports.lapsed_customers,
    "purchases-by-item": reports.purchases_by_item,
    "long-names": reports.long_names,
    "not-sold-in-states": reports.not_sold_in_states,
    "delivery-days": reports.delivery_days,
    "delivery-days-monthly": reports.delivery_days_monthly,
    "overbought-items": reports.overbought_items,
    "light-buyers": reports.light_buyers,
    "updated-cities": reports.updated_cities,
    "order-details": reports.order_details_as_of,
    "group-balance": reports.group_balance,
    "group-balance-by-year": reports.group_balance_by_year,
    "top-item-per-city": reports.top_item_per_city,
    "stock-items-asof": reports.stock_items_asof,
    "repeat-deliveries": json_reports.repeat_deliveries,
    "items-by-origin": json_reports.items_by_origin,
    "sales-by-origin": json_reports.sales_by_origin,
    "delivery-events": json_reports.delivery_events,
    "custom-fields": json_reports.custom_fields,
    "group-by-year": pivots.group_by_year,
    "year-by-group": pivots.year_by_group_named,
    "group-year-quantities": pivots.group_year_quantities,
    "pivot-json": pivots.pivot_json,
    "pivot-xml": pivots.pivot_xml,
    "order-totals": totals.order_totals,
    "invoice-totals": totals.invoice_totals,
    "purchase-file-rejects": purchase_docs.rejected_records,
    "new-stock-items": purchase_docs.new_stock_items,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stockyard", description="Run a stockyard report.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="new folder to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(REPORTS):
            doc = (REPORTS[name].__doc__ or "").strip().splitlines()
            print(f"{name:24} {doc[0] if doc else ''}")
        return 0

    spark = build_session(app_name=f"stockyard-{args.report}")
    result = REPORTS[args.report](spark, args.tables)
    if args.out:
        writer = result.write.format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
