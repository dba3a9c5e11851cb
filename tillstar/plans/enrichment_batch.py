"""The enrichment batch: replace the narrow fact with enriched wide sales rows.

It runs on a loaded warehouse: the sales table is reset to the 12-column wide schema
and filled with every staged transaction that joins a kept product and passes the
checks. Lines without a product go to ``sales_rejects``; lines failing another check
go to ``sales_failures`` with a reason; ``enrichment_counters`` holds total, joined and
skipped. The job always ends, and running it twice leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tillstar.operators.enrichment import (
    classify_lines,
    enrich_rows,
    enrichment_summary,
    failing_lines,
    unmatched_transactions,
)
from tillstar.schema import STAGED_TRANSACTION_COLUMNS, WIDE_SALES_COLUMNS
from tillstar.sources.warehouse import Warehouse


def sales_enrichment_batch(warehouse: Warehouse) -> Warehouse:
    lines = warehouse.table("transaction_lines")
    products = warehouse.table("products")
    classified = warehouse.write("enrichment_lines", classify_lines(lines, products))
    rows = classified.where(F.col("reason").isNull()).select(*STAGED_TRANSACTION_COLUMNS).distinct()
    enriched = enrich_rows(
        rows,
        products,
        warehouse.table("suppliers"),
        warehouse.table("stores"),
        warehouse.table("customers"),
    ).select(*WIDE_SALES_COLUMNS)
    warehouse.write_all(
        {
            "sales_rejects": unmatched_transactions(lines, products),
            "sales_failures": failing_lines(classified),
            "enrichment_counters": enrichment_summary(lines, products),
        }
    )
    warehouse.reset_sales()
    warehouse.append("sales", enriched)
    return warehouse
