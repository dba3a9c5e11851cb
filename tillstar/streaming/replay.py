"""Replay of rejected lines once master data has caught up.

Lines rejected as ``unmatched_product`` are decided again, in arrival order, against
the warehouse's current products. For each order id not yet in the fact, the earliest
replayed line that now has a kept product, a parsed order date and a quantity is
enriched and appended to the fact under a replay partition; the moved lines are
recorded and leave the rejects. Stored rows are never changed or repeated, and running
the replay again moves nothing new.

A replay may stop at any point. Order ids are indexed before the fact is written, so the
stream cannot store them again, and the record of moved lines comes last: the next replay
completes the totals of any earlier one that has fact rows but no such record.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.enrichment import UNMATCHED_PRODUCT, enrich_rows
from tillstar.schema import LINE_KEY, WIDE_SALES_COLUMNS
from tillstar.session import apply_warehouse_conf
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.sales_stream import (
    FACT,
    MOVED,
    QUARTERLY_DELTAS,
    by_order,
    decide,
    open_rejects,
    prepare_tables,
    quarterly_totals,
    write_batch,
    write_order_index,
)


def _complete(warehouse: Warehouse, moved: DataFrame, label: str) -> None:
    write_batch(warehouse, QUARTERLY_DELTAS, quarterly_totals(moved), label)
    write_batch(warehouse, MOVED, moved.select(*LINE_KEY), label)


def complete_stopped_replays(warehouse: Warehouse) -> None:
    """Write what replays that stopped after storing their fact rows still owe."""
    replayed = warehouse.table(FACT).where(~F.col("batch").startswith("s"))
    recorded = warehouse.table(MOVED).select("batch").distinct()
    for (label,) in replayed.select("batch").distinct().join(recorded, "batch", "left_anti").collect():
        _complete(warehouse, replayed.where(F.col("batch") == label), label)


def replay_unmatched(warehouse: Warehouse, label: str | None = None) -> DataFrame:
    """Move rejected lines whose product now exists into the fact; return the fact."""
    apply_warehouse_conf(warehouse.spark)
    prepare_tables(warehouse)
    complete_stopped_replays(warehouse)
    label = label or f"r{time.time_ns():020d}"
    waiting = open_rejects(warehouse).where(F.col("reason") == UNMATCHED_PRODUCT)
    lines = waiting.select(
        "order_id", "order_date", "product_id", "quantity", "customer_id", *LINE_KEY, "received_at"
    )
    products = warehouse.table("products")
    all_stored = warehouse.table(FACT).select("order_id")
    stored = decide(by_order(lines), products, all_stored).where(F.col("reason").isNull())
    fact = enrich_rows(
        stored,
        products,
        warehouse.table("suppliers"),
        warehouse.table("stores"),
        warehouse.table("customers"),
        carried=[*LINE_KEY, "received_at"],
    )
    moved = fact.checkpoint()
    write_order_index(warehouse, moved, label)
    write_batch(warehouse, FACT, moved, label)
    _complete(warehouse, moved, label)
    return warehouse.table(FACT).select(*WIDE_SALES_COLUMNS)
