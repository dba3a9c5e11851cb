"""Store totals by quarter, kept up to date in the state of a stream.

The last micro-batch of the enrichment may run again after a failure and then store other rows. So its
sales are handed on only when it can no longer change: once the next batch has begun or the stream has
ended. They are handed on once, as a new file, which the totals' own stream reads once and adds to its
state. Its checkpoint keeps state and files read together, so a restart neither loses nor repeats a sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.schema import ANY_AGE
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.sales_stream import QUARTERLY_DELTAS, QUARTERLY_SCHEMA

SETTLED = "stream_settled_totals"
TOTALS = "stream_quarterly_totals"


def settle(warehouse: Warehouse, before: str | None = None) -> None:
    """Hand on the totals of all batches before the one labelled ``before``, or of all, that were not yet."""
    if not warehouse.has(SETTLED):
        warehouse.create_empty(SETTLED, QUARTERLY_SCHEMA)
    ended = warehouse.table(QUARTERLY_DELTAS)
    if before is not None:
        ended = ended.where(F.col("batch") < before)
    handed_on = warehouse.table(SETTLED).select("batch").distinct()
    warehouse.append(SETTLED, ended.join(handed_on, "batch", "left_anti").select(*QUARTERLY_SCHEMA.names).coalesce(1))


def start_totals_stream(warehouse: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start adding up what was handed on; with ``available_now`` the stream stops once it has all."""
    reader = warehouse.spark.readStream.schema(QUARTERLY_SCHEMA).option("maxFileAge", ANY_AGE)
    totals = (
        reader.parquet(warehouse.table_folder(SETTLED))
        .groupBy("store_name", "year", "quarter")
        .agg(F.sum("total_sales").cast("decimal(20,2)").alias("total_sales"))
    )

    def store(rows: DataFrame, _: int) -> None:
        warehouse.write(TOTALS, rows)

    writer = totals.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def store_totals(warehouse: Warehouse) -> DataFrame:
    """Revenue per store, year and quarter as of the last update of the totals."""
    return warehouse.table(TOTALS).orderBy("store_name", "year", "quarter")
