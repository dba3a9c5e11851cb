"""Near-real-time enrichment: landed transaction lines streamed into the wide fact.

Landed files are read with Structured Streaming (each file once, offsets kept in the
checkpoint). Every micro-batch runs in ``foreachBatch``:

1. lines are de-duplicated on (feed_file, line_no), also against lines an earlier
   batch already decided, and parsed like the batch load parses them;
2. master data is read again from the warehouse tables, so product changes made
   between batches are seen;
3. each line gets the first reason that keeps it out of the fact: ``null_order_id``,
   ``bad_order_date``, ``null_quantity``, ``unmatched_product`` and, for the remaining
   lines, ``repeated_order`` when an earlier-arriving line of the same order id was
   stored (in this batch, by arrival order, or by any other batch or replay);
4. stored lines are enriched as the batch enrichment does it, and the batch's fact
   rows, rejects, counters and quarterly-sales deltas are written to partitions named
   after the batch.

Lines meet by order id once, while they are still short: copies of a line have the same
order id, so the same shuffle removes them and finds the earliest line of each order.

A replayed batch (after a failure or restart) replaces exactly its own partitions, also
those for which it has no rows any more, and
its lookups skip its own earlier output, so the tables end the same however the lines
are grouped into batches. Lines are accepted however old their order date is; there
is no watermark and nothing is dropped for lateness.

Lookups never scan the fact. Two small index tables record what earlier batches
decided: stored order ids by range of ids, and decided lines by day of arrival (a line that
landed twice has the same arrival time). A batch reads only the ranges and days of its own
lines, so the lookup grows with the batch, not with the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.calendar import year_text
from tillstar.operators.enrichment import (
    BAD_ORDER_DATE,
    NULL_ORDER_ID,
    NULL_QUANTITY,
    REPEATED_ORDER,
    UNMATCHED_PRODUCT,
    enrich_rows,
)
from tillstar.schema import ANY_AGE, LINE_KEY, TRANSACTION_FEED, WIDE_SALES, WIDE_SALES_COLUMNS
from tillstar.session import apply_warehouse_conf
from tillstar.sources.feeds import parse_transaction_lines
from tillstar.sources.warehouse import Warehouse

FACT = "stream_sales"
REJECTS = "stream_rejects"
COUNTERS = "stream_counters"
QUARTERLY_DELTAS = "stream_quarterly_deltas"
MOVED = "stream_replayed_lines"
ORDER_INDEX = "stream_order_index"
LINE_INDEX = "stream_line_index"

# Width of an order-id range bucket of the order index. Order ids grow over time, so a
# batch's ids fall into few buckets; any other order is still correct, only less pruned.
ORDER_BUCKET_WIDTH = 1_000_000
ARRIVAL_ORDER = ["received_at", "feed_file", "line_no"]

LINEAGE = [
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
]
BATCH = T.StructField("batch", T.StringType())

FACT_SCHEMA = T.StructType(WIDE_SALES.fields + LINEAGE + [BATCH])
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        BATCH,
    ]
)
COUNTER_SCHEMA = T.StructType(
    [
        T.StructField("total", T.LongType()),
        T.StructField("joined", T.LongType()),
        T.StructField("skipped", T.LongType()),
        BATCH,
    ]
)
QUARTERLY_SCHEMA = T.StructType(
    [
        T.StructField("store_name", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("total_sales", T.DecimalType(20, 2)),
        BATCH,
    ]
)
MOVED_SCHEMA = T.StructType([T.StructField("feed_file", T.StringType()), T.StructField("line_no", T.IntegerType()), BATCH])
ORDER_INDEX_SCHEMA = T.StructType(
    [T.StructField("order_id", T.LongType()), T.StructField("order_bucket", T.LongType()), BATCH]
)
LINE_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("arrival_day", T.DateType()),
        BATCH,
    ]
)

_TABLES = {
    FACT: FACT_SCHEMA,
    REJECTS: REJECT_SCHEMA,
    COUNTERS: COUNTER_SCHEMA,
    QUARTERLY_DELTAS: QUARTERLY_SCHEMA,
    MOVED: MOVED_SCHEMA,
    ORDER_INDEX: ORDER_INDEX_SCHEMA,
    LINE_INDEX: LINE_INDEX_SCHEMA,
}

_BUCKETS = {ORDER_INDEX: ["order_bucket"], LINE_INDEX: ["arrival_day"]}
# Neighbouring ids and lines of a file compress well.
_SORTED = {ORDER_INDEX: ["order_bucket", "order_id"], LINE_INDEX: ["arrival_day", "feed_file", "line_no"]}


def stream_batch_label(batch_id: int) -> str:
    return f"s{batch_id:012d}"


def prepare_tables(warehouse: Warehouse) -> None:
    """Create the stream's output tables (partitioned by batch) unless they exist.

    Overwriting a batch replaces all of its partitions, hence the static mode.
    """
    for name, schema in _TABLES.items():
        if warehouse.has(name):
            continue
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        warehouse.create_partitioned(name, columns, ["batch", *_BUCKETS.get(name, [])])


def read_landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed transaction files (Parquet with the feed's columns) as a stream, oldest first."""
    reader = spark.readStream.schema(TRANSACTION_FEED).option("latestFirst", "false").option("maxFileAge", ANY_AGE)
    reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def write_batch(warehouse: Warehouse, table: str, df: DataFrame, label: str) -> None:
    """Replace all that ``table`` holds of batch ``label`` by ``df``, which may be empty."""
    target = warehouse.table(table)
    # One file for each range or day, not one from every task.
    df = df.repartition(*_BUCKETS[table]) if table in _BUCKETS else df
    rows = df.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns if c != "batch"])
    rows = rows.sortWithinPartitions(*_SORTED[table]) if table in _SORTED else rows
    partition = ", ".join([f"batch = '{label}'", *_BUCKETS.get(table, [])])
    rows.sparkSession.sql(
        f"INSERT OVERWRITE {warehouse.name(table)} PARTITION ({partition}) SELECT * FROM {{rows}}", rows=rows
    )


def order_bucket(order_id) -> F.Column:
    return F.floor(F.col(order_id) / F.lit(ORDER_BUCKET_WIDTH)).cast("bigint")


def arrival_day() -> F.Column:
    return F.to_date("received_at")


def touched_parts(landed: DataFrame) -> tuple[list, list]:
    """Arrival days and order-id ranges that a batch touches: one value a day, and one for a million running ids."""
    row = landed.agg(F.collect_set(arrival_day()).alias("days"), F.collect_set(order_bucket("order_id")).alias("ranges")).first()
    return row["days"], row["ranges"]


def decided_lines(warehouse: Warehouse, days: list, other_than: str) -> DataFrame:
    """(feed_file, line_no) that another batch decided, among the lines that arrived on the given days."""
    index = warehouse.table(LINE_INDEX).where((F.col("batch") != other_than) & F.col("arrival_day").isin(days))
    return index.select(*LINE_KEY)


def stored_order_ids(warehouse: Warehouse, ranges: list, other_than: str) -> DataFrame:
    """Order ids of the given ranges that another batch or a replay stored."""
    index = warehouse.table(ORDER_INDEX).where((F.col("batch") != other_than) & F.col("order_bucket").isin(ranges))
    return index.select("order_id")


def by_order(lines: DataFrame) -> DataFrame:
    """Adds ``_order``, the order id by which lines meet; those without one are spread evenly."""
    return lines.withColumn("_order", F.coalesce("order_id", F.xxhash64(*LINE_KEY)))


def decide(lines: DataFrame, products: DataFrame, prior_order_ids: DataFrame) -> DataFrame:
    """The lines of ``by_order`` with the ``reason`` that rejects each, NULL for those to be stored.

    ``prior_order_ids`` are order ids already stored elsewhere.
    """
    kept = products.select("product_id", F.lit(True).alias("_product_kept"))
    prior = prior_order_ids.distinct().select(F.col("order_id").alias("_order"), F.lit(True).alias("_stored_before"))
    flagged = lines.join(kept, "product_id", "left").join(prior, "_order", "left")
    first_reason = (
        F.when(F.col("order_id").isNull(), F.lit(NULL_ORDER_ID))
        .when(F.col("order_date").isNull(), F.lit(BAD_ORDER_DATE))
        .when(F.col("quantity").isNull(), F.lit(NULL_QUANTITY))
        .when(F.col("_product_kept").isNull(), F.lit(UNMATCHED_PRODUCT))
    )
    # Valid lines come first, by arrival. The rank is counted along the way, so no order has to fit into memory.
    arrival = Window.partitionBy("_order").orderBy(F.col("reason").isNotNull(), *ARRIVAL_ORDER)
    repeat = F.col("_stored_before").isNotNull() | (F.col("_rank") > 1)
    return (
        flagged.withColumn("reason", first_reason)
        .withColumn("_rank", F.row_number().over(arrival))
        .withColumn("reason", F.coalesce("reason", F.when(repeat, F.lit(REPEATED_ORDER))))
        .select(*[c for c in lines.columns if c != "_order"], "reason")
    )


def quarterly_totals(fact_rows: DataFrame) -> DataFrame:
    """Revenue per (store name, year text, quarter) of stored rows with a store name."""
    return (
        fact_rows.where(F.col("store_name").isNotNull())
        .groupBy("store_name", year_text("order_date").alias("year"), F.quarter("order_date").alias("quarter"))
        .agg(F.sum("total_sale").cast("decimal(20,2)").alias("total_sales"))
    )


def decide_batch(warehouse: Warehouse, batch: DataFrame, products: DataFrame, label: str) -> DataFrame:
    """Every new line of the batch, parsed, with the reason that rejects it (NULL when it is to be
    stored). Stored once, in a folder of its own."""
    days, ranges = touched_parts(batch)
    fresh = parse_transaction_lines(batch).join(decided_lines(warehouse, days, label), LINE_KEY, "left_anti")
    lines = by_order(fresh).repartition("_order").distinct()
    # The decisions read what other batches stored, and this batch's rows are about to be
    # written there: store them before anything is replaced.
    return warehouse.keep_aside("decided_lines", decide(lines, products, stored_order_ids(warehouse, ranges, label)))


def process_batch(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
    """Decide, enrich and write one micro-batch of landed lines under partition ``label``."""
    apply_warehouse_conf(warehouse.spark)
    products = warehouse.table("products")
    decided = decide_batch(warehouse, batch, products, label)
    stored = decided.where(F.col("reason").isNull())
    fact = enrich_rows(
        stored,
        products,
        warehouse.table("suppliers"),
        warehouse.table("stores"),
        warehouse.table("customers"),
        carried=[*LINE_KEY, "received_at"],
    )
    write_batch(warehouse, FACT, fact, label)
    write_batch(warehouse, REJECTS, decided.where(F.col("reason").isNotNull()), label)
    write_order_index(warehouse, stored, label)
    write_batch(warehouse, LINE_INDEX, decided.select(*LINE_KEY, arrival_day().alias("arrival_day")), label)
    counters = decided.select(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("reason").isNull()).alias("joined"),
        F.count_if(F.col("reason").isNotNull()).alias("skipped"),
    )
    write_batch(warehouse, COUNTERS, counters, label)
    written = warehouse.table(FACT).where(F.col("batch") == label)
    write_batch(warehouse, QUARTERLY_DELTAS, quarterly_totals(written), label)
    warehouse.discard("decided_lines")


def write_order_index(warehouse: Warehouse, stored: DataFrame, label: str) -> None:
    """Record the stored order ids of one batch (or replay)."""
    write_batch(warehouse, ORDER_INDEX, stored.select("order_id", order_bucket("order_id").alias("order_bucket")), label)


def start_sales_stream(
    lines_stream: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the enrichment stream; with ``available_now`` it stops once the landed files are done."""
    prepare_tables(warehouse)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(warehouse, batch, stream_batch_label(batch_id))

    writer = lines_stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# -- results -----------------------------------------------------------------------------
def stream_fact(warehouse: Warehouse) -> DataFrame:
    """The stored wide sales rows (12 columns)."""
    return warehouse.table(FACT).select(*WIDE_SALES_COLUMNS)


def open_rejects(warehouse: Warehouse) -> DataFrame:
    """Rejected lines with their parsed columns, without those a replay moved into the fact.

    A line is in the fact or among the rejects, never both: lines present in the fact's
    lineage are left out, so a replay that stopped half-way cannot show a line twice.
    """
    in_fact = warehouse.table(FACT).select(*LINE_KEY)
    return warehouse.table(REJECTS).join(in_fact, LINE_KEY, "left_anti")


def stream_rejects(warehouse: Warehouse) -> DataFrame:
    """Every landed line kept out of the fact, with its reason."""
    return open_rejects(warehouse).select(*LINE_KEY, "order_id", "product_id", "received_at", "reason")


def stream_counters(warehouse: Warehouse) -> DataFrame:
    """Counters summed over all micro-batches; each batch is counted once."""
    return warehouse.table(COUNTERS).where(F.col("batch").startswith("s")).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("joined"), F.lit(0)).cast("bigint").alias("joined"),
        F.coalesce(F.sum("skipped"), F.lit(0)).cast("bigint").alias("skipped"),
    )


def stream_store_quarterly_sales(warehouse: Warehouse) -> DataFrame:
    """Store quarterly totals: the sum of every batch's (and replay's) deltas."""
    return (
        warehouse.table(QUARTERLY_DELTAS)
        .groupBy("store_name", "year", "quarter")
        .agg(F.sum("total_sales").cast("decimal(20,2)").alias("total_sales"))
        .orderBy("store_name", "year", "quarter")
    )
