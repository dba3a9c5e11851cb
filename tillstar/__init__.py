"""tillstar: a Spark-native retail data warehouse.

The package loads three raw retail feeds (customers, products with their store and
supplier, point-of-sale transaction lines) into a star schema, checks keys and column
rules, enriches transactions with master data in batch or as a stream, and answers the
warehouse's analytical reports. Everything is expressed with DataFrame operations so
Catalyst and adaptive execution plan the work; no row-at-a-time Python runs on the data.

Layout:

* ``functions`` - column expressions: cleansing, calendar buckets, exact decimal ratios.
* ``sources``   - feed readers (Parquet, CSV, JDBC) and the catalog-backed warehouse.
* ``operators`` - dimensions, quality checks, fact builds, enrichment and reports.
* ``plans``     - multi-step jobs: the batch load, the enrichment batch, the full script.
* ``streaming`` - Structured Streaming jobs: staging ingest, enrichment, rollups, replay.
* ``jobs``      - one entry point per job taking ``(spark, feeds_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs", "session"]
