"""The warehouse: a catalog database of Parquet tables that outlives the session.

Every table that is created or replaced gets a new folder below the warehouse's own, so nothing
that another session may still read is ever written over. A finished load leaves a mark: one row
with what it was loaded from and where its tables lie, written after all of them. Another session
opens the latest mark; a load that was cut short has none and leaves the one before in force.

Only folders made by this process are deleted: tables by ``reset``, rows kept aside by ``discard``. Those of earlier processes
are merely forgotten.
"""

from __future__ import annotations

import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillstar.schema import DECLARED_TABLES, WIDE_SALES, declared_schema

MARK = "number bigint, source string, tables map<string,string>"

# Databases that this process created, each with the folders of its tables.
_CREATED: dict[str, dict[str, str]] = {}
# Folders of the tables that make up the finished load in force, by database.
_MARKED: dict[str, set[str]] = {}
# All table folders that this process made, by warehouse folder.
_FOLDERS: dict[str, list[str]] = {}
# Folders of rows kept aside by this process, by warehouse folder and name.
_ASIDE: dict[tuple[str, str], list[str]] = {}


def _check_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _delete_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@dataclass(frozen=True)
class Star:
    """The fact table and the four dimensions, as DataFrames."""

    sales: DataFrame
    products: DataFrame
    stores: DataFrame
    suppliers: DataFrame
    customers: DataFrame


class Warehouse:
    """A catalog database whose tables and marks live in the folder ``root/database``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.database = _check_name(database)
        self.folder = f"{root.rstrip('/')}/{database}"

    # -- lifecycle -------------------------------------------------------------------
    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(self.database)

    def _renew(self) -> None:
        """Forget all tables and views of the database, whoever made them, and have it empty.

        Tables are external, so only their entries go. A database of another process may hold a
        managed table, whose files Spark would delete with it: that one its owner has to drop.
        """
        if self.database in _CREATED:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")
        elif self.exists():
            entries = [t for t in self.spark.catalog.listTables(self.database) if not t.isTemporary]
            managed = [t.name for t in entries if t.tableType == "MANAGED"]
            if managed:
                raise RuntimeError(f"{self.database} has managed tables of another process, drop them first: {', '.join(managed)}")
            for t in entries:
                self.spark.sql(f"DROP {'VIEW' if t.tableType == 'VIEW' else 'TABLE'} {self.database}.`{t.name}`")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.folder}/database-{uuid.uuid4().hex[:12]}'")
        _CREATED[self.database] = {}

    @classmethod
    def new(cls, spark: SparkSession, root: str, database: str) -> "Warehouse":
        """An empty database. What an earlier load stored stays in force until a new mark."""
        warehouse = cls(spark, root, database)
        warehouse._renew()
        return warehouse

    @classmethod
    def reset(cls, spark: SparkSession, root: str, database: str) -> "Warehouse":
        """Drop the warehouse with all that any session left in it, and start it anew, empty.

        No session can open what was stored before. Table folders made by this process are deleted;
        those of earlier processes stay as files that nothing refers to.
        """
        warehouse = cls.new(spark, root, database)
        warehouse.mark("")
        for folder in _FOLDERS.pop(warehouse.folder, []):
            _delete_folder(spark, folder)
        return warehouse

    def mark(self, source: str) -> None:
        """Record that the tables as they are now hold a whole load of ``source``; an empty one is none."""
        row = Row(time.time_ns(), source, dict(_CREATED[self.database]))
        _MARKED[self.database] = set(_CREATED[self.database].values()) if source else set()
        self.spark.createDataFrame([row], MARK).coalesce(1).write.mode("append").parquet(f"{self.folder}/marks")

    @classmethod
    def stored(cls, spark: SparkSession, root: str, database: str, source: str) -> "Warehouse | None":
        """The warehouse that the latest finished load left, if it was loaded from ``source``."""
        warehouse = cls(spark, root, database)
        try:
            last = spark.read.schema(MARK).parquet(f"{warehouse.folder}/marks").orderBy(F.desc("number")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if last is None or not source or last["source"] != source:
            return None
        _MARKED[database] = set(last["tables"].values())
        if _CREATED.get(database) != last["tables"] or not warehouse.exists():
            warehouse._renew()
            for table, folder in last["tables"].items():
                warehouse.register(table, folder)
        return warehouse

    # -- tables ----------------------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.{_check_name(table)}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def new_folder(self, table: str) -> str:
        """A folder of its own for the next version of ``table``."""
        folder = f"{self.folder}/{_check_name(table)}-{uuid.uuid4().hex[:12]}"
        _FOLDERS.setdefault(self.folder, []).append(folder)
        return folder

    def register(self, table: str, folder: str) -> None:
        """Show the Parquet files of ``folder`` as a table; staged transactions have their declared columns only."""
        schema = declared_schema(table) if table == "staging_transactions" else None
        self.spark.catalog.createTable(self.name(table), path=folder, source="parquet", schema=schema)
        _CREATED.setdefault(self.database, {})[table] = folder

    def table_folder(self, table: str) -> str:
        """Where the table's files lie."""
        return _CREATED[self.database][table]

    def borrow(self, other: "Warehouse", tables) -> None:
        """Show tables of ``other`` here without copying them.

        Replacing one here leaves the other warehouse alone; rows must not be appended to it.
        """
        for table in tables:
            self.register(table, other.table_folder(table))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a table with the rows of ``df``, which may read the table itself, and return it.

        The new rows are stored before the table's entry changes.
        """
        folder = self.new_folder(table)
        df.write.parquet(folder)
        self.drop(table)
        self.register(table, folder)
        return self.table(table)

    def keep_aside(self, name: str, df: DataFrame) -> DataFrame:
        """Store rows outside the catalog for the steps that follow, until ``discard``."""
        folder = self.new_folder(name)
        _ASIDE.setdefault((self.folder, name), []).append(folder)
        df.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def discard(self, name: str) -> None:
        """Delete what this process kept aside under ``name``."""
        for folder in _ASIDE.pop((self.folder, name), []):
            _delete_folder(self.spark, folder)

    def write_all(self, tables: dict[str, DataFrame], parallel: int = 4) -> None:
        """Write independent tables as concurrent Spark jobs.

        Each table is its own job; submitting them from several driver threads lets the
        scheduler run their stages side by side, so small stages do not leave executors
        idle. The first failure is raised once all submitted writes have finished.
        """
        if len(tables) <= 1 or parallel <= 1:
            for name, df in tables.items():
                self.write(name, df)
            return
        with ThreadPoolExecutor(max_workers=min(parallel, len(tables))) as pool:
            futures = [pool.submit(self.write, name, df) for name, df in tables.items()]
        for future in futures:
            future.result()

    def create(self, table: str, df: DataFrame) -> DataFrame:
        """Create a new table; fails when it already exists."""
        if self.has(table):
            raise ValueError(f"{self.name(table)} exists")
        return self.write(table, df)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to an existing table, matching columns by name and keeping its schema.

        A finished load that gets more rows is no longer what its feeds give, so its mark is withdrawn.
        """
        folders = _CREATED.get(self.database, {})
        folder = folders.get(table)
        if folder not in _FOLDERS.get(self.folder, []) or list(folders.values()).count(folder) > 1:
            raise ValueError(f"{self.name(table)} shares its files with another table or belongs to an earlier load: write it anew first")
        if folder in _MARKED.get(self.database, ()):
            self.mark("")
        target = self.table(table)
        df.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns]).write.insertInto(
            self.name(table)
        )
        return self.table(table)

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def create_empty(self, table: str, schema) -> DataFrame:
        """Drop and recreate ``table`` empty with the given schema."""
        self.drop(table)
        folder = self.new_folder(table)
        self.spark.catalog.createTable(self.name(table), path=folder, schema=schema, source="parquet")
        _CREATED.setdefault(self.database, {})[table] = folder
        return self.table(table)

    def create_partitioned(self, table: str, columns: str, partition_by: list[str]) -> None:
        """Create an empty partitioned table. Overwriting a partition replaces all partitions below it."""
        folder = self.new_folder(table)
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'static') "
            f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{folder}'"
        )
        _CREATED.setdefault(self.database, {})[table] = folder

    def reset_sales(self) -> DataFrame:
        """Replace the fact with an empty 12-column wide sales table; dimensions stay."""
        return self.create_empty("sales", WIDE_SALES)

    def replace_view(self, view: str, select_sql: str) -> DataFrame:
        """Create or replace a stored view in the database; reading it re-runs the query."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {select_sql}")
        return self.table(view)

    def declare_tables(self) -> DataFrame:
        """Create the eight declared tables empty and return their schema listing."""
        for table in DECLARED_TABLES:
            self.create_empty(table, declared_schema(table))
        return self.schema_listing(list(DECLARED_TABLES))

    def star(self) -> Star:
        return Star(
            sales=self.table("sales"),
            products=self.table("products"),
            stores=self.table("stores"),
            suppliers=self.table("suppliers"),
            customers=self.table("customers"),
        )

    def schema_listing(self, tables) -> DataFrame:
        """One row per column of each table: table, position, column, Spark type and the table's row count."""
        rows = []
        for t in tables:
            table = self.table(t)
            n_rows = table.count()
            for pos, field in enumerate(table.schema.fields, start=1):
                rows.append((t, pos, field.name, field.dataType.simpleString(), n_rows))
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string, row_count bigint"
        )
