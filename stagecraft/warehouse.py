"""Typed Parquet tables, views and the load ledger in the session catalog.

A :class:`Warehouse` is one catalog database whose location is a folder under
the cluster's shared checkpoint directory (``spark.checkpoint.dir``), so
tables survive the loss of any executor and never sit on a machine-local disk.
Each warehouse opened without a name gets a fresh database and folder, so a
job starts from a clean state and only ever replaces or truncates tables it
created itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER = "load_history"
LEDGER_DDL = (
    "load_id BIGINT, target STRING, file_id BIGINT, path STRING, "
    "loaded_at TIMESTAMP, status STRING, error STRING"
)
REQUIRED = "required_columns"  # the table property that names its NOT NULL columns
LOADED, LOAD_FAILED = "LOADED", "LOAD_FAILED"
OPEN_LOAD, OPEN_LOAD_DDL = "open_load", "table_name STRING, location STRING, file STRING"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    A local-mode session without one gets a fresh temporary folder; on a
    cluster the setting is required, since executors must share the folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="stagecraft-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, computed once and kept as Parquet in a new folder of the shared root; smaller than a checkpoint."""
    folder = f"{shared_root(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """A catalog database of Parquet tables rooted in a shared folder."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location

    @classmethod
    def open(cls, spark: SparkSession, database: str | None = None, root: str | None = None) -> "Warehouse":
        """Open ``database``, or create a fresh one for this run under the shared root."""
        run = uuid.uuid4().hex[:12]
        shared_root(spark)
        database = database or f"stagecraft_{run}"
        location = f"{(root or shared_root(spark))}/stagecraft/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'")
        return cls(spark, database, location)

    # -- names ---------------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{_quote(self.database)}.{_quote(table)}"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def folder(self, *parts: str) -> str:
        """A folder inside this warehouse, e.g. for stream checkpoints."""
        return "/".join([self.location, *parts])

    # -- sinks ---------------------------------------------------------------
    def replace(self, table: str, ddl: str, properties: dict[str, str] | None = None) -> DataFrame:
        """Start a table afresh with declared columns, discarding its rows and its load history."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self._create(table, ddl, properties or {})
        if table != LEDGER and self.exists(LEDGER):
            loads = self.table(LEDGER)
            if not loads.where(F.col("target") == table).isEmpty():
                self.reload(LEDGER, loads.where(~F.col("target").eqNullSafe(table)))
        return self.table(table)

    def ensure(self, table: str, ddl: str) -> DataFrame:
        if not self.exists(table):
            self._create(table, ddl, {})
        return self.table(table)

    def _create(self, table: str, ddl: str, properties: dict[str, str]) -> None:
        # Spark forgets NOT NULL for Parquet tables, so a property keeps it.
        required = ",".join(f.name for f in T.StructType.fromDDL(ddl) if not f.nullable)
        properties = properties | ({REQUIRED: required} if required else {})
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")" if properties else ""
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({ddl}) USING parquet{props}")

    def _checked(self, table: str, df: DataFrame) -> DataFrame:
        """``df``, which fails as it runs if a NOT NULL column of the table would get a null."""
        properties = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}
        for name in filter(None, properties.get(REQUIRED, "").split(",")):
            own = df.columns[self.table(table).columns.index(name)]
            df = df.withColumn(own, F.coalesce(F.col(_quote(own)), F.raise_error(F.lit(f"{table}.{name} must not be null"))))
        return df

    def insert(self, table: str, df: DataFrame) -> None:
        """Append by position, casting each column to the target's type; a null in a NOT NULL column fails the append."""
        target = self.table(table).schema
        if len(df.columns) != len(target.fields):
            raise ValueError(f"{table} has {len(target.fields)} columns, got {len(df.columns)}")
        cols = [
            F.col(_quote(c)).cast(_storage_type(f.dataType)).alias(f.name)
            for c, f in zip(df.columns, target.fields)
        ]
        self._checked(table, df.select(*cols)).write.insertInto(self.name(table))

    def create_as(self, table: str, df: DataFrame) -> DataFrame:
        """Materialise a query as a new table; fails if the table exists."""
        df.write.mode("errorifexists").format("parquet").saveAsTable(self.name(table))
        return self.table(table)

    def truncate(self, table: str) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self.name(table)}")

    def reload(self, table: str, df: DataFrame) -> DataFrame:
        """Replace all rows, keeping the schema, in one step.

        The new rows are written to a new folder first. Then the table is pointed
        there, so a stop at any time leaves either all old or all new rows, and
        ``df`` may read the table itself. The old folder is not removed.
        """
        run = uuid.uuid4().hex[:12]
        fresh, folder = f"{table}__{run}", self.folder("rows", f"{table}-{run}")
        self.spark.sql(f"CREATE TABLE {self.name(fresh)} LIKE {self.name(table)} USING parquet LOCATION '{folder}'")
        self.insert(fresh, self._checked(table, df))
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.name(table))
        self.spark.sql(f"DROP TABLE {self.name(fresh)}")  # its rows stay, as it names its folder itself
        return self.table(table)

    def _location(self, table: str) -> str:
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'").collect()[-1]["data_type"]

    def _files(self, table: str) -> list[str]:
        self.spark.catalog.refreshTable(self.name(table))
        return [path.rsplit("/", 1)[-1] for path in self.table(table).inputFiles()]

    @contextmanager
    def load_together(self, *tables: str) -> Iterator[None]:
        """Make the appends inside the block count in all of the tables or in none.

        The names of the tables' files are noted first, and dropped in one step at the
        end. A load that stopped in between leaves them, and :meth:`undo_stopped_load`
        goes back to those files. Only one such load may run at a time.
        """
        self.undo_stopped_load()
        noted = [(table, self._location(table), file) for table in tables for file in self._files(table) or [None]]
        self.ensure(OPEN_LOAD, OPEN_LOAD_DDL)
        self.reload(OPEN_LOAD, self.spark.createDataFrame(noted, OPEN_LOAD_DDL))
        try:
            yield
        except Exception:
            self.undo_stopped_load()
            raise
        self.reload(OPEN_LOAD, self.table(OPEN_LOAD).limit(0))

    def undo_stopped_load(self) -> None:
        """Take back what a stopped :meth:`load_together` appended; without one, do nothing."""
        if not self.exists(OPEN_LOAD):
            return
        noted = self.table(OPEN_LOAD)
        for table, location, files in noted.groupBy("table_name", "location").agg(F.count("file")).collect():
            # A table in another folder was taken back already, by an undo that stopped itself.
            if self._location(table) == location and len(self._files(table)) > files:
                earlier = noted.where(F.col("table_name") == table).select(F.col("file").alias("_file"))
                rows = self.table(table)
                kept = rows.withColumn("_file", F.col("_metadata.file_name")).join(earlier, "_file", "left_semi")
                self.reload(table, kept.select(*rows.columns))
        self.reload(OPEN_LOAD, noted.limit(0))

    def view(self, name: str, select_sql: str) -> DataFrame:
        """A catalog view; later loads into its tables show through it."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(name)} AS {select_sql}")
        return self.table(name)

    # -- ledger --------------------------------------------------------------
    def seed_ledger(self, history: DataFrame) -> DataFrame:
        """Start the load ledger from the entries of earlier runs."""
        self.replace(LEDGER, LEDGER_DDL)
        self.insert(LEDGER, history.select(*[c.split()[0] for c in LEDGER_DDL.split(", ")]))
        return self.table(LEDGER)

    def record_loads(self, loads: DataFrame) -> None:
        """Append ledger entries for ``loads`` (target, file_id, path, status, error).

        load_ids continue after the largest id in the ledger.
        """
        top = self.table(LEDGER).agg(F.coalesce(F.max("load_id"), F.lit(0)).alias("top"))
        # Ids are unique and above every earlier id, without a single-task numbering.
        numbered = loads.crossJoin(F.broadcast(top)).select(
            (F.col("top") + 1 + F.monotonically_increasing_id()).cast("long").alias("load_id"),
            "target",
            "file_id",
            "path",
            F.current_timestamp().cast("timestamp").alias("loaded_at"),
            "status",
            "error",
        )
        self.insert(LEDGER, numbered)


def _storage_type(dt: T.DataType) -> T.DataType:
    # char/varchar columns are read back as string; cast to string and let the
    # table's declared length check the write.
    if isinstance(dt, (T.CharType, T.VarcharType)):
        return T.StringType()
    return dt


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more rows, with their number of copies."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
