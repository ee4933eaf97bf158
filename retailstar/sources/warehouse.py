"""The warehouse as a folder of Parquet tables, plus where jobs keep their working files.

A warehouse root holds one Parquet directory per table.  Tables are created
empty with their schema if absent (``mode('ignore')``, the DataFrame form of
``CREATE TABLE IF NOT EXISTS``) and only ever appended to.  Parquet cannot commit
several tables at once, so loaders append dimensions before facts and rely on
insert-if-absent to make a rerun finish an interrupted load.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from retailstar.schema import DIMENSIONS, FACTS, TABLES, WAREHOUSE_SCHEMAS


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's ``spark.checkpoint.dir``.

    On a local master with no checkpoint folder configured, a fresh temporary
    folder is created and registered as the checkpoint folder; on a cluster the
    setting is required, because a machine-local folder is not visible to
    other executors.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="retailstar-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the scratch root for one run of ``job``."""
    return f"{scratch_root(spark)}/retailstar/{job}-{uuid.uuid4().hex[:12]}"


def keep_rows(rows: DataFrame, job: str) -> DataFrame:
    """Store ``rows`` by column in a new run folder, so that they are computed once, and read them back."""
    folder = run_folder(rows.sparkSession, job)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Scan a stored Parquet table; with ``name``, cast it to that warehouse table's schema."""
    df = spark.read.parquet(path)
    if name is None:
        return df
    return conform(df, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Columns of a warehouse table, by name, cast to the declared types."""
    schema = WAREHOUSE_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_snapshot(spark: SparkSession, folder: str, names=TABLES) -> dict[str, DataFrame]:
    """Stored tables kept as ``<folder>/<table>.parquet``, keyed by table name."""
    return {n: read_table(spark, f"{folder}/{n}.parquet", n) for n in names}


class Warehouse:
    """A writable star-schema warehouse: one Parquet directory per table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table has been created (its folder can be scanned)."""
        try:
            self.spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(self.path(name))
        except AnalysisException:
            return False
        return True

    def create(self) -> None:
        """Create every table that does not exist yet, empty, with its schema."""
        for name in TABLES:
            if not self.exists(name):
                empty = self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
                empty.write.mode("ignore").parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(self.path(name))

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in TABLES}

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows as they are, without key checks."""
        conform(df, name).write.mode("append").parquet(self.path(name))

    def count(self, name: str) -> int:
        return self.table(name).count()

    def seed(self, tables: dict[str, DataFrame]) -> None:
        """Append a copy of existing tables (e.g. a stored snapshot); appending creates each table.

        The dimension copies run as concurrent jobs, then the fact copies.
        """
        for group in (DIMENSIONS, FACTS):
            names = [n for n in group if n in tables]
            if names:
                with ThreadPoolExecutor(max_workers=len(names)) as pool:
                    list(pool.map(lambda n: self.append(n, tables[n]), names))
