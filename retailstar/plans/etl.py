"""End-to-end jobs: build, refresh and the scheduled daily run of the warehouse.

A load derives the eight star tables from clean lines as a batch, removes the
rows whose key is already stored (left anti join on the key column only) and
appends the rest, dimensions before facts.  Each append is one Spark job whose
files become visible when the job commits, and every append is keyed, so a
load that stops anywhere is finished by running it again: keys that made it in
are skipped, the rest are added, and no key is appended twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.operators import audits, cleaning
from retailstar.operators.dashboard import dashboard_series
from retailstar.operators.keys import insert_if_absent
from retailstar.operators.star import SOURCE_ORDER, fact_lines, first_lines, star_tables
from retailstar.schema import DIMENSIONS, FACTS, TABLES, primary_key
from retailstar.sources.csv import (
    SOURCE_ENCODING,
    read_sales_csv,
    read_staged_csv,
    read_staged_lines,
    write_csv,
    write_staged_csv,
)
from retailstar.sources.warehouse import Warehouse, keep_rows

LOAD_STATS_SCHEMA = "table_name string, rows_before bigint, rows_added bigint, rows_after bigint"


def _append_new_rows(
    wh: Warehouse, name: str, rows: DataFrame
) -> tuple[str, int, int, int]:
    """Insert-if-absent append of one table's batch rows; returns (table, before, added, after)."""
    if wh.exists(name):
        if name in DIMENSIONS:
            rows = keep_rows(rows, "batch_rows")  # found among all lines, and read several times
        before = wh.count(name)
        new = keep_rows(insert_if_absent(rows, wh.table(name), [primary_key(name)]), "new_rows")
        added = new.count()
        if added:
            wh.append(name, new)
    else:
        wh.append(name, rows)
        before, added = 0, wh.count(name)
    return name, before, added, before + added


def load_batch(
    wh: Warehouse,
    lines: DataFrame,
    order_by: Sequence[str | Column] = SOURCE_ORDER,
    tables: Sequence[str] = TABLES,
    cache_lines: bool = True,
) -> list[tuple[str, int, int, int]]:
    """Insert-if-absent load of the star tables derived from clean ``lines`` into ``wh``.

    Returns ``(table, rows_before, rows_added, rows_after)`` per table, in load
    order.  The clean lines feed all eight tables and the first line of each
    order feeds the three facts, so both are materialized once: the clean lines
    are kept (memory, spilling to disk) for the duration of the load, a lost block
    being recomputed from the source, and the first lines are stored in a few files,
    where a cache would keep every shuffle partition as a task of each later step.
    Of the first lines only the columns that the facts store are shuffled and stored.  The dimension appends then run as concurrent
    Spark jobs, and only when all of them have committed do the fact appends
    run, so a fact row is never visible before its dimension rows.  A table
    that does not exist yet is created by its first append, with no anti join
    against it; for an existing table the new rows are counted once and
    appended only if there are any.  One load at a time per warehouse.

    ``cache_lines=False`` keeps only the first lines: each dimension
    then reads just its own columns from the source, which suits a first build
    over a history too large to keep cleaned on the executors.
    """
    if cache_lines:
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Also fills the cache before the tables are written at the same time.
        first = keep_rows(first_lines(fact_lines(lines, order_by), order_by), "first_lines")
        batch = star_tables(lines, first, order_by)
        done: dict[str, tuple[str, int, int, int]] = {}
        for group in (DIMENSIONS, FACTS):
            names = [n for n in group if n in tables]
            if not names:
                continue
            with ThreadPoolExecutor(max_workers=len(names)) as pool:
                for stat in pool.map(lambda n: _append_new_rows(wh, n, batch[n]), names):
                    done[stat[0]] = stat
        return [done[n] for n in tables if n in done]
    finally:
        lines.unpersist()


def stats_frame(spark: SparkSession, stats: list[tuple[str, int, int, int]]) -> DataFrame:
    return spark.createDataFrame(stats, LOAD_STATS_SCHEMA)


def write_reports(typed: DataFrame, folder: str) -> None:
    """Write the invalid-order-date and missing-region reports as Parquet under ``folder``."""
    cleaning.invalid_order_dates(typed).write.mode("overwrite").parquet(f"{folder}/invalid_order_dates")
    cleaning.invalid_regions(typed).write.mode("overwrite").parquet(f"{folder}/invalid_regions")


def transform(raw: DataFrame, stage: str) -> int:
    """Transform step: write the two reports under ``stage/reports`` and stage the clean lines as
    UTF-8 CSV under ``stage/clean_lines``.  Returns the number of raw lines.

    The typed lines feed both reports and the clean lines, so they are cleaned
    once and kept (memory, spilling to disk) while the three outputs are
    written as concurrent jobs.
    """
    typed = cleaning.typed_lines(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines = typed.count()
        writes = [
            lambda: cleaning.invalid_order_dates(typed).write.mode("overwrite").parquet(
                f"{stage}/reports/invalid_order_dates"),
            lambda: cleaning.invalid_regions(typed).write.mode("overwrite").parquet(
                f"{stage}/reports/invalid_regions"),
            lambda: write_staged_csv(cleaning.clean_typed(typed), f"{stage}/clean_lines"),
        ]
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            for done in [pool.submit(w) for w in writes]:
                done.result()
        return lines
    finally:
        typed.unpersist()


def _load_with_reports(
    wh: Warehouse, raw: DataFrame, report_dir: str | None
) -> list[tuple[str, int, int, int]]:
    """Load ``raw`` lines into ``wh``; with ``report_dir``, write the two reports first.

    With reports, the typed lines are cleaned once and kept for both the
    reports and the load, which then reads them instead of caching a second copy.
    """
    if not report_dir:
        return load_batch(wh, cleaning.clean_lines(raw))
    typed = cleaning.typed_lines(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_reports(typed, report_dir)
        return load_batch(wh, cleaning.clean_typed(typed), cache_lines=False)
    finally:
        typed.unpersist()


def build_warehouse(
    spark: SparkSession, raw: DataFrame, root: str, report_dir: str | None = None
) -> DataFrame:
    """Whole load from scratch: clean ``raw`` lines and write all eight tables under ``root``.

    Returns ``table_name, row_count``.  ``root`` should be a new folder; an
    existing warehouse there is only added to, never replaced.
    """
    stats = _load_with_reports(Warehouse(spark, root), raw, report_dir)
    rows = [(name, after) for name, _, _, after in stats]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_warehouse(
    spark: SparkSession, raw: DataFrame, wh: Warehouse, report_dir: str | None = None
) -> DataFrame:
    """Daily load into an existing warehouse: append only keys not yet stored, dimensions first.

    Returns ``table_name, rows_before, rows_added, rows_after``.  Stored rows,
    including duplicates and orphans, never change; corrections in the lines to
    stored keys are ignored.
    """
    return stats_frame(spark, _load_with_reports(wh, raw, report_dir))


def _fingerprint(table: DataFrame) -> tuple:
    """Row count and two sums of row hashes: equal for tables with the same rows in any order."""
    row = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    sums = [F.sum(F.xxhash64(*part, row).cast("decimal(38,0)")) for part in ([], [F.lit(1)])]
    return tuple(table.agg(F.count(F.lit(1)), *sums).first())


def reload_warehouse(spark: SparkSession, raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Refresh ``wh`` with the same lines twice and return the second run's row counts.

    Raises an error if the second run added or changed any row.
    """
    refresh_warehouse(spark, raw, wh)
    before = {name: _fingerprint(wh.table(name)) for name in TABLES}
    second = refresh_warehouse(spark, raw, wh)
    if changed := [name for name in TABLES if _fingerprint(wh.table(name)) != before[name]]:
        raise RuntimeError(f"loading the same lines again changed {', '.join(changed)}")
    return second


def load_sales_csv(spark: SparkSession, path: str, root: str, encoding: str = SOURCE_ENCODING) -> DataFrame:
    """Build a new warehouse under ``root`` from source CSV files; return its sales with product names."""
    build_warehouse(spark, read_sales_csv(spark, path, encoding), root)
    wh = Warehouse(spark, root)
    names = wh.table("dim_product").select("product_id", "product_name")
    sales = wh.table("fact_sales").join(names, "product_id", "left")
    return sales.select("order_id", "customer_id", "product_id", "product_name", "region_id", "order_date",
                        "sales", "quantity", "discount", "profit")


def daily_etl_run(spark: SparkSession, raw: DataFrame, wh: Warehouse, stage: str) -> DataFrame:
    """The scheduled daily run: extract, transform and load, each staging its output under ``stage``.

    * extract writes a UTF-8 CSV copy of the source lines;
    * transform reads it, writes the invalid-date and invalid-region reports
      and stages the clean lines as UTF-8 CSV;
    * load reads the staged clean lines and refreshes the warehouse.

    Each step overwrites its own output, so any step can be retried, and the
    load is insert-if-absent, so rerunning the whole day adds no key twice.
    Returns ``metric, value``.
    """
    extracted, transformed, reports = f"{stage}/extracted", f"{stage}/clean_lines", f"{stage}/reports"
    columns = raw.drop("received_at").columns
    write_csv(raw.select(*columns), extracted)

    lines_read = transform(read_staged_lines(spark, extracted, columns), stage)

    # Counted while they are read for the load: parsing the staged text takes most of the time.
    clean = read_staged_csv(spark, transformed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean_lines = clean.count()
        stats = load_batch(wh, clean, cache_lines=False)
    finally:
        clean.unpersist()

    metrics = [
        ("lines_read", lines_read),
        ("invalid_order_dates", spark.read.parquet(f"{reports}/invalid_order_dates").count()),
        ("invalid_regions", spark.read.parquet(f"{reports}/invalid_regions").count()),
        ("clean_lines", clean_lines),
    ] + [(f"added_{name}", added) for name, _, added, _ in stats]
    return spark.createDataFrame(metrics, "metric string, value bigint")


def file_summary(raw: DataFrame) -> DataFrame:
    """Per source file: ``lines`` read and ``clean_lines`` kept by cleaning."""
    return audits.rejection_summary_by_file(raw).select("src_file", "lines", "clean_lines")


def ingest_new_files(
    spark: SparkSession, raw: DataFrame, wh: Warehouse, ledger: str, max_files: int | None = None
) -> int:
    """Load the source files not yet recorded in the ``ledger`` table, in ascending file name.

    ``max_files`` bounds one run to the next files in order (all when None).
    The files are loaded together, which equals loading them one at a time in
    order because a key takes its first line in file order either way.  The
    ledger is appended only after the load has committed, so a run that stops
    leaves its files unrecorded and the next run loads them again, adding only
    the keys that are still missing.  Returns the number of files loaded.
    """
    summary_schema = "src_file string, lines bigint, clean_lines bigint"
    spark.createDataFrame([], summary_schema).write.mode("ignore").parquet(ledger)
    done = spark.read.schema(summary_schema).parquet(ledger).select("src_file")
    pending = raw.select("src_file").distinct().join(done, "src_file", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("src_file").limit(max_files)
    pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = pending.count()
        if n == 0:
            return 0
        batch = raw.join(pending, "src_file", "left_semi")
        load_batch(wh, cleaning.clean_lines(batch))
        file_summary(batch).write.mode("append").parquet(ledger)
        return n
    finally:
        pending.unpersist()


def drop_day(src_file: str | Column = "src_file") -> Column:
    """Drop day named in a file name ``drop_YYYY-MM-DD_NNN.csv``."""
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    return F.try_to_date(F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def daily_load_replay(raw: DataFrame) -> DataFrame:
    """Orders each drop day adds when the days are loaded one at a time into an empty warehouse.

    Loading day by day in order, an order enters the facts on the day of its
    first clean line, so the replay is computed in one pass: count first lines
    per drop day, with zero for days whose files add nothing, and a running
    total over days.  Columns: ``drop_day, new_orders, total_orders``.
    """
    first = first_lines(cleaning.clean_lines(raw))
    added = first.groupBy(drop_day().alias("drop_day")).agg(F.count(F.lit(1)).alias("new_orders"))
    days = raw.select(drop_day().alias("drop_day")).distinct()
    per_day = days.join(added, "drop_day", "left").fillna(0, ["new_orders"])
    # One row per drop day: the running total is a small single-partition window.
    running = Window.orderBy("drop_day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "drop_day",
        F.col("new_orders").cast("bigint").alias("new_orders"),
        F.sum("new_orders").over(running).cast("bigint").alias("total_orders"),
    )


def refreshed_dashboard(spark: SparkSession, raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Refresh the warehouse with ``raw`` lines, then return the ten dashboard series over it."""
    load_batch(wh, cleaning.clean_lines(raw), cache_lines=False)
    return dashboard_series(wh.tables())
