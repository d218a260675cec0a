"""Writing raw and curated data.

* Raw rows are append-only, partitioned by creation year and month, so a
  refresh can prune to the months it touches.
* Curated tables are partitioned the same way (month of the request's
  ``created_date``) and rewritten with dynamic partition overwrite: only the
  months present in the written rows are replaced.
* Catalog tables can be bucketed on ``unique_key`` so that the fact-to-fact
  joins of the analyses run without a shuffle.

Writers never remove anything; callers choose fresh or existing folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions import duck, strict_timestamp
from casework.schema import KEY

PARTITION_COLUMNS = ["created_year", "created_month"]


def with_creation_month(df: DataFrame, created=None) -> DataFrame:
    """Add ``created_year`` and ``created_month`` (int) from a creation time; NULL when unknown.

    ``created`` defaults to parsing the raw ``created_date`` text strictly.
    """
    ts = created if created is not None else strict_timestamp("created_date")
    return df.withColumns({"created_year": F.year(ts), "created_month": F.month(ts)})


def write_snapshot(df: DataFrame, path: str, n_files: int | None = None) -> None:
    """Replace the dataset at ``path`` with ``df``.

    The number of files is bounded: ``n_files`` when given, else one file per
    advisory-sized partition chosen by adaptive execution (a rebalance, not a
    single-task coalesce).
    """
    out = df.repartition(n_files) if n_files else df.hint("rebalance")
    out.write.mode("overwrite").parquet(path)


def append_raw(df: DataFrame, path: str, replace: bool = False) -> None:
    """Append raw rows to a landing folder partitioned by creation year and month.

    Existing files are never touched; a second append repeats every row. With
    ``replace`` the folder holds these rows alone, for batches that may be replayed.
    Rows are rebalanced on the partition columns so that each month is written
    by a few evenly sized tasks, even when one month holds most of the data.
    """
    out = with_creation_month(df)
    (out.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite" if replace else "append").option("partitionOverwriteMode", "static")
        .partitionBy(*PARTITION_COLUMNS).parquet(path))


def creation_months(cd: DataFrame) -> DataFrame:
    """(unique_key, created_year, created_month) of every request in case_details."""
    return with_creation_month(cd.select(KEY, "created_date"), F.col("created_date")).drop("created_date")


def write_month_folders(df: DataFrame, path: str, partition_columns) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    cols = list(partition_columns)
    (df.hint("rebalance", *cols)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols).parquet(path))


def write_partitioned_months(df: DataFrame, path: str) -> None:
    """Overwrite only the creation months present in ``df`` (dynamic partition overwrite)."""
    write_month_folders(df, path, PARTITION_COLUMNS)


def write_curated(cd: DataFrame, loc: DataFrame, cmp: DataFrame, root: str) -> dict[str, str]:
    """Write the three curated tables under ``root``, partitioned by the request's creation month.

    The month comes from ``case_details.created_date``; location and complaint
    rows take it through a join on the key (NULL when the key is absent from
    case_details). Months not present in the input stay untouched.
    """
    months = creation_months(cd)
    paths = {name: f"{root.rstrip('/')}/{name}" for name in ("case_details", "case_location", "case_complaint")}
    write_partitioned_months(with_creation_month(cd, F.col("created_date")), paths["case_details"])
    write_partitioned_months(loc.join(months.hint("merge"), KEY, "left"), paths["case_location"])
    write_partitioned_months(cmp.join(months.hint("merge"), KEY, "left"), paths["case_complaint"])
    return paths


def write_slices(wide: DataFrame, tables: dict[str, list[str]], root: str) -> dict[str, str]:
    """Write column slices of one wide table under ``root``, partitioned by creation month.

    All slices share the wide table's rows, so the creation month comes from
    its ``created_date`` directly and no join is needed.
    """
    with_months = with_creation_month(wide, F.col("created_date"))
    paths = {}
    for name, cols in tables.items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        write_partitioned_months(with_months.select(*cols, *PARTITION_COLUMNS), paths[name])
    return paths


def append_table(df: DataFrame, name: str, fmt: str = "parquet", buckets: int | None = None,
                 location: str | None = None, replace: bool = False) -> None:
    """Append to a catalog table, creating it (optionally bucketed on the key) when absent.

    An existing table keeps its own layout: rows are inserted in the table's
    column order and bucketed the way the table was created. With ``replace``
    the table then holds these rows alone.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=replace)
        return
    writer = df.write.format(fmt).mode("append")
    if buckets:
        writer = writer.bucketBy(buckets, KEY).sortBy(KEY)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def compact_files(df: DataFrame, path: str, n_files: int) -> None:
    """Rewrite ``df`` at ``path`` as ``n_files`` evenly sized files (round-robin, no single writer)."""
    df.repartition(n_files).write.mode("overwrite").parquet(path)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet data files below ``path`` (for checking file counts)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, it = [], fs.listFiles(hadoop_path, True)
    while it.hasNext():
        p = it.next().getPath().toString()
        if p.endswith(".parquet"):
            files.append(p)
    return files


# DuckDB statements stating what the written folders hold when read back
# (views raw_requests and case_details).

WRITE_SNAPSHOT_SQL = "SELECT * FROM raw_requests"
COMPACT_FILES_SQL = "SELECT * FROM raw_requests"
APPEND_TABLE_SQL = "SELECT * FROM case_details"
APPEND_RAW_SQL = (
    "SELECT *, CAST(extract(year FROM {ts}) AS INTEGER) AS created_year, "
    "CAST(extract(month FROM {ts}) AS INTEGER) AS created_month FROM raw_requests"
).format(ts=duck.ts("created_date"))
WRITE_CURATED_SQL = (
    "SELECT *, CAST(extract(year FROM created_date) AS INTEGER) AS created_year, "
    "CAST(extract(month FROM created_date) AS INTEGER) AS created_month FROM case_details"
)
