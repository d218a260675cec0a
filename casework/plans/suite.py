"""Run the twenty curated-table analyses in one job and store each result as its own table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark import StorageLevel

from casework.operators import analyses
from casework.schema import KEY

# Columns the twenty analyses read from each curated table.
SUITE_COLUMNS = {
    "cd": ["created_date", "status", "closed_date"],
    "loc": ["borough", "incident_zip"],
    "cmp": ["complaint_type", "descriptor", "agency", "agency_name", "vehicle_type"],
}

# name -> (function, inputs it takes, in order)
ANALYSES: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "complaints_by_borough": (analyses.complaints_by_borough, ("loc",)),
    "borough_zip_codes": (analyses.borough_zip_codes, ("loc",)),
    "top_complaint_types": (analyses.top_complaint_types, ("cmp",)),
    "complaint_types_by_zip": (analyses.complaint_types_by_zip, ("cmp", "loc")),
    "top_type_per_borough": (analyses.top_type_per_borough, ("loc", "cmp")),
    "yearly_volume": (analyses.yearly_volume, ("cd",)),
    "hourly_volume": (analyses.hourly_volume, ("cd",)),
    "peak_month_per_type": (analyses.peak_month_per_type, ("cd", "cmp")),
    "hotspots": (analyses.hotspots, ("cmp", "loc")),
    "agency_workload": (analyses.agency_workload, ("cmp",)),
    "agency_complaint_types": (analyses.agency_complaint_types, ("cmp",)),
    "agency_resolution_time": (analyses.agency_resolution_time, ("cd", "cmp")),
    "clearance_rate": (analyses.clearance_rate, ("cd", "cmp")),
    "status_frequency": (analyses.status_frequency, ("cd",)),
    "unresolved_by_borough": (analyses.unresolved_by_borough, ("loc", "cd")),
    "closures_by_month": (analyses.closures_by_month, ("cd",)),
    "closures_by_year": (analyses.closures_by_year, ("cd",)),
    "open_rate_by_type": (analyses.open_rate_by_type, ("cmp", "cd")),
    "resolution_time_by_area": (analyses.resolution_time_by_area, ("loc", "cd")),
    "vehicle_cases": (analyses.vehicle_cases, ("cmp",)),
}


def shared_inputs(cd: DataFrame, loc: DataFrame, cmp: DataFrame,
                  partitions: int | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """One key-partitioned relation serving all analyses, and per-table views of it.

    The three tables' needed columns are full-outer joined on the key with a
    presence flag per table, hash-partitioned by the key and persisted. Each
    view keeps the rows present in its table, so an analysis pairing two views
    keeps inner-join semantics; being projections of one key-partitioned
    relation, the views join without an exchange. Returns (views, persisted).
    """
    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(KEY, *SUITE_COLUMNS[tag], F.lit(True).alias(f"in_{tag}"))

    joined = side(cd, "cd").join(side(loc, "loc"), KEY, "full").join(side(cmp, "cmp"), KEY, "full")
    keyed = joined.repartition(partitions, KEY) if partitions else joined.repartition(KEY)
    persisted = keyed.persist(StorageLevel.MEMORY_AND_DISK)
    views = {tag: persisted.where(F.col(f"in_{tag}")).select(KEY, *cols) for tag, cols in SUITE_COLUMNS.items()}
    return views, persisted


def run_suite(spark: SparkSession, cd: DataFrame, loc: DataFrame, cmp: DataFrame, out_root: str,
              parallel_jobs: int = 4, share_inputs: bool = True) -> DataFrame:
    """Write every analysis to ``out_root/<name>`` and return (analysis, n_rows, path) read back.

    Results are aggregates; each is rebalanced into a few files by adaptive
    execution (no single-task coalesce, so the final aggregation and sort stay
    parallel). Up to
    ``parallel_jobs`` analyses run as concurrent Spark jobs, so the cluster is
    not left idle while one small final stage finishes. With
    ``share_inputs`` the tables are read and joined once (:func:`shared_inputs`)
    instead of once per analysis.
    """
    persisted = None
    if share_inputs:
        inputs, persisted = shared_inputs(cd, loc, cmp)
    else:
        inputs = {"cd": cd, "loc": loc, "cmp": cmp}
    paths = {name: f"{out_root.rstrip('/')}/{name}" for name in ANALYSES}

    def write(name: str) -> None:
        """Compute one analysis and store it."""
        fn, args = ANALYSES[name]
        fn(*[inputs[a] for a in args]).hint("rebalance").write.mode("overwrite").parquet(paths[name])

    try:
        with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
            for done in [pool.submit(write, name) for name in ANALYSES]:
                done.result()
    finally:
        if persisted is not None:
            persisted.unpersist()
    summary = None
    for name, path in paths.items():
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("analysis"), "n_rows", F.lit(path).alias("path"))
        summary = one if summary is None else summary.unionByName(one)
    return summary
