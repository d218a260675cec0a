"""Column expressions used across the jobs; all built-in, JVM-side Spark functions."""

from casework.functions.columns import (
    TIMESTAMP_FORMAT,
    elapsed_hours,
    elapsed_whole,
    invalid_agency,
    invalid_zip,
    mean_hours,
    outside_bounds,
    round_half_up_share,
    strict_timestamp,
    to_double,
)

__all__ = [
    "TIMESTAMP_FORMAT",
    "elapsed_hours",
    "elapsed_whole",
    "invalid_agency",
    "invalid_zip",
    "mean_hours",
    "outside_bounds",
    "round_half_up_share",
    "strict_timestamp",
    "to_double",
]
