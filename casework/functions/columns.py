"""Typed conversions and checks on feed text, as Spark column expressions.

Every conversion is total: bad text becomes NULL instead of failing the job
(ANSI mode stays on). Regular-expression guards make the accepted text exact,
so that forms Spark would otherwise tolerate (``1.5d``, ``NaN``, missing
milliseconds) are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.schema import ALLOWED_AGENCIES, CITY_BOUNDS, MISSING_TEXT, ZIP_RANGE

# Feed date text: wall-clock time with milliseconds and no zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"

# Decimal text, optionally signed, with an optional exponent and surrounding blanks.
NUMBER_SHAPE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
BLANK_EDGES = r"^\s+|\s+$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_UNIT = {"HOUR": MICROS_PER_HOUR, "DAY": 24 * MICROS_PER_HOUR}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSS`` text; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_SHAPE), F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)))


def to_double(c) -> Column:
    """Decimal text to DOUBLE; commas, words, empty text, NaN and suffixes give NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_SHAPE), F.regexp_replace(c, BLANK_EDGES, "").try_cast("double"))


def outside_bounds(lat, lon, bounds=CITY_BOUNDS) -> Column:
    """True when a known coordinate lies outside the box; a NULL coordinate is never outside."""
    lat_min, lat_max, lon_min, lon_max = bounds
    lat, lon = _col(lat), _col(lon)
    test = (lat < lat_min) | (lat > lat_max) | (lon < lon_min) | (lon > lon_max)
    return F.coalesce(test, F.lit(False))


def invalid_zip(c, zip_range=ZIP_RANGE, sentinel=MISSING_TEXT) -> Column:
    """True when a ZIP is present (NULL reads as the sentinel) but not an integer in range.

    Surrounding blanks are ignored; ZIP+4 forms, words and out-of-range numbers are invalid.
    The check never fails on non-numeric text.
    """
    lo, hi = zip_range
    z = F.coalesce(_col(c), F.lit(sentinel))
    digits = F.regexp_replace(z, BLANK_EDGES, "")
    number = F.when(digits.rlike(r"^[0-9]{1,18}$"), digits.try_cast("long"))
    valid = F.coalesce(number.between(lo, hi), F.lit(False))
    return (z != F.lit(sentinel)) & ~valid


def invalid_agency(c, allowed=ALLOWED_AGENCIES) -> Column:
    """True for a non-NULL agency code that is not exactly on the allowed list."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(list(allowed))


def _int_div(numerator: Column, denominator: Column) -> Column:
    # Integral division truncating toward zero; Spark's % keeps the dividend's sign.
    return ((numerator - numerator % denominator) / denominator).cast("long")


def elapsed_whole(unit: str, start, end) -> Column:
    """Whole elapsed hours or days from start to end, truncated toward zero; negatives stay."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return _int_div(micros, F.lit(MICROS_PER_UNIT[unit]))


def elapsed_hours(start, end) -> Column:
    """Fractional hours from start to end (seconds / 3600); negatives stay."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_HOUR))


def round_half_up_share(part, total) -> Column:
    """100 * part / total rounded half up to 2 decimals in exact integer arithmetic; NULL when total is 0."""
    part, total = _col(part).cast("long"), _col(total).cast("long")
    scaled = _int_div(F.lit(20000) * part + total, F.lit(2) * total)
    return F.when(total != 0, scaled / F.lit(100.0))


def mean_hours(start, end) -> Column:
    """Aggregate: mean of (end - start) in fractional hours over rows where both are known.

    The microsecond differences are summed exactly (decimal), then divided
    once, so the result does not depend on summation order or partitioning
    and cannot overflow. NULL when no row has both times.
    """
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    n = F.count(micros)
    total = F.sum(micros.cast("decimal(38,0)")).cast("double")
    return F.when(n > 0, total / (n * F.lit(float(MICROS_PER_HOUR))))
