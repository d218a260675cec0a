"""Every state that a request has had, with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import strict_timestamp
from casework.schema import KEY


def request_history(raw: DataFrame) -> DataFrame:
    """One row per request and update time: the state from then on, and when the next one took over.

    Of several versions with one update time the one closed last counts, then the
    greatest status, agency and complaint type. An unknown update time comes
    before all others. Versions are reduced to one per update time before
    requests are put in order, so repeated landings don't weigh on a request.
    """
    fields = ["status", "agency", "complaint_type"]
    state = F.struct(strict_timestamp("closed_date").alias("closed_date"), *fields)
    states = (raw.where(F.col(KEY).isNotNull())
              .groupBy(KEY, strict_timestamp("resolution_action_updated_date").alias("valid_from"))
              .agg(F.max(state).alias("state")))
    order = Window.partitionBy(KEY).orderBy(F.col("valid_from").asc_nulls_first())
    return states.select(KEY, "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
                         F.lead(F.lit(False), 1, True).over(order).alias("is_current"),
                         "state.status", "state.closed_date", "state.agency", "state.complaint_type")
