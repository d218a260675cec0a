"""Scoring how likely a new request is to close within 72 hours.

A Spark ML pipeline learns from past requests (created before a cutoff) and
scores every request created from the cutoff on. Features are what is known
when a request is filed: its classification (complaint type, descriptor,
agency), place (borough, location type), intake channel and the creation
hour, weekday and month. Outcome columns (closed date, status, resolution
text and update time) are never inputs. Categorical values are indexed and
one-hot encoded, unseen values map to an extra bucket; a logistic regression
gives the probability. Training and scoring are distributed; only model
coefficients reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.columns import MICROS_PER_HOUR
from casework.schema import KEY

CATEGORICAL = ["complaint_type", "descriptor", "agency", "borough", "location_type", "open_data_channel_type"]
CALENDAR = ["hour", "weekday", "month"]
HORIZON_HOURS = 72


def modelling_rows(cd: DataFrame, cmp: DataFrame, loc: DataFrame) -> DataFrame:
    """Joined requests with features and the 72-hour label (NULL created dates dropped)."""
    rows = (cd.select(KEY, "created_date", "closed_date", "status", "open_data_channel_type")
            .join(cmp.select(KEY, "complaint_type", "descriptor", "agency").hint("merge"), KEY, "inner")
            .join(loc.select(KEY, "borough", "location_type").hint("merge"), KEY, "inner")
            .where(F.col("created_date").isNotNull()))
    micros = F.unix_micros("closed_date") - F.unix_micros("created_date")
    label = (F.col("status") == "Closed") & F.col("closed_date").isNotNull() & (micros <= HORIZON_HOURS * MICROS_PER_HOUR)
    return rows.select(
        KEY, "created_date",
        *[F.coalesce(F.col(c), F.lit("<none>")).alias(c) for c in CATEGORICAL],
        F.hour("created_date").cast("string").alias("hour"),
        F.dayofweek("created_date").cast("string").alias("weekday"),
        F.month("created_date").cast("string").alias("month"),
        F.coalesce(label, F.lit(False)).cast("double").alias("label"))


def closure_pipeline() -> Pipeline:
    """Index and one-hot encode the features, then fit a logistic regression."""
    cats = CATEGORICAL + CALENDAR
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def closure_time_model(cd: DataFrame, cmp: DataFrame, loc: DataFrame,
                       cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """(unique_key, p_close_72h) for requests created on or after ``cutoff``, trained on earlier ones."""
    rows = modelling_rows(cd, cmp, loc)
    boundary = F.lit(cutoff).cast("timestamp")
    train = rows.where(F.col("created_date") < boundary)
    score = rows.where(F.col("created_date") >= boundary)
    model = closure_pipeline().fit(train)
    scored = model.transform(score)
    return scored.select(KEY, vector_to_array("probability")[1].alias("p_close_72h"))


def scored_with_labels(cd: DataFrame, cmp: DataFrame, loc: DataFrame, scores: DataFrame) -> DataFrame:
    """Scores joined with the observed 72-hour outcome, for evaluating a model."""
    return scores.join(modelling_rows(cd, cmp, loc).select(KEY, "label").hint("merge"), KEY, "inner")
