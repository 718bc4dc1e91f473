"""Estimates of a missing light flag from the air measures, by a logistic model of all readings that have the flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.cleaning import device_stats
from sensorlake.schema import MEASURES


def light_estimates(readings: DataFrame, measures: Sequence[str] = MEASURES, sequence: str = "seq", penalty: float = 0.01) -> DataFrame:
    """``(seq, probability_on)`` for every reading without a light flag that has a finite measure.

    The model has the least mean logarithmic loss plus ``penalty`` times the
    sum of squared weights.  Measures are scaled by the mean and deviation of
    the readings that it learns from; missing and infinite ones count as the
    mean.  If all flags are equal, that flag is certain; without any there is
    nothing to learn from and the result is empty.
    """
    finite = readings.select(sequence, "light", *(F.when(F.abs(m) < float("inf"), F.col(m)).alias(m) for m in measures))
    learning = finite.where("light is not null")
    wanted = finite.where("light is null").where(F.coalesce(*measures).isNotNull())
    lowest, highest = learning.agg(F.min("light"), F.max("light")).first()
    if lowest == highest:
        return wanted.where(F.lit(lowest is not None)).select(sequence, F.lit(float(lowest or 0)).alias("probability_on"))

    stats = device_stats(learning.withColumn("fleet", F.lit(1)), ("fleet",), measures).collect()
    scale = {s.measure: (s.mean, s.std) for s in stats if s.std}
    inputs = [F.coalesce((F.col(m) - mean) / std, F.lit(0.0)) for m, (mean, std) in scale.items()] or [F.lit(0.0)]
    # The library halves the squared weights, and would scale the inputs once more by itself.
    model = LogisticRegression(regParam=2 * penalty, standardization=False, tol=1e-10, maxIter=500).fit(
        learning.select(F.col("light").cast("double").alias("label"), array_to_vector(F.array(*inputs)).alias("features")))
    score = sum((x * float(w) for x, w in zip(inputs, model.coefficients)), F.lit(float(model.intercept)))
    return wanted.select(sequence, (1 / (1 + F.exp(-score))).alias("probability_on"))
