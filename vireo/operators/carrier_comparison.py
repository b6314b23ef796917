"""Arrival delays of carriers, compared as if all had flown the same airports, months and hours.

A ridge regression gives each carrier, origin, destination, month and departure
hour an effect of its own. Flights are first summed by these five, so the fit
works on the combinations and not on single flights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CIRCUMSTANCES = ["carrier", "origin", "dest", "month", "hour"]


def flown_combinations(flights: DataFrame) -> DataFrame:
    """Flights and mean arrival delay of each combination of carrier, origin, dest, month and hour."""
    delay, time = F.col("arr_delay"), F.col("crs_dep_time")
    flown = flights.where(~F.col("cancelled") & ~F.col("diverted") & (F.abs(delay) < float("inf")) & time.between(0, 2400))
    month = F.concat(F.col("year").cast("string"), F.lit("-"), F.col("month").cast("string"))  # null if either is
    return (flown.select("carrier", "origin", "dest", month.alias("month"), (F.floor(time / 100) % 24).cast("string").alias("hour"),
                         delay.alias("delay")).dropna()
            .groupBy(*CIRCUMSTANCES).agg(F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("delay")))


def adjusted_delays(combinations: DataFrame) -> DataFrame:
    """Each carrier's flights, mean arrival delay, and mean expected delay had it flown the flights of all.

    Base and effects minimise the squared errors over all flights plus the squared
    effects. As the base is free, expected and real delays have the same mean over
    all flights, so a carrier's adjusted delay is that mean plus the distance of
    its effect from the flights' mean effect. ``combinations`` is read several times.
    """
    weight, delay = F.col("flights"), F.col("delay")
    carriers = combinations.groupBy("carrier").agg(F.sum("flights").alias("flights"), (F.sum(delay * weight) / F.sum(weight)).alias("avg_arr_delay"))
    total = combinations.agg(F.sum(weight).alias("flights"), (F.sum(delay * weight) / F.sum(weight)).alias("mean")).first()
    spread = combinations.agg(F.sqrt(F.sum(weight * (delay - F.lit(total["mean"])) ** 2) / F.sum(weight))).first()[0]
    if not spread:  # no flights, or nothing to explain
        return carriers.withColumn("adjusted_arr_delay", F.col("avg_arr_delay"))

    named = combinations.select(weight.cast("double").alias("flights"), "delay", *(F.concat(F.lit("="), c).alias(c) for c in CIRCUMSTANCES))
    numbers, flags = [f"{c}_number" for c in CIRCUMSTANCES], [f"{c}_flags" for c in CIRCUMSTANCES]
    coding = Pipeline(stages=[StringIndexer(inputCols=CIRCUMSTANCES, outputCols=numbers),
                              OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=False),
                              VectorAssembler(inputCols=flags, outputCol="features")]).fit(named)
    # MLlib takes the mean squared error and divides the penalty by the deviation of the delays.
    model = LinearRegression(labelCol="delay", weightCol="flights", regParam=spread / total["flights"], standardization=False,
                             maxIter=1000, tol=1e-12).fit(coding.transform(named))
    names = coding.stages[0].labelsArray[0]  # the carriers' flags come first
    effects = combinations.sparkSession.createDataFrame(
        [(name[1:], float(effect)) for name, effect in zip(names, model.coefficients)], "carrier string, effect double")
    rated = carriers.join(effects, "carrier")
    usual = rated.agg(F.sum(F.col("effect") * weight) / F.sum(weight)).first()[0]
    return rated.select("carrier", "flights", "avg_arr_delay", (F.lit(total["mean"] - usual) + F.col("effect")).alias("adjusted_arr_delay"))
