"""What the fields of raw extract lines hold, before cleaning rules are set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.functions.text import DECIMAL_RE, full_match, trim_ctl
from vireo.sources.tables import FLIGHT_FIELDS


def profile_fields(lines: DataFrame, fields: list[str] = FLIGHT_FIELDS) -> DataFrame:
    """One row for each text field: missing, padded and numeric values, different ones and the commonest.

    Values are trimmed of control characters and spaces. Every field is counted by
    value first, all fields together in one aggregation; that table gives exact
    distinct counts and the commonest value. Ties go to the smaller value. A table
    without lines still gives a row for each field.
    """
    cells = lines.select(F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in fields))).alias("cell")).select("cell.*")
    value = trim_ctl("raw")
    values = cells.groupBy("field", value.alias("value")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("raw") != value).alias("padded"))
    present = F.col("value").isNotNull()

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    found = values.groupBy("field").agg(
        F.sum("n").alias("lines"), total(~present).alias("nulls"), total(F.col("value") == "NA").alias("na"), F.sum("padded").alias("padded"),
        total(full_match("value", DECIMAL_RE)).alias("numeric"), F.count("value").alias("distinct_values"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("rank"), "value"))).alias("top"))
    named = lines.sparkSession.createDataFrame([(f,) for f in fields], "field string")
    numbers = ["lines", "nulls", "na", "padded", "numeric", "distinct_values"]
    return named.join(found, "field", "left").select(
        "field", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers), F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.rank"), F.lit(0)).alias("top_count"))
