"""Flight-delay reporting over raw extract lines.

Input is a table of raw extract lines: ``src_file``, ``line_no`` and the 29
text fields of :data:`vireo.sources.tables.FLIGHT_FIELDS`. Lines are dirty
(repeated headers, padding, ``NA``, junk numbers), so every report starts by
classifying lines with JVM-side column expressions; nothing leaves the JVM.

Aggregations are plain ``groupBy`` plans: Spark combines partial aggregates on
the map side before the shuffle, so a hot airport or carrier costs one partial
row per task, not one row per line. Windows run only on pre-aggregated rows
(one per airport and day, or per carrier and month), never on raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.functions.text import (
    DECIMAL_RE, FOUR_DIGITS_RE, UNSIGNED_INT_RE, decimal_or_null, flag_or_null,
    full_match, int_or_null, round_half_away, trim_ctl, upper_trim,
)
from vireo.sources.tables import FLIGHT_FIELDS

CAUSE_FIELDS = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]
LATE_MINUTES = 15


# ---------------------------------------------------------------- line rules

def is_header() -> Column:
    """A header line: null year, or a year field that trims to ``Year``."""
    return F.col("year").isNull() | (trim_ctl("year") == "Year")


def has_valid_delays() -> Column:
    """Non-header line with a numeric month and both delays well formed."""
    return (~is_header()
            & full_match(trim_ctl("month"), UNSIGNED_INT_RE)
            & full_match(trim_ctl("dep_delay"), DECIMAL_RE)
            & full_match(trim_ctl("arr_delay"), DECIMAL_RE))


def has_valid_year() -> Column:
    return full_match(trim_ctl("year"), FOUR_DIGITS_RE)


def month_value() -> Column:
    """Month as a 32-bit integer; null when it does not fit."""
    return trim_ctl("month").try_cast("int").alias("month")


def year_value() -> Column:
    return trim_ctl("year").try_cast("int").alias("year")


def dep_delay_value() -> Column:
    return trim_ctl("dep_delay").try_cast("double")


def arr_delay_value() -> Column:
    return trim_ctl("arr_delay").try_cast("double")


def flight_date() -> Column:
    """Calendar date from trimmed year, month and day; null if not a real date."""
    y, m, d = (trim_ctl(c) for c in ("year", "month", "day_of_month"))
    ok = full_match(y, FOUR_DIGITS_RE) & full_match(m, UNSIGNED_INT_RE) & full_match(d, UNSIGNED_INT_RE)
    text = F.format_string("%s-%02d-%02d", y, m.try_cast("int"), d.try_cast("int"))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def counting_tail() -> Column:
    """Tail number if it names a real aircraft (3-8 letters/digits, a letter and a non-zero digit)."""
    t = F.upper(trim_ctl("tail_num"))
    ok = (full_match(t, r"\A[A-Z0-9]{3,8}\z") & full_match(t, r"\A.*[A-Z].*\z")
          & full_match(t, r"\A.*[1-9].*\z"))
    return F.when(ok, t)


def valid_lines(raw: DataFrame, four_digit_year: bool = False) -> DataFrame:
    """Lines usable for delay means, with ``month``, ``dep``, ``arr`` typed."""
    cond = has_valid_delays()
    if four_digit_year:
        cond = cond & has_valid_year()
    return raw.where(cond).select(
        "*", month_value().alias("m"), dep_delay_value().alias("dep"), arr_delay_value().alias("arr"))


# ---------------------------------------------------------------- monthly report

def monthly_delay_means(raw: DataFrame) -> DataFrame:
    """Mean departure and arrival delay per month value, null month included."""
    return (valid_lines(raw)
            .groupBy(F.col("m").alias("month"))
            .agg(F.avg("dep").alias("avg_dep_delay"), F.avg("arr").alias("avg_arr_delay")))


def _best_month(monthly: DataFrame, metric: str) -> Column:
    """Month of the lowest ``metric``; ties to the smaller month, null month last."""
    best = monthly.agg(F.min(F.struct(F.col(metric), F.col("month").isNull(), F.col("month"))).alias("b"))
    return best.select(F.col("b.month")).scalar()


def flight_delay_report(raw: DataFrame) -> DataFrame:
    """Monthly means, their 2-place rounding, and flags for the best months.

    The best-month flags compare each month with a one-row scalar subquery, so
    the monthly table is never funnelled through a single window partition.
    """
    monthly = monthly_delay_means(raw)
    return monthly.select(
        "month", "avg_dep_delay", "avg_arr_delay",
        round_half_away("avg_dep_delay", 2).alias("avg_dep_delay_2"),
        round_half_away("avg_arr_delay", 2).alias("avg_arr_delay_2"),
        F.col("month").eqNullSafe(_best_month(monthly, "avg_dep_delay")).alias("is_min_dep"),
        F.col("month").eqNullSafe(_best_month(monthly, "avg_arr_delay")).alias("is_min_arr"),
    )


def from_2000s_files(raw: DataFrame) -> DataFrame:
    """Only lines of extract files named ``200*.csv``."""
    return raw.where(F.col("src_file").startswith("200") & F.col("src_file").endswith(".csv"))


# ---------------------------------------------------------------- line audit

def line_audit(raw: DataFrame) -> DataFrame:
    """Per file: all, header, invalid, valid and late-filed lines."""
    header = is_header()
    valid = has_valid_delays()
    other_year = valid & (trim_ctl("year") != F.substring("src_file", 1, 4))
    return raw.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(header).alias("header_lines"),
        F.count_if(~header & ~valid).alias("invalid_lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(F.coalesce(other_year, F.lit(False))).alias("other_year_lines"),
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Non-header lines that fail validation, with the first failing field."""
    reason = (F.when(~full_match(trim_ctl("month"), UNSIGNED_INT_RE), "month")
              .when(~full_match(trim_ctl("dep_delay"), DECIMAL_RE), "dep_delay")
              .otherwise("arr_delay"))
    return (raw.where(~is_header() & ~has_valid_delays())
            .select("src_file", "line_no", reason.alias("failed_field"), *FLIGHT_FIELDS))


def repeat_report(raw: DataFrame) -> DataFrame:
    """Per file: lines, distinct lines (all columns compared) and repeats.

    Equal lines are collapsed by a first aggregation over every column, which
    Spark pre-aggregates per task, so a chunk delivered many times shrinks
    before it is shuffled.
    """
    cols = ["src_file", "line_no", *FLIGHT_FIELDS]
    per_line = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (per_line.groupBy("src_file")
            .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
            .select("src_file", "lines", "distinct_lines",
                    (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines")))


# ---------------------------------------------------------------- typed table

def typed_flights(raw: DataFrame) -> DataFrame:
    """One typed row per distinct non-header line."""
    distinct = raw.where(~is_header()).dropDuplicates(["src_file", "line_no", *FLIGHT_FIELDS])
    out = []
    for name in ["year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time",
                 "arr_time", "crs_arr_time"]:
        out.append(int_or_null(name).alias(name))
    out.append(_upper_text_or_null("unique_carrier").alias("carrier"))
    out.append(int_or_null("flight_num").alias("flight_num"))
    out.append(_text_or_null("tail_num").alias("tail_num"))
    for name in ["actual_elapsed_time", "crs_elapsed_time", "air_time"]:
        out.append(int_or_null(name).alias(name))
    out.append(decimal_or_null("arr_delay").alias("arr_delay"))
    out.append(decimal_or_null("dep_delay").alias("dep_delay"))
    out.append(_upper_text_or_null("origin").alias("origin"))
    out.append(_upper_text_or_null("dest").alias("dest"))
    for name in ["distance", "taxi_in", "taxi_out"]:
        out.append(int_or_null(name).alias(name))
    out.append(flag_or_null("cancelled").alias("cancelled"))
    out.append(_text_or_null("cancellation_code").alias("cancellation_code"))
    out.append(flag_or_null("diverted").alias("diverted"))
    for name in CAUSE_FIELDS:
        out.append(int_or_null(name).alias(name))
    return distinct.select("src_file", "line_no", *out)


def _text_or_null(name: str) -> Column:
    t = trim_ctl(name)
    return F.when((t != "") & (t != "NA"), t)


def _upper_text_or_null(name: str) -> Column:
    t = F.upper(_text_or_null(name))
    return t


# ---------------------------------------------------------------- grouped reports

def delay_by_year_month(raw: DataFrame) -> DataFrame:
    v = valid_lines(raw, four_digit_year=True)
    return v.groupBy(year_value(), F.col("m").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("dep").alias("avg_dep_delay"),
        F.avg("arr").alias("avg_arr_delay"))


def delay_by_carrier_month(raw: DataFrame) -> DataFrame:
    v = valid_lines(raw)
    return v.groupBy(upper_trim("unique_carrier").alias("carrier"), F.col("m").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("dep").alias("avg_dep_delay"),
        F.avg("arr").alias("avg_arr_delay"))


def delay_by_day_of_week(raw: DataFrame) -> DataFrame:
    """Mean delays, flight count and late-arrival share per filed day of the week.

    The day is the extract's own 1-7 code, typed strictly; lines with a
    missing or malformed code form the null group rather than being dropped.
    """
    v = valid_lines(raw)
    return v.groupBy(int_or_null("day_of_week").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("dep").alias("avg_dep_delay"),
        F.avg("arr").alias("avg_arr_delay"),
        F.avg((F.col("arr") >= LATE_MINUTES).cast("double")).alias("late_arrival_share"))


def scheduled_departure_hour() -> Column:
    """Hour 0-23 of the scheduled departure (hhmm, 0-2400, minutes below 60; 2400 is 0), else null."""
    t = int_or_null("crs_dep_time")
    ok = (t >= 0) & (t <= 2400) & (t % 100 < 60)
    return F.when(ok, (F.floor(t / 100) % 24).cast("int"))


def delay_by_departure_hour(raw: DataFrame) -> DataFrame:
    """Mean delays, flight count and late-departure share per scheduled departure hour.

    Shows how delay builds up through the day; lines with a missing or
    impossible scheduled time form the null group.
    """
    v = valid_lines(raw)
    return v.groupBy(scheduled_departure_hour().alias("dep_hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("dep").alias("avg_dep_delay"),
        F.avg("arr").alias("avg_arr_delay"),
        F.avg((F.col("dep") >= LATE_MINUTES).cast("double")).alias("late_departure_share"))


def delay_by_origin(raw: DataFrame) -> DataFrame:
    v = valid_lines(raw)
    taxi = trim_ctl("taxi_out")
    taxi_value = F.when(full_match(taxi, UNSIGNED_INT_RE), taxi.try_cast("double"))
    return v.groupBy(upper_trim("origin").alias("origin")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("dep").alias("avg_dep_delay"),
        F.avg((F.col("dep") > LATE_MINUTES).cast("double")).alias("late_share"),
        F.avg(taxi_value).alias("avg_taxi_out"))


def route_delay_top(raw: DataFrame, min_flights: int = 20, top: int = 20) -> DataFrame:
    """The ``top`` routes by mean arrival delay among routes with enough flights.

    ``orderBy(...).limit(n)`` plans as a top-k (``TakeOrderedAndProject``), so each
    task keeps only its best ``n`` routes.
    """
    v = valid_lines(raw).select(upper_trim("origin").alias("origin"), upper_trim("dest").alias("dest"),
                                "dep", "arr")
    routes = (v.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
              .groupBy("origin", "dest")
              .agg(F.count(F.lit(1)).alias("flights"), F.avg("arr").alias("avg_arr_delay"),
                   F.avg("dep").alias("avg_dep_delay"))
              .where(F.col("flights") >= min_flights))
    order = [F.col("avg_arr_delay").desc(), F.col("origin").asc(), F.col("dest").asc()]
    best = routes.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "origin", "dest", "flights", "avg_arr_delay", "avg_dep_delay")


def cancellation_rate_by_carrier_month(raw: DataFrame) -> DataFrame:
    cancelled = trim_ctl("cancelled")
    scheduled = (~is_header() & full_match(trim_ctl("month"), UNSIGNED_INT_RE)
                 & cancelled.isin("0", "1"))
    return (raw.where(scheduled)
            .groupBy(upper_trim("unique_carrier").alias("carrier"), month_value())
            .agg(F.count(F.lit(1)).alias("scheduled"), F.count_if(cancelled == "1").alias("cancelled"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("scheduled")))


def carrier_route_share(raw: DataFrame) -> DataFrame:
    """Each carrier's share of the scheduled flights on a route, per year and month.

    Scheduled lines are non-header lines with a four-digit year, a numeric
    month and a cancellation flag of 0 or 1 (cancelled flights count: they
    were scheduled). Lines are counted per carrier first, so the window over
    a route and month only sees one row per carrier, however busy the route.
    ``carrier_rank`` is 1 for the carrier with the most flights; ties share it.
    """
    scheduled = (~is_header() & has_valid_year() & full_match(trim_ctl("month"), UNSIGNED_INT_RE)
                 & trim_ctl("cancelled").isin("0", "1"))
    keyed = raw.where(scheduled).select(
        year_value(), month_value(), upper_trim("origin").alias("origin"), upper_trim("dest").alias("dest"),
        upper_trim("unique_carrier").alias("carrier"))
    per_carrier = (keyed.where(F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("carrier").isNotNull())
                   .groupBy("year", "month", "origin", "dest", "carrier")
                   .agg(F.count(F.lit(1)).alias("flights")))
    route = Window.partitionBy("year", "month", "origin", "dest")
    return per_carrier.select(
        "year", "month", "origin", "dest", "carrier", "flights",
        F.sum("flights").over(route).alias("route_flights"),
        (F.col("flights") / F.sum("flights").over(route)).alias("share"),
        F.rank().over(route.orderBy(F.col("flights").desc())).cast("int").alias("carrier_rank"))


def on_time_rate_by_carrier_month(raw: DataFrame) -> DataFrame:
    v = valid_lines(raw).where((trim_ctl("cancelled") == "0") & (trim_ctl("diverted") == "0"))
    return (v.groupBy(upper_trim("unique_carrier").alias("carrier"), F.col("m").alias("month"))
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("arr") < LATE_MINUTES).alias("on_time"))
            .withColumn("on_time_rate", F.col("on_time") / F.col("flights")))


def carrier_rank_within_month(raw: DataFrame) -> DataFrame:
    """Carriers ranked by mean arrival delay inside each year and month.

    The window runs over (year, month) partitions of the per-carrier rows,
    which hold one row per carrier.
    """
    v = valid_lines(raw, four_digit_year=True).select(
        year_value(), F.col("m").alias("month"), upper_trim("unique_carrier").alias("carrier"), "arr")
    per = (v.where(F.col("carrier").isNotNull())
           .groupBy("year", "month", "carrier")
           .agg(F.count(F.lit(1)).alias("flights"), F.avg("arr").alias("avg_arr_delay")))
    w = Window.partitionBy("year", "month").orderBy("avg_arr_delay")
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def worst_day_per_month(raw: DataFrame) -> DataFrame:
    v = (valid_lines(raw, four_digit_year=True)
         .where(full_match(trim_ctl("day_of_month"), UNSIGNED_INT_RE))
         .select(year_value(), F.col("m").alias("month"),
                 trim_ctl("day_of_month").try_cast("int").alias("day"), "dep"))
    daily = v.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("dep").alias("avg_dep_delay"))
    # Highest mean first, then the earliest day: the minimum of (-mean, day).
    key = F.struct((-F.col("avg_dep_delay")).alias("neg"),
                   F.coalesce(F.col("day"), F.lit(2 ** 31 - 1)).alias("d"),
                   F.col("day"), F.col("flights"), F.col("avg_dep_delay"))
    best = daily.groupBy("year", "month").agg(F.min(key).alias("b"))
    return best.select("year", "month", F.col("b.day").alias("day"), F.col("b.flights").alias("flights"),
                       F.col("b.avg_dep_delay").alias("avg_dep_delay"))


def rolling_7day_dep_delay_by_origin(raw: DataFrame) -> DataFrame:
    """Trailing seven-day departure delay per origin and flight day.

    Lines are first reduced to one row per origin and day; the range window
    then runs over those daily rows, so a hub with many lines still yields a
    partition of at most one row per calendar day.
    """
    v = (valid_lines(raw, four_digit_year=True)
         .select(upper_trim("origin").alias("origin"), flight_date().alias("flight_date"), "dep")
         .where(F.col("origin").isNotNull() & F.col("flight_date").isNotNull()))
    daily = v.groupBy("origin", "flight_date").agg(
        F.count(F.lit(1)).alias("flights_day"), F.sum("dep").alias("dep_sum"))
    w = (Window.partitionBy("origin").orderBy(F.unix_date("flight_date")).rangeBetween(-6, 0))
    return daily.select(
        "origin", "flight_date", "flights_day",
        F.sum("flights_day").over(w).alias("flights_7d"),
        (F.sum("dep_sum").over(w) / F.sum("flights_day").over(w)).alias("avg_dep_delay_7d"))


def _rotation_lines(raw: DataFrame) -> DataFrame:
    """Distinct flown lines with a counting tail, a real date and scheduled times."""
    distinct = raw.where(~is_header()).dropDuplicates(["src_file", "line_no", *FLIGHT_FIELDS])
    dep_t, arr_t = trim_ctl("crs_dep_time"), trim_ctl("crs_arr_time")
    return (distinct
            .where((trim_ctl("cancelled") == "0") & full_match(dep_t, UNSIGNED_INT_RE)
                   & full_match(arr_t, UNSIGNED_INT_RE))
            .select("*", counting_tail().alias("tail"), flight_date().alias("flight_date"),
                    dep_t.try_cast("int").alias("crs_dep"), arr_t.try_cast("int").alias("crs_arr"))
            .where(F.col("tail").isNotNull() & F.col("flight_date").isNotNull()))


def tail_daily_rotations(raw: DataFrame) -> DataFrame:
    lines = _rotation_lines(raw)
    return lines.groupBy(F.col("tail").alias("tail_num"), "flight_date").agg(
        F.count(F.lit(1)).alias("legs"),
        F.min("crs_dep").alias("first_crs_dep"),
        F.max(F.struct("crs_dep", "crs_arr")).getField("crs_arr").alias("last_crs_arr"),
        F.countDistinct(upper_trim("origin")).alias("origins"))


def tail_delay_propagation(raw: DataFrame) -> DataFrame:
    """Each leg from the second on, paired with the aircraft's previous leg that day."""
    lines = _rotation_lines(raw).where(has_valid_delays())
    # Legs sharing a time, file and line number are ordered by their raw fields,
    # so the numbering is the same on every run.
    w = Window.partitionBy("tail", "flight_date").orderBy(
        "crs_dep", "src_file", "line_no", "dest", "arr_delay", "dep_delay", "origin", "dep_time")
    legs = lines.select(
        F.col("tail").alias("tail_num"), "flight_date",
        F.row_number().over(w).cast("int").alias("leg"),
        F.lag(upper_trim("dest")).over(w).alias("prev_dest"),
        upper_trim("origin").alias("origin"),
        F.lag(arr_delay_value()).over(w).alias("prev_arr_delay"),
        dep_delay_value().alias("dep_delay"))
    return legs.where(F.col("leg") >= 2)


def delay_cause_breakdown_by_month(raw: DataFrame) -> DataFrame:
    cond = ~is_header() & has_valid_year() & full_match(trim_ctl("month"), UNSIGNED_INT_RE)
    for name in CAUSE_FIELDS:
        cond = cond & full_match(trim_ctl(name), UNSIGNED_INT_RE)
    names = ["carrier_minutes", "weather_minutes", "nas_minutes", "security_minutes", "late_aircraft_minutes"]
    agg = raw.where(cond).groupBy(year_value(), month_value()).agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.sum(trim_ctl(c).try_cast("long")).alias(n) for c, n in zip(CAUSE_FIELDS, names)])
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return (agg.withColumn("total_minutes", total)
            .withColumn("late_aircraft_share",
                        F.when(F.col("total_minutes") != 0,
                               F.col("late_aircraft_minutes") / F.col("total_minutes"))))


def delay_percentiles_by_month(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per month.

    ``percentile_approx`` merges fixed-size sketches per task, so memory does
    not grow with the number of lines in a month.
    """
    v = valid_lines(raw)
    q = F.percentile_approx("dep", [0.5, 0.9], accuracy)
    return (v.groupBy(F.col("m").alias("month"))
            .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
            .select("month", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def distinct_aircraft_by_carrier_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tail numbers per carrier."""
    lines = raw.where(~is_header()).select(upper_trim("unique_carrier").alias("carrier"),
                                           counting_tail().alias("tail"))
    return (lines.where(F.col("carrier").isNotNull())
            .groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.approx_count_distinct("tail", rsd).alias("aircraft"),
                 F.count("tail").alias("tails"))
            .where(F.col("tails") > 0)
            .select("carrier", "flights", "aircraft"))


def late_arrival_training_rows(raw: DataFrame) -> DataFrame:
    """Completed valid flights with model inputs and the late-arrival target."""
    v = valid_lines(raw).where((trim_ctl("cancelled") == "0") & (trim_ctl("diverted") == "0"))
    crs = trim_ctl("crs_dep_time")
    hour = F.when(full_match(crs, UNSIGNED_INT_RE), F.floor(crs.try_cast("int") / 100))
    return v.select(
        "src_file", "line_no",
        F.col("dep").alias("dep_delay"),
        F.coalesce(F.col("m"), F.lit(-1)).cast("double").alias("month"),
        F.coalesce(hour, F.lit(-1)).cast("double").alias("dep_hour"),
        F.coalesce(upper_trim("unique_carrier"), F.lit("?")).alias("carrier"),
        F.coalesce(upper_trim("origin"), F.lit("?")).alias("origin"),
        F.coalesce(upper_trim("dest"), F.lit("?")).alias("dest"),
        (F.col("arr") >= LATE_MINUTES).cast("double").alias("late"))
