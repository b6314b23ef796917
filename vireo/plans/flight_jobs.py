"""Flight-delay jobs: read the raw extract table, run a report, publish it.

Every function takes ``(spark, base_dir)`` where ``base_dir`` holds
``flight_records.parquet`` and returns the report as a DataFrame. Jobs that
persist output write below a fresh run folder in the shared checkpoint root.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.functions.text import trim_ctl
from vireo.operators import flight_network as fn
from vireo.operators import flights as fl
from vireo.operators.carrier_comparison import adjusted_delays, flown_combinations
from vireo.operators.field_profile import profile_fields
from vireo.session import run_folder
from vireo.sources.tables import read_flight_extracts, read_table, write_delimited, write_parquet


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_records")


def publish_flight_delay_reports(spark: SparkSession, report: DataFrame, out_dir: str,
                                 show: bool = True) -> DataFrame:
    """Write the monthly report once, then the three delimited outputs from it.

    The monthly table is written first and re-read, so the three outputs share
    one computation and a lost executor only re-reads a small file.
    Outputs: ``min_dep_month`` and ``min_arr_month`` (month and both means) and
    ``avg_delay_by_month`` (month and both rounded means), each headerless,
    comma-separated, and refused if the folder already exists.
    """
    write_parquet(report, f"{out_dir}/monthly_report")
    saved = spark.read.parquet(f"{out_dir}/monthly_report")
    best_dep = saved.where("is_min_dep").select("month", "avg_dep_delay", "avg_arr_delay")
    best_arr = saved.where("is_min_arr").select("month", "avg_dep_delay", "avg_arr_delay")
    write_delimited(best_dep, f"{out_dir}/min_dep_month")
    write_delimited(best_arr, f"{out_dir}/min_arr_month")
    write_delimited(saved.select("month", "avg_dep_delay_2", "avg_arr_delay_2").orderBy("month"),
                    f"{out_dir}/avg_delay_by_month")
    if show:
        for label, frame in (("lowest mean departure delay", best_dep), ("lowest mean arrival delay", best_arr)):
            for row in frame.take(1):
                print(f"{label}: month={row['month']} avg_dep_delay={row['avg_dep_delay']} "
                      f"avg_arr_delay={row['avg_arr_delay']}")
    return saved


def flight_delay_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly delay means of the 2000s extract files, rounded report and best months."""
    report = fl.flight_delay_report(fl.from_2000s_files(_raw(spark, base_dir)))
    return publish_flight_delay_reports(spark, report, run_folder(spark, "flight_delay_reports"))


def flight_delay_reports_from_files(spark: SparkSession, pattern: str, out_dir: str) -> DataFrame:
    """The same reports straight from comma-separated extract files (e.g. ``/input/200*.csv``)."""
    report = fl.flight_delay_report(read_flight_extracts(spark, pattern))
    return publish_flight_delay_reports(spark, report, out_dir)


def validate_flight_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-file line audit; rejected lines go to a quarantine table with the failing field."""
    raw = _raw(spark, base_dir)
    out_dir = run_folder(spark, "validate_flight_lines")
    write_parquet(fl.rejected_lines(raw), f"{out_dir}/quarantine")
    return fl.line_audit(raw)


def clean_flight_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed flight table, written as Parquet partitioned by year and month.

    ``rebalance`` lets adaptive execution split a month that holds most of the
    lines into several write tasks instead of one.
    """
    typed = fl.typed_flights(_raw(spark, base_dir))
    out = f"{run_folder(spark, 'clean_flight_records')}/flights"
    write_clean_flights(typed, out)
    return spark.read.schema(typed.schema).parquet(out).select(*typed.columns)


def write_clean_flights(typed: DataFrame, path: str) -> None:
    """Write the typed table to the new folder ``path``."""
    write_parquet(typed.hint("rebalance", "year", "month"), path, partition_by=["year", "month"])


def flight_repeat_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.repeat_report(_raw(spark, base_dir))


def delay_by_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.delay_by_year_month(_raw(spark, base_dir))


def delay_by_carrier_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.delay_by_carrier_month(_raw(spark, base_dir))


def delay_by_day_of_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.delay_by_day_of_week(_raw(spark, base_dir))


def delay_by_departure_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.delay_by_departure_hour(_raw(spark, base_dir))


def delay_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.delay_by_origin(_raw(spark, base_dir))


def route_delay_top(spark: SparkSession, base_dir: str, min_flights: int = 20) -> DataFrame:
    return fl.route_delay_top(_raw(spark, base_dir), min_flights=min_flights)


def cancellation_rate_by_carrier_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.cancellation_rate_by_carrier_month(_raw(spark, base_dir))


def carrier_route_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.carrier_route_share(_raw(spark, base_dir))


def on_time_rate_by_carrier_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.on_time_rate_by_carrier_month(_raw(spark, base_dir))


def carrier_rank_within_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.carrier_rank_within_month(_raw(spark, base_dir))


def worst_day_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.worst_day_per_month(_raw(spark, base_dir))


def rolling_7day_dep_delay_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.rolling_7day_dep_delay_by_origin(_raw(spark, base_dir))


def tail_daily_rotations(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.tail_daily_rotations(_raw(spark, base_dir))


def tail_delay_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.tail_delay_propagation(_raw(spark, base_dir))


def delay_cause_breakdown_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.delay_cause_breakdown_by_month(_raw(spark, base_dir))


def delay_percentiles_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.delay_percentiles_by_month(_raw(spark, base_dir))


def distinct_aircraft_by_carrier_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.distinct_aircraft_by_carrier_approx(_raw(spark, base_dir))


def airport_page_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weight of every airport in the network of flown flights."""
    folder = run_folder(spark, "airport_page_rank")
    parts = count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(parts)}"
        write_parquet(df, path)
        return spark.read.schema(df.schema).parquet(path)

    return fn.airport_page_rank(store(fn.routes(fl.typed_flights(_raw(spark, base_dir)))), store)


def missed_connections_by_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    return fn.missed_connections(fl.typed_flights(_raw(spark, base_dir)))


def cancelled_flight_replacements(spark: SparkSession, base_dir: str) -> DataFrame:
    return fn.cancelled_flight_replacements(fl.typed_flights(_raw(spark, base_dir)))


def carrier_delay_adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carriers' arrival delays as if all had flown the same airports, months and hours."""
    flown, folder = flown_combinations(fl.typed_flights(_raw(spark, base_dir))), run_folder(spark, "carrier_delay_adjusted")
    write_parquet(flown, folder)
    return adjusted_delays(spark.read.schema(flown.schema).parquet(folder))


def profile_flight_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of all extract fields over all lines but headers."""
    return profile_fields(_raw(spark, base_dir).where(F.coalesce(trim_ctl("year") != "Year", F.lit(True))))
