import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, duck
from compare import scale_dir
from vireo.operators import flights as fl
from vireo.operators import flights_sql as sql
from vireo.sources.tables import read_table

CASES = [
    ("flight_delay_report", lambda raw: fl.flight_delay_report(fl.from_2000s_files(raw)), sql.FLIGHT_DELAY_REPORT_SQL),
    ("line_audit", fl.line_audit, sql.LINE_AUDIT_SQL),
    ("repeat_report", fl.repeat_report, sql.REPEAT_REPORT_SQL),
    ("delay_by_year_month", fl.delay_by_year_month, sql.DELAY_BY_YEAR_MONTH_SQL),
    ("delay_by_carrier_month", fl.delay_by_carrier_month, sql.DELAY_BY_CARRIER_MONTH_SQL),
    ("delay_by_origin", fl.delay_by_origin, sql.DELAY_BY_ORIGIN_SQL),
    ("delay_by_day_of_week", fl.delay_by_day_of_week, sql.DELAY_BY_DAY_OF_WEEK_SQL),
    ("delay_by_departure_hour", fl.delay_by_departure_hour, sql.DELAY_BY_DEPARTURE_HOUR_SQL),
    ("route_delay_top", fl.route_delay_top, sql.ROUTE_DELAY_TOP_SQL),
    ("cancellation_rate", fl.cancellation_rate_by_carrier_month, sql.CANCELLATION_RATE_SQL),
    ("on_time_rate", fl.on_time_rate_by_carrier_month, sql.ON_TIME_RATE_SQL),
    ("carrier_route_share", fl.carrier_route_share, sql.CARRIER_ROUTE_SHARE_SQL),
    ("carrier_rank", fl.carrier_rank_within_month, sql.CARRIER_RANK_SQL),
    ("worst_day", fl.worst_day_per_month, sql.WORST_DAY_SQL),
    ("rolling_7day", fl.rolling_7day_dep_delay_by_origin, sql.ROLLING_7DAY_SQL),
    ("tail_daily_rotations", fl.tail_daily_rotations, sql.TAIL_DAILY_ROTATIONS_SQL),
    ("tail_delay_propagation", fl.tail_delay_propagation, sql.TAIL_DELAY_PROPAGATION_SQL),
    ("delay_cause", fl.delay_cause_breakdown_by_month, sql.DELAY_CAUSE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,statement", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, build, statement):
    base = scale_dir(scale)
    assert_matches_sql(build(read_table(spark, base, "flight_records")), base, statement)


def test_scheduled_departure_hour_edges(spark):
    # Made-up scheduled times: padding, midnight as 2400, impossible minutes, signs and junk.
    cases = [(" 0005\t", 0), ("2400", 0), ("2359", 23), ("1230", 12), ("2460", None), ("1275", None),
             ("-5", None), ("+5", None), ("NA", None), ("", None), (None, None), ("99999999999", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "crs_dep_time string")
    got = [r[0] for r in df.select(fl.scheduled_departure_hour()).collect()]
    assert got == [want for _, want in cases]
