"""The monthly delay reports from extract files to text outputs, on lines made up for this test."""

import pytest
from pyspark.errors import AnalysisException

from vireo.plans.flight_jobs import flight_delay_reports_from_files
from vireo.sources.tables import FLIGHT_FIELDS


def line(year, month, dep_delay, arr_delay):
    own = {"year": year, "month": month, "dep_delay": dep_delay, "arr_delay": arr_delay}
    return ",".join(own.get(f, "x") for f in FLIGHT_FIELDS)


def text_rows(spark, folder):
    return [tuple(map(float, r["value"].split(","))) for r in spark.read.text(folder).collect()]


def test_reports_from_files(spark, tmp_path):
    files = {
        "2005-a.csv": [line("Year", "Month", "DepDelay", "ArrDelay"), line("2005", "1", "10", "5"),
                       line("2005", "02", " 1.5", "9\t"), line("2005", "1", "NA", "NA"), "2005,1"],
        "2006-b.csv": [line("2006", "1", "20", "6"), line(" Year ", "Month", "1", "1"), line("2006", "2", "2", "10"),
                       line("2006", "2", '"7"', "1")],
        "1999-c.csv": [line("1999", "1", "-500", "-500")],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    out = str(tmp_path / "reports")
    flight_delay_reports_from_files(spark, str(tmp_path / "200*.csv"), out)
    assert text_rows(spark, f"{out}/min_dep_month") == [(2, 1.75, 9.5)]
    assert text_rows(spark, f"{out}/min_arr_month") == [(1, 15, 5.5)]
    assert text_rows(spark, f"{out}/avg_delay_by_month") == [(1, 15, 5.5), (2, 1.75, 9.5)]

    with pytest.raises(AnalysisException):  # earlier reports stay as they are
        flight_delay_reports_from_files(spark, str(tmp_path / "2006*.csv"), out)
    assert spark.read.parquet(f"{out}/monthly_report").where("avg_dep_delay = 15").count() == 1
