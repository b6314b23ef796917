"""Adjusted carrier delays against the exact solution of the same least-squares problem."""

import math

import numpy as np
import pytest

from compare import scale_dir
from vireo.operators import flights as fl
from vireo.operators.carrier_comparison import adjusted_delays, flown_combinations
from vireo.plans import flight_jobs
from vireo.sources.tables import read_table

FLIGHT = ("year int, month int, crs_dep_time int, carrier string, origin string, dest string, arr_delay double, "
          "cancelled boolean, diverted boolean")


def exact(rows):
    """Per carrier: flights, mean delay and adjusted delay, from a dense matrix of all flights."""
    kept = [r for r in rows if r["cancelled"] is False and r["diverted"] is False and r["arr_delay"] is not None
            and math.isfinite(r["arr_delay"]) and r["crs_dep_time"] is not None and 0 <= r["crs_dep_time"] <= 2400
            and None not in (r["year"], r["month"], r["carrier"], r["origin"], r["dest"])]
    if not kept:
        return {}
    keys = [[("c", r["carrier"]), ("o", r["origin"]), ("d", r["dest"]), ("m", r["year"], r["month"]), ("h", r["crs_dep_time"] // 100 % 24)]
            for r in kept]
    at = {key: k + 1 for k, key in enumerate(sorted({key for own in keys for key in own}, key=str))}
    x, y = np.zeros((len(kept), len(at) + 1)), np.array([r["arr_delay"] for r in kept])
    x[:, 0] = 1
    for k, own in enumerate(keys):
        x[k, [at[key] for key in own]] = 1
    penalty = np.eye(len(at) + 1)
    penalty[0, 0] = 0
    solved, out = np.linalg.solve(x.T @ x + penalty, x.T @ y), {}
    carriers = [key for key in at if key[0] == "c"]
    others = x.copy()
    others[:, [at[key] for key in carriers]] = 0
    for key in carriers:
        own = x[:, at[key]] == 1
        out[key[1]] = (own.sum(), y[own].mean(), (others @ solved).mean() + solved[at[key]])
    return out


def check(rows, flights):
    expected = exact(flights)
    assert {r["carrier"] for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        count, mean, adjusted = expected[r["carrier"]]
        assert r["flights"] == count and r["avg_arr_delay"] == pytest.approx(mean, rel=1e-9, abs=1e-9)
        assert r["adjusted_arr_delay"] == pytest.approx(adjusted, rel=1e-4, abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_adjusted_delays_of_the_extracts(spark, scale):
    flights = fl.typed_flights(read_table(spark, scale_dir(scale), "flight_records")).select(*[f.split()[0] for f in FLIGHT.split(", ")])
    check(flight_jobs.carrier_delay_adjusted(spark, scale_dir(scale)).collect(), flights.collect())


def test_few_flights(spark):
    row = (2001, 1, 2400, "A", "X", "Y", 10.0, False, False)
    odd = [(2001, None, 5, *row[3:]), (*row[:2], 2401, *row[3:]), (*row[:6], math.nan, False, False), (*row[:6], math.inf, False, False),
           (*row[:7], True, False), (*row[:7], False, None), (*row[:3], None, *row[4:])]
    for rows in ([], [row], [row, row], [row, (2001, 1, 30, "", "X", "Y", -4.0, False, False), row],
                 [row, (2002, 1, 900, "B", "Y", "X", 30.0, False, False), (2002, 1, 900, "A", "Y", "X", 50.0, False, False)]):
        flights = spark.createDataFrame(rows + odd, FLIGHT)
        check(adjusted_delays(flown_combinations(flights)).collect(), flights.collect())
