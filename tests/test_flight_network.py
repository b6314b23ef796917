"""Flight network reports against plain Python over the same flights."""

import datetime as dt
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import scale_dir
from vireo.operators import flight_network as fn
from vireo.operators import flights as fl
from vireo.operators.field_profile import profile_fields
from vireo.plans import flight_jobs as fj
from vireo.sources.tables import FLIGHT_FIELDS, read_table

SCALES = ["sf0.01", "odd"]
TYPED = ("year int, month int, day_of_month int, crs_dep_time int, crs_arr_time int, carrier string, origin string, dest string, "
         "arr_delay double, dep_delay double, cancelled boolean, diverted boolean")


def typed(spark, scale):
    return fl.typed_flights(read_table(spark, scale_dir(scale), "flight_records"))


def minutes(row, time):
    """Minutes since a fixed day; None without a real date and time."""
    clock = row[time]
    if clock is None or not 0 <= clock <= 2400 or clock % 100 > 59:
        return None
    try:
        return dt.date(row["year"], row["month"], row["day_of_month"]).toordinal() * 1440 + clock // 100 * 60 + clock % 100
    except (TypeError, ValueError, OverflowError):
        return None


def exact_ranks(flown):
    codes = sorted({a for route in flown for a in route})
    n, at = len(codes), {a: i for i, a in enumerate(codes)}
    passed = np.zeros((n, n))
    for (a, b), flights in flown.items():
        passed[at[b], at[a]] += flights
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    return dict(zip(codes, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("scale", SCALES)
def test_page_rank_of_the_flown_network(spark, scale):
    flown = Counter((r["origin"], r["dest"]) for r in typed(spark, scale).collect() if r["cancelled"] is False and r["origin"] and r["dest"])
    ranks = exact_ranks(flown)
    got = fj.airport_page_rank(spark, scale_dir(scale)).collect()
    assert {r["airport"]: r["page_rank"] for r in got} == pytest.approx(ranks, rel=1e-5)
    assert {r["airport"]: r["departures"] for r in got} == {a: sum(n for (o, _), n in flown.items() if o == a) for a in ranks}
    assert {r["airport"]: r["arrivals"] for r in got} == {a: sum(n for (_, d), n in flown.items() if d == a) for a in ranks}


@pytest.mark.parametrize("flown", [
    {("A", "B"): 1},
    {("A", "B"): 3, ("B", "C"): 1, ("C", "D"): 5, ("D", "E"): 1, ("E", "E"): 2},
    {("A", "B"): 1, ("B", "A"): 1, ("C", "D"): 1, ("D", "C"): 1, ("A", "X"): 1, ("C", "Y"): 9},
], ids=["dead end", "chain into a loop", "two parts that swing"])
def test_page_rank_of_awkward_networks(spark, tmp_path, flown):
    table = spark.createDataFrame([(*route, n) for route, n in flown.items()], "origin string, dest string, flights long")
    # Caching stands in for the written tables here.
    got = fn.airport_page_rank(table, lambda df: df.cache()).collect()
    assert {r["airport"]: r["page_rank"] for r in got} == pytest.approx(exact_ranks(flown), rel=1e-5)


def test_page_rank_without_flights(spark):
    assert fn.airport_page_rank(spark.createDataFrame([], "origin string, dest string, flights long"), lambda df: df.cache()).collect() == []


def all_connections(rows):
    """Every pair of flights of a carrier, compared one by one."""
    usable = []
    for r in rows:
        leaves, clock = minutes(r, "crs_dep_time"), minutes(r, "crs_arr_time")
        if r["cancelled"] is False and r["diverted"] is False and None not in (leaves, clock, r["arr_delay"], r["dep_delay"], r["carrier"], r["origin"], r["dest"]):
            usable.append((r, leaves, clock + (1440 if clock < leaves else 0)))
    leaving = defaultdict(list)
    for r, leaves, _ in usable:
        leaving[r["carrier"], r["origin"]].append((r, leaves))
    found = defaultdict(lambda: [0, 0])
    for a, _, arrives in usable:
        for b, leaves in leaving[a["carrier"], a["dest"]]:
            if 45 <= leaves - arrives <= 180 and b["dest"] != a["origin"]:
                found[a["dest"], a["carrier"]][0] += 1
                found[a["dest"], a["carrier"]][1] += arrives + a["arr_delay"] > leaves + b["dep_delay"]
    return {key: (n, missed, missed / n) for key, (n, missed) in found.items()}


def random_flights(seed, count=2000):
    """Made-up flights of two carriers between four airports in three days around a new year."""
    draw = np.random.default_rng(seed)
    pick = lambda *options: options[draw.integers(len(options))]
    day = lambda: pick((2003, 12, 31), (2004, 1, 1), (2004, 1, 2), (2004, 2, 30))
    clock = lambda: int(pick(0, 2400, 2359) if draw.random() < 0.1 else draw.integers(24) * 100 + draw.integers(62))
    return [(*day(), clock(), clock(), pick("XX", "YY", None), pick(*"ABCD"), pick(*"ABCD"), float(draw.integers(-20, 200)),
             pick(0.0, 50.0, None), bool(draw.random() < 0.3), bool(draw.random() < 0.1)) for _ in range(count)]


@pytest.mark.parametrize("seed", [1, 2])
def test_connections_and_replacements_of_made_up_flights(spark, seed):
    flights = spark.createDataFrame(random_flights(seed), TYPED)
    rows = flights.collect()
    expected = all_connections(rows)
    assert {(r["airport"], r["carrier"]): tuple(r)[2:] for r in fn.missed_connections(flights).collect()} == expected
    assert len(expected) >= 8 and sum(n for n, *_ in expected.values()) > 100
    assert replacements(fn.cancelled_flight_replacements(flights)) == all_replacements(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_connections_and_replacements_of_the_extract(spark, scale):
    flights = typed(spark, scale)
    rows = flights.collect()
    assert {(r["airport"], r["carrier"]): tuple(r)[2:] for r in fn.missed_connections(flights).collect()} == all_connections(rows)
    assert replacements(fn.cancelled_flight_replacements(flights)) == all_replacements(rows)


def replacements(df):
    return {(r["origin"], r["dest"]): tuple(r)[2:] for r in df.collect()}


def all_replacements(rows):
    routes = defaultdict(list)
    for r in rows:
        at = minutes(r, "crs_dep_time")
        if None not in (at, r["cancelled"], r["origin"], r["dest"]):
            routes[r["origin"], r["dest"]].append((at, r["cancelled"], r["carrier"]))
    found = {}
    for route, flights in routes.items():
        lost, waits, same = 0, [], 0
        for at, cancelled, carrier in flights:
            if cancelled:
                lost += 1
                following = min((t for t, off, _ in flights if not off and t > at), default=None)
                if following is not None:
                    waits.append(following - at)
                    same += carrier is not None and any(t == following and not off and c == carrier for t, off, c in flights)
        if lost:
            found[route] = (lost, len(waits), same, sum(waits) / len(waits) if waits else None, max(waits, default=None))
    return found


def plain_profile(lines):
    found = {}
    for field in FLIGHT_FIELDS:
        raw = [r[field] for r in lines]
        values = [v.strip("".join(map(chr, range(33)))) for v in raw if v is not None]
        counts = Counter(values)
        top = min(counts, key=lambda v: (-counts[v], v), default=None)
        found[field] = (len(raw), raw.count(None), counts["NA"], sum(v is not None and v.strip("".join(map(chr, range(33)))) != v for v in raw),
                        sum(bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v)) for v in values), len(set(values)), top, counts[top] if values else 0)
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_field_profile(spark, scale):
    lines = [r for r in read_table(spark, scale_dir(scale), "flight_records").collect() if (r["year"] or "").strip() != "Year"]
    assert {r["field"]: tuple(r)[1:] for r in fj.profile_flight_fields(spark, scale_dir(scale)).collect()} == plain_profile(lines)


def test_field_profile_ties_and_missing_values(spark):
    lines = spark.createDataFrame([("b", None), ("a", None), (" B\t", None), ("B", None), ("a\x1f", None), ("é", None)], "x string, y string")
    got = {r["field"]: tuple(r)[1:] for r in profile_fields(lines, ["x", "y"]).collect()}
    assert got == {"x": (6, 0, 0, 2, 0, 4, "B", 2), "y": (6, 6, 0, 0, 0, 0, None, 0)}
    assert [tuple(r) for r in profile_fields(lines.limit(0), ["x"]).collect()] == [("x", 0, 0, 0, 0, 0, 0, None, 0)]
