"""How flights hang together: routes between airports, connections at them, and replacements for cancelled flights.

All functions take the typed flight table (``flights.typed_flights``).
Scheduled times become minutes since 1970, without time zones, so that flights
around midnight meet like any others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 60

#: Share of an airport's weight that its departures carry on; the rest spreads evenly.
DAMPING = 0.85
#: Largest relative error of a page rank. What is still missing after a step is at most DAMPING / (1 - DAMPING) times its change.
RANK_ERROR = 1e-6
#: Steps between two looks at the error; each is a join and a sum over the routes.
STEPS = 8

MIN_CONNECTION, MAX_CONNECTION = 45, 180


def flight_day() -> Column:
    """Days since 1970 of a flight's date; null if that isn't a real date."""
    text = F.format_string("%04d-%02d-%02d", "year", "month", "day_of_month")
    return F.when(F.col("year").between(1, 9999), F.unix_date(F.try_to_date(text, "yyyy-MM-dd")))


def clock_minutes(time: str) -> Column:
    """Minutes since midnight of an hhmm time from 0 to 2400, else null."""
    t = F.col(time)
    return F.when(t.between(0, 2400) & (t % 100 < 60), F.floor(t / 100) * 60 + t % 100)


# ---------------------------------------------------------------- weight of airports

def routes(flights: DataFrame) -> DataFrame:
    """Flown flights per ``origin`` and ``dest``."""
    flown = flights.where(~F.col("cancelled") & F.col("origin").isNotNull() & F.col("dest").isNotNull())
    return flown.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("flights"))


def airport_page_rank(flown: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The weight of every airport of the route table ``flown``: high where many flights from weighty airports arrive.

    Weights are first solved for up to a common factor: each airport gets 1 plus
    its share of what others pass on. Dividing by their sum then also spreads the
    weight of airports without departures evenly. ``store`` writes a table and
    reads it back; it cuts the plan after every ``STEPS`` steps.
    """
    ends = flown.select(F.col("origin").alias("airport"), F.col("flights").alias("departures"), F.lit(0).alias("arrivals")).union(
        flown.select("dest", F.lit(0), "flights"))
    airports = store(ends.groupBy("airport").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")))
    out = airports.select(F.col("airport").alias("origin"), "departures")
    shares = flown.join(out, "origin").select("origin", "dest", (F.col("flights") / F.col("departures")).alias("share"), F.lit(0).alias("own"))
    # Each airport also passes its own weight on to itself, to compare the new one with.
    links = store(shares.union(airports.select("airport", "airport", F.lit(0.0), F.lit(1))))

    weights = airports.select("airport", F.lit(1.0).alias("weight"), F.lit(0.0).alias("before"))
    while True:
        passed = weights.select(F.col("airport").alias("origin"), "weight")
        for _ in range(STEPS):
            passed = links.join(passed, "origin").groupBy(F.col("dest").alias("origin")).agg(
                (1 + DAMPING * F.sum(F.col("share") * F.col("weight"))).alias("weight"),
                F.sum(F.col("own") * F.col("weight")).alias("before"))
        weights = store(passed.withColumnRenamed("origin", "airport"))
        state = weights.join(airports, "airport").agg(
            F.count(F.lit(1)).alias("airports"), F.sum("weight").alias("sum"), F.sum(F.abs(F.col("weight") - F.col("before"))).alias("change"),
            F.coalesce(F.sum(F.when(F.col("departures") == 0, F.col("weight"))), F.lit(0.0)).alias("stuck")).first()
        if (state["change"] or 0.0) * DAMPING / (1 - DAMPING) <= RANK_ERROR:
            break
        # The sum that the weights will have in the end is known; starting there leaves only their proportions to settle.
        scale = state["airports"] / ((1 - DAMPING) * state["sum"] + DAMPING * state["stuck"])
        weights = weights.withColumn("weight", F.col("weight") * scale)
    return airports.join(weights, "airport").select("airport", "departures", "arrivals", (F.col("weight") / (state["sum"] or 1.0)).alias("page_rank"))


# ---------------------------------------------------------------- connections

def missed_connections(flights: DataFrame) -> DataFrame:
    """Planned connections between flights of one carrier, per airport, and how many a late arrival breaks.

    Arrivals look for departures in the stretches of ``MAX_CONNECTION`` minutes that
    their connections can fall in, two at most. So a hub is spread over as many
    groups as its flights fill such stretches.
    """
    times = flights.where(~F.col("cancelled") & ~F.col("diverted")).select(
        "carrier", "origin", "dest", "arr_delay", "dep_delay", flight_day().alias("day"),
        clock_minutes("crs_dep_time").alias("out"), clock_minutes("crs_arr_time").alias("in")).dropna()
    leaves = F.col("day") * DAY + F.col("out")
    arrives = F.col("day") * DAY + F.col("in") + F.when(F.col("in") < F.col("out"), DAY).otherwise(0)
    window = lambda minute: F.floor(minute / MAX_CONNECTION)
    inbound = times.select("carrier", F.col("dest").alias("airport"), F.col("origin").alias("came_from"), arrives.alias("arrives"), "arr_delay").select(
        "*", F.explode(F.array_distinct(F.array(window(F.col("arrives") + MIN_CONNECTION), window(F.col("arrives") + MAX_CONNECTION)))).alias("window"))
    outbound = times.select("carrier", F.col("origin").alias("airport"), F.col("dest").alias("goes_to"), leaves.alias("leaves"), "dep_delay",
                            window(leaves).alias("window"))
    planned = (F.col("leaves") - F.col("arrives")).between(MIN_CONNECTION, MAX_CONNECTION) & (F.col("goes_to") != F.col("came_from"))
    late = F.col("arrives") + F.col("arr_delay") > F.col("leaves") + F.col("dep_delay")
    return inbound.join(outbound, ["carrier", "airport", "window"]).where(planned).groupBy("airport", "carrier").agg(
        F.count(F.lit(1)).alias("connections"), F.count_if(late).alias("missed")).withColumn("missed_share", F.col("missed") / F.col("connections"))


# ---------------------------------------------------------------- cancelled flights

def cancelled_flight_replacements(flights: DataFrame) -> DataFrame:
    """Per route with cancelled flights: how many have a later flight, by the same carrier too, and how long the wait is.

    Flights are first counted by route, minute and carrier. The search for the next
    departure then goes through the minutes of a route, however many flights they hold.
    """
    timed = flights.select("origin", "dest", "carrier", "cancelled", (flight_day() * DAY + clock_minutes("crs_dep_time")).alias("minute"))
    counted = timed.dropna(subset=["origin", "dest", "cancelled", "minute"]).groupBy("origin", "dest", "minute", "carrier").agg(
        F.count_if("cancelled").alias("cancelled"), F.count_if(~F.col("cancelled")).alias("flown"))
    minutes = counted.groupBy("origin", "dest", "minute").agg(
        F.collect_list(F.when(F.col("cancelled") > 0, F.struct("carrier", "cancelled"))).alias("lost"),
        F.collect_list(F.when(F.col("flown") > 0, F.coalesce("carrier", F.lit("")))).alias("carriers"))
    later = Window.partitionBy("origin", "dest").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    departure = F.when(F.size("carriers") > 0, F.struct("minute", "carriers"))
    found = minutes.select("*", F.last(departure, ignorenulls=True).over(later).alias("next")).select(
        "origin", "dest", "next", (F.col("next.minute") - F.col("minute")).alias("wait"), F.inline("lost"))
    replaced = F.when(F.col("next").isNotNull(), F.col("cancelled"))
    return found.groupBy("origin", "dest").agg(
        F.sum("cancelled").alias("cancelled"), F.coalesce(F.sum(replaced), F.lit(0)).alias("replaced"),
        F.coalesce(F.sum(F.when(F.array_contains("next.carriers", F.col("carrier")), F.col("cancelled"))), F.lit(0)).alias("same_carrier"),
        (F.sum(F.col("wait") * replaced) / F.sum(replaced)).alias("avg_wait_minutes"), F.max("wait").alias("max_wait_minutes"))
