"""Connections between flights, against a search of all pairs."""

from __future__ import annotations

import datetime
import math

from tableload.operators.connections import missed_connections
from tableload.plans import flight_jobs
from tableload.schemas import FLIGHT_FEED_SCHEMA


def minutes(time) -> int | None:
    if time is None or not 0 <= time <= 2359 or time != int(time) or time % 100 >= 60:
        return None
    return int(time) // 100 * 60 + int(time) % 100


def day_of(key: str | None) -> int | None:
    parts = (key or "").split("-")
    if len(parts) < 3 or len(parts[1]) != 8 or not parts[1].isdigit():
        return None
    try:
        return datetime.datetime.strptime(parts[1], "%Y%m%d").toordinal()
    except ValueError:
        return None


def every_pair(flights) -> dict:
    """(connections, missed, unknown) by carrier and airport."""
    timed, leaving = [], {}
    for f in {tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row) for row in flights}:
        key, _, carrier, origin, dest, _, dep, depdelay, arr, arrdelay, *_ = f
        dep, arr = (None if t == "NaN" else minutes(t) for t in (dep, arr))
        if None in (day_of(key), carrier, origin, dest, dep, arr):
            continue
        start = day_of(key) * 1440
        timed.append((carrier, origin, dest, start + arr + 1440 * (arr < dep), arrdelay))
        leaving.setdefault((carrier, origin), []).append((start + dep, depdelay, dest))
    found: dict = {}
    for carrier, origin, dest, lands, arrdelay in timed:
        for leaves, depdelay, to in leaving.get((carrier, dest), []):
            if 30 <= leaves - lands <= 180 and to != origin:
                counts = found.setdefault((carrier, dest), [0, 0, 0])
                unknown = {arrdelay, depdelay} & {None, "NaN"}
                counts[0] += 1
                counts[2 if unknown else 1] += bool(unknown) or lands + arrdelay > leaves + depdelay
    return {key: tuple(counts) for key, counts in found.items()}


def test_made_up_flights(spark):
    def flight(key, origin, dest, dep, arr, depdelay=0.0, arrdelay=0.0, carrier="DL"):
        return (key, 1, carrier, origin, dest, 9, dep, depdelay, arr, arrdelay, 60.0, 100.0)

    nan = math.nan
    rows = [
        flight("a-20240229-1", "ATL", "BOS", 2200.0, 30.0, arrdelay=45.0),  # lands on the next day
        flight("a-20240229-1", "ATL", "BOS", 2200.0, 30.0, arrdelay=45.0),
        flight("b-20240301-1", "BOS", "JFK", 100.0, 200.0),
        flight("c-20240301-1", "BOS", "JFK", 330.0, 430.0),
        flight("d-20240301-1", "BOS", "JFK", 331.0, 430.0),
        flight("e-20240301-1", "BOS", "ATL", 200.0, 430.0),
        flight("f-20240301-1", "BOS", "LAX", 200.0, 430.0, depdelay=nan),
        flight("g-20240301-1", "BOS", "LAX", 200.0, 430.0, carrier=None),
        flight("h-20230229-1", "BOS", "LAX", 200.0, 430.0),
        flight("i-20240301", "BOS", "LAX", 200.0, 430.0),
        flight("j-20240301-1", "BOS", "LAX", 260.0, 430.0),
        flight(None, "BOS", "LAX", nan, None),
    ]
    found = missed_connections(spark.createDataFrame(rows, FLIGHT_FEED_SCHEMA)).collect()
    assert list(map(tuple, found)) == [("DL", "BOS", 3, 1, 1)]
    assert every_pair(rows) == {("DL", "BOS"): (3, 1, 1)}
    assert missed_connections(spark.createDataFrame([], FLIGHT_FEED_SCHEMA)).count() == 0


def test_flights_of_the_tables(spark, sf001):
    expected = every_pair(map(tuple, flight_jobs.flights(spark, sf001).collect()))
    found = flight_jobs.connections_by_airport(spark, sf001)
    assert found.columns == ["carrier", "airport", "connections", "missed", "unknown"]
    assert expected and {(r.carrier, r.airport): tuple(r)[2:] for r in found.collect()} == expected
