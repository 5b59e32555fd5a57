"""Profiles from merged sketches and clustered files, against the rows themselves."""

from __future__ import annotations

import math

from tableload.plans import flight_jobs, versioned_jobs


def stored_by_carrier(spark, tables_dir) -> dict[str, list]:
    found: dict[str, list] = {}
    for r in flight_jobs.stored_complete(spark, tables_dir).collect():
        found.setdefault(r.carrier, []).append(r)
    return found


def test_profiles_stay_within_their_bounds(spark, sf001):
    rows = stored_by_carrier(spark, sf001)
    found = {r.p_carrier: r for r in versioned_jobs.daily_profiles(spark, sf001).collect()}
    assert set(found) == set(rows)
    for carrier, r in found.items():
        order = sorted((math.inf if math.isnan(x.depdelay) else x.depdelay) for x in rows[carrier])
        n, ids = len(order), len({x.flight_id for x in rows[carrier]})
        assert r.rows == n and abs(r.flights - ids) <= max(1, 0.05 * ids)
        assert order[-1] == (math.inf if math.isnan(r.max_depdelay) else r.max_depdelay)
        for p, value in ((50, r.depdelay_p50), (90, r.depdelay_p90), (99, r.depdelay_p99)):
            value = math.inf if math.isnan(value) else value
            assert value in order
            assert sum(x < value for x in order) <= (p + 1) / 100 * n and sum(x <= value for x in order) >= (p - 1) / 100 * n


def test_searches_skip_most_files(spark, sf001):
    rows = stored_by_carrier(spark, sf001)
    found = flight_jobs.clustered_table_files(spark, sf001).collect()
    assert len(found) == 3 * len(rows)
    for r in found:
        mine = rows[r.p_carrier]
        assert r.rows == len(mine)
        assert 32 <= r.files <= 128 if r.rows >= 640 else 1 <= r.files <= 32
        largest = max(
            max(values.count(v) for v in set(values)) for c in ("origin", "dest", "crsdephour") for values in [[x[c] for x in mine]]
        )
        if r.rows >= 640 and largest <= 0.15 * r.rows:
            assert r.mean_files <= r.files / 2
