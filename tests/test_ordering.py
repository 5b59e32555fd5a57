"""Places of all rows, without one task for all of them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tableload.operators.ordering import with_places


def test_places_over_many_ranges_with_ties(spark):
    rng = random.Random(3)
    values = [(rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([None, "", "a", "b"])) for _ in range(500)]
    df = spark.createDataFrame(values, "v int, k string").repartition(5)
    rows = with_places(df, [F.col("v").desc_nulls_last()], places_within={"in_k": "k"}).collect()
    rows.sort(key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, 501))
    assert [r.v for r in rows] == sorted((v for v, _ in values), key=lambda v: (v is None, -(v or 0)))
    for key in (None, "", "a", "b"):
        assert [r.in_k for r in rows if r.k == key] == list(range(1, 1 + sum(k == key for _, k in values)))
    assert with_places(df.limit(0), [F.col("v")]).count() == 0


def test_a_single_value_spreads_over_the_ranges(spark):
    df = spark.range(20_000).select(F.lit(7).alias("v"))
    ranked = with_places(df, [F.col("v")])
    assert ranked.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first() == (1, 20_000, 20_000)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan  # sorted once, when stored
