"""Runs of equal facts over successive lookups."""

import json

from pyspark.sql import functions as F

from leadlens.plans import lookups


def _fetches(spark, bodies, kind="lookup_tiers", first=1):
    rows = [(i, kind, "ok", json.dumps(b), f"2026-11-{i:02d} 08:00:00") for i, b in enumerate(bodies, first)]
    return spark.createDataFrame(rows, "fetch_id long, kind string, status string, body string, t string").select(
        "fetch_id", "kind", "status", "body", F.col("t").cast("timestamp_ntz").alias("fetched_at"))


def _tier(i, price, **more):
    return {"Id": i, "LenderId": 9, "Price": price, "IsActive": True, **more}


TIERS = [[_tier(1, 5), _tier(2, 5), _tier(2, 8), {"LenderId": 3}],
         [_tier(1, 5, Logo="x"), _tier(2, 6)],
         [_tier(1, 5)],
         [_tier(1, 5), _tier(2, 6), _tier(3, None)]]
EXPECTED = [("tier", 1, 1, None, "first", 5.0), ("tier", 2, 1, 2, "first", 5.0), ("tier", 2, 2, 3, "changed", 6.0),
            ("tier", 2, 4, None, "new", 6.0), ("tier", 3, 4, None, "new", 0.0)]


def _found(history):
    return sorted(((r.entity, r.id, r.from_fetch_id, r.valid_to and r.valid_to.day, r.change, r.price)
                   for r in history.collect()), key=str)


def test_runs_end_when_facts_change_or_vanish(spark):
    assert _found(lookups.lookup_history(_fetches(spark, TIERS))) == sorted(EXPECTED, key=str)


def test_extending_equals_building_anew(spark, tmp_out):
    for n in (2, 3, 3, 4):  # the third time nothing is new
        history = lookups.extend_history(_fetches(spark, TIERS[:n]), tmp_out)
    assert _found(history) == sorted(EXPECTED, key=str)


def test_ids_after_an_empty_first_lookup_are_new(spark, tmp_out):
    for n in (1, 2):
        history = lookups.extend_history(_fetches(spark, [[], TIERS[2]][:n]), tmp_out)
    assert _found(history) == [("tier", 1, 2, None, "new", 5.0)]


def test_only_listed_facts_of_landed_lookups(spark, sf):
    history = lookups.lookup_history_job(spark, sf)
    assert history.columns == list(lookups.COLUMNS) and history.count() > 0
    assert history.groupBy("entity", "id", "from_fetch_id").count().where("count > 1").count() == 0
