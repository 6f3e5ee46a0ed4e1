import json

from pyspark.sql import functions as F

from leadlens.plans import discovery as d
from tests.oracle import assert_same


def test_code_profile_matches_sql(spark, sf):
    assert_same(d.code_profile_job(spark, sf), d.CODE_PROFILE_SQL, sf)


def test_journey_positions_match_sql(spark, sf, odd):
    assert_same(d.journey_positions_job(spark, sf), d.JOURNEY_POSITIONS_SQL, sf)
    assert_same(d.journey_positions_job(spark, odd), d.JOURNEY_POSITIONS_SQL, odd)


def test_json_shape_kinds(spark):
    # invented report bodies
    bodies = [
        {"Id": "0b1c2d3e-1111-2222-3333-444455556666", "When": "2026-11-02T01:00:00",
         "Name": "abc", "N": 5, "Ok": True, "Gone": None, "Empty": {},
         "Items": [{"A": 1.5, "Deep": {"B": {"C": {"D": {"E": {"F": {"G": {"H": 1}}}}}}}}, {"A": 2}]},
        {"Name": "longer name", "Items": []},
    ]
    rows = [(i, "2026-11-02", "tiers", "ok", None, 1, "2026-11-03 00:00:00", True, json.dumps(b))
            for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "fetch_id bigint, business_date string, kind string, "
                                     "status string, detail string, ms int, fetched_at string, "
                                     "complete boolean, body string")
    got = {(r.path, r.value_kind): (r.documents, r.max_length) for r in d.json_shape(df).collect()}
    assert got[("$.Id", "guid")] == (1, 36)
    assert got[("$.When", "date_like")][0] == 1
    assert got[("$.Name", "string")] == (2, 11)
    assert got[("$.N", "number")] == (1, None)
    assert got[("$.Ok", "bool")] == (1, None)
    assert got[("$.Gone", "null")] == (1, None)
    assert got[("$.Empty", "empty_object")] == (1, None)
    assert got[("$.Items", "array")] == (2, None)
    assert got[("$.Items[0].A", "number")] == (1, None)
    assert ("$.Items[0].Deep.B.C.D.E.F", "empty_object") not in got
    assert not [p for p, _ in got if p.count(".") + p.count("[") > 8]


def test_classify_columns(spark):
    cat = spark.createDataFrame([("t", "date_of_birth"), ("t", "first_name"), ("t", "lead_id"),
                                 ("u", "lead_id"), ("u", "bsb_number"), ("u", "city")],
                                "table_name string, column_name string")
    got = {(r.table_name, r.column_name): r for r in d.classify_columns(cat).collect()}
    assert got[("t", "date_of_birth")].category == "IDENTITY"
    assert got[("t", "first_name")].category == "CONTACT/PII"
    assert got[("u", "bsb_number")].category == "BANKING"
    assert got[("u", "city")].category is None
    assert got[("t", "lead_id")].identifier_like and not got[("t", "lead_id")].in_one_table
    assert got[("u", "city")].in_one_table


def test_profiles_run(spark, sf):
    prof = d.table_profile_job(spark, sf)
    assert prof.where(F.col("position") == 0).count() == 12
    cov = d.date_coverage_job(spark, sf)
    assert cov.where(F.col("year").isNull()).count() > 0
    paths = d.journey_paths_job(spark, sf).collect()
    assert len(paths) <= 20 and all(" -> " in r.path for r in paths)
    assert d.discovery_run_job(spark, sf).count() > 0
    assert d.json_shape_job(spark, sf).where(F.col("path") == "$.Items").count() > 0
