import pytest
from pyspark.sql import functions as F

from leadlens.plans import warehouse as w
from leadlens.sources import store


def test_replace_keys_clears_empty_days(spark, tmp_out):
    import datetime as dt
    d1, d2 = dt.date(2026, 11, 1), dt.date(2026, 11, 2)
    table = f"{tmp_out}/t"
    schema = "business_date date, source string, n int"
    first = spark.createDataFrame([(d1, "external", 10), (d1, "internal", 5), (d2, "external", 1)], schema)
    store.replace_keys(first, table, ["business_date", "source"], first)
    again = spark.createDataFrame([(d1, "external", 11)], schema)
    store.replace_keys(again, table, ["business_date", "source"], again)
    got = sorted((r.business_date, r.source, r.n) for r in store.read_keys(spark, table, ["business_date", "source"]).collect())
    assert got == [(d1, "external", 11), (d1, "internal", 5), (d2, "external", 1)]
    empty = spark.createDataFrame([], schema)
    store.replace_keys(empty, table, ["business_date", "source"],
                       spark.createDataFrame([(d2, "external")], "business_date date, source string"))
    got = sorted((r.business_date, r.source, r.n) for r in store.read_keys(spark, table, ["business_date", "source"]).collect())
    assert got == [(d1, "external", 11), (d1, "internal", 5)]


def test_model_build_and_validation(spark, sf):
    sizes = {r.table_name: r.rows for r in w.warehouse_model_build_job(spark, sf).collect()}
    assert set(sizes) == set(w.MODEL_TABLE_NAMES)
    staged = spark.read.parquet(f"{sf}/application_stages.parquet")
    assert sizes["stage_fact"] == staged.select("id").distinct().count()
    checks = {r.seq: r for r in w.validate_model_job(spark, sf).collect()}
    assert sorted(checks) == list(range(1, 15))
    assert checks[3].result == "PASS" and checks[13].result == "PASS" and checks[11].result == "INFO"


def test_summaries_come_from_the_stored_facts(spark, sf, tmp_out, monkeypatch):
    read = {}
    real = w.summary_tables

    def noted(staging, model):
        read.update({name: rows.inputFiles() for name, rows in model.items()})
        return real(staging, model)

    monkeypatch.setattr(w, "summary_tables", noted)
    w.build_model(spark, w.governed_staging(spark, sf), f"{tmp_out}/model")
    assert read["stage_fact"] and all("/model/stage_fact/" in f for f in read["stage_fact"])


def test_reading_one_day_opens_its_files_only(spark, tmp_out):
    def runs(df):
        return {part for f in df.inputFiles() for part in f.split("/") if part.startswith("run=")}

    table = f"{tmp_out}/days"
    for day in (1, 2, 1):
        rows = spark.createDataFrame([(day, "x")], "day int, v string")
        store.replace_keys(rows, table, ["day"], rows)
    assert len(runs(store.read_keys(spark, table, ["day"]))) == 2
    one = store.read_keys(spark, table, ["day"], F.col("day") == 2)
    assert [r.day for r in one.collect()] == [2] and len(runs(one)) == 1
    assert store.read_keys(spark, table, ["day"], F.col("day") == 9).count() == 0
