from pyspark.sql import functions as F

from leadlens.plans import applicants as a


def test_sales_known_to_one_source_or_both(spark):
    accepts = spark.createDataFrame(
        [("A1", 7, "2026-11-01 14:00:00"), ("a1", 7, "2026-11-02 14:00:00"),
         ("a2", 8, "2026-11-01 01:00:00"), ("a3", None, None), (None, 7, None)],
        "lead_application_id string, lender_tier_id int, at string").withColumn(
        "date_created", F.col("at").cast("timestamp_ntz"))
    ping = (1, "a1", 7, 1, 5.0, "2026-11-02 01:00:00")
    pings = spark.createDataFrame(
        [ping, ping, (2, "a2", 9, 1, None, "2026-11-01 12:00:00"),
         (3, "a4", 9, 1, 2.0, "2026-11-01 12:00:00"), (4, "a5", 9, 2, 2.0, None)],
        "id long, lead_application_id string, lender_tier_id int, status_id int, cost double, "
        "at string").withColumn("date_created", F.col("at").cast("timestamp_ntz"))
    got = {r.outcome: (str(r.local_date), r.applications, r.accept_events, r.sold_pings,
                       float(r.value)) for r in a.sale_match(a.match_sales(accepts, pings)).collect()}
    assert got == {"match": ("2026-11-02", 1, 2, 1, 5), "other_tier": ("2026-11-01", 1, 1, 1, 0),
                   "accept_only": ("None", 1, 1, 0, 0), "ping_only": ("2026-11-01", 1, 0, 1, 2)}


def test_all_sales_are_counted(spark, odd):
    total = a.sale_match_job(spark, odd).agg(F.sum("accept_events")).first()[0]
    accepts = spark.read.parquet(f"{odd}/application_accepts.parquet")
    assert total == accepts.where("lead_application_id is not null").count()


def test_second_attempt_after_a_sale(spark):
    apps = spark.createDataFrame(
        [("X1", "P", 5, "2026-11-01 00:00:00"), ("x2", "p", 6, "2026-11-02 12:00:00"),
         ("x3", "q", 5, "2026-11-01 00:00:00"), ("x4", None, 5, "2026-11-01 00:00:00")],
        "id string, lead_id string, affiliate_id int, at string").withColumn(
        "date_created", F.col("at").cast("timestamp_ntz"))
    accepts = spark.createDataFrame([("x1",), ("X1",)], "lead_application_id string")
    got = sorted(map(tuple, a.repeat_applicants(apps, accepts).collect()))
    assert got == [(1, False, 2, 1, 0.5, 1, 0, None), (2, True, 1, 0, 0.0, 0, 1, 1.5)]
