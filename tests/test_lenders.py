"""Acceptance by kind of applicant, and what happens after a decline."""

from pyspark.sql import functions as F

from leadlens.plans import lenders
from tests.oracle import assert_same

PING = "id long, lead_application_id string, affiliate_id int, lender_id int, status_id int, cost double, t string"


def _pings(spark, rows):
    return spark.createDataFrame(rows, PING).withColumn(
        "date_created", F.concat(F.lit("2026-11-01 "), "t").cast("timestamp_ntz"))


def test_next_lender_after_a_decline(spark):
    sold = (3, "a1", 5, 2, 1, 7.5, "10:02")
    pings = _pings(spark, [
        (1, "A1", 5, 1, 2, 0.0, "10:00"), (2, "a1", None, 1, 2, 0.0, "10:01"), sold, sold,
        (4, "a1", 5, 2, 3, 1.0, "10:03"), (5, "a1", 5, 3, 1, 4.0, "09:00"),   # before the decline
        (6, "a2", 5, 1, 2, 0.0, "10:00"), (7, "a2", 5, 1, 1, 9.0, "10:05"),   # lender 1 bought after all
        (8, "a3", 5, 1, 2, 0.0, "10:00"), (9, "a3", 5, 2, 2, 0.0, "10:00"),   # same time: the id decides
        (10, "a3", 13, 4, 1, 1.0, "11:00"), (11, "a3", 5, 22, 1, 1.0, "11:00")])
    got = sorted(tuple(map(float, r)) for r in lenders.after_decline(pings).collect())
    assert got == [(1, 2, 2, 2, 1, 7.5, 0.5, 0.5)]


def test_small_groups_count_in_the_average_only(spark):
    apps = spark.createDataFrame(
        [(f"A{i}", " NSW " if i < 10 else "vic", None, "", "Weekly", 1500.0) for i in range(12)],
        "id string, state_code string, residential_status string, employment_status string, "
        "payment_frequency string, loan_amount double")
    pings = _pings(spark, [(i * 2 + tier, f"a{i}", 5, 7, 1 if i in (0, 11) else 2, 1.0, "10:00")
                           for i in range(12) for tier in (0, 1)])
    got = {(r.attribute, r.value): (r.reached, r.sold, round(r.lender_acceptance, 4), round(r.lift, 4))
           for r in lenders.lender_applicant_fit(pings, apps).collect()}
    all_of_them = (12, 2, 0.1667, 1.0)
    assert got == {("state_code", "nsw"): (10, 1, 0.1667, 0.6), ("residential_status", "unknown"): all_of_them,
                   ("employment_status", "unknown"): all_of_them, ("payment_frequency", "weekly"): all_of_them,
                   ("loan_amount", "1000-2000"): all_of_them}


def test_equal_to_sql(spark, sf, odd):
    for root in (sf, odd):
        assert_same(lenders.after_decline_job(spark, root), lenders.AFTER_DECLINE_SQL, root)
        assert_same(lenders.lender_applicant_fit_job(spark, root), lenders.LENDER_APPLICANT_FIT_SQL, root)
