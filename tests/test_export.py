"""The analysts' export: right pseudonyms, and a secret that shows nowhere."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from leadlens.plans import export
from leadlens.sources.tables import Tables


@pytest.mark.parametrize("secret", ["made-up key", "long " * 20])  # invented for this test
def test_keys_are_hmac_and_hide_the_secret(spark, secret):
    keyed = export.keyed_hash(spark, secret)
    rows = spark.createDataFrame([("abc",), ("é",), ("",), (None,)], "t string").repartition(2)
    hashed = rows.select("t", keyed(F.col("t")).alias("k"))
    for t, k in hashed.collect():
        assert k == (None if t is None else hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest())
    plan = hashed._jdf.queryExecution().toString().lower()
    padded = bytes(b ^ 0x36 for b in secret.encode())[:8]
    assert secret not in plan and padded.hex() not in plan.replace(" ", "")


def test_one_row_per_application(spark, odd):
    t = Tables(spark, odd)
    tables = (t.lead_applications, t.application_stages, t.pings, t.application_accepts)
    rows = export.analyst_export(*tables, secret="one").toPandas()
    apps = t.lead_applications.select(F.lower("id").alias("id"), F.lower("lead_id").alias("lead")).toPandas()
    assert len(rows) == len(apps) and rows.lead_key.nunique() == apps.lead.nunique()
    pings = t.pings.dropDuplicates(["id"]).toPandas()
    pings["app"] = pings.lead_application_id.str.lower()
    pings = pings[pings.app.isin(set(apps.id))]
    assert rows.lenders_offered.sum() == len(pings.dropna(subset=["lender_id"]).drop_duplicates(["app", "lender_id"]))
    reached = pings[pings.status_id.isin([1, 2, 3])].dropna(subset=["lender_id"])
    assert rows.lenders_reached.sum() == len(reached.drop_duplicates(["app", "lender_id"]))
    assert float(rows.sale_value.sum()) == pytest.approx(float(pings[pings.status_id == 1].cost.sum()))
    other = export.analyst_export(*tables, secret="two").toPandas()
    assert not set(rows.application_key) & set(other.application_key)
    same = [c for c in rows.columns if not c.endswith("_key") or c == "created_date_key"]
    assert sorted(map(str, rows[same].values.tolist())) == sorted(map(str, other[same].values.tolist()))
