"""Multi-output runs: engine named results, quality checks, dashboard tables, delay model."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tarmac.plans import composed
from tarmac.plans.batch import clean, raw_flights


def test_quality_quarantine_and_pass_through(spark, scratch_dir, odd_dir):
    out = f"{scratch_dir}/quality-{uuid.uuid4().hex[:8]}"
    raw = raw_flights(spark, odd_dir)
    summary = {r.check_name: r.failed_rows for r in composed.flight_quality_checks_to(spark, raw, out).collect()}
    passed = composed.passed_rows(spark, out)
    quarantine = composed.quarantined_rows(spark, out)
    assert passed.count() + quarantine.count() == raw.count()
    assert passed.columns == raw.columns
    flagged = quarantine.select(F.explode("failed_checks").alias("c")).groupBy("c").count().collect()
    assert {r.c: r["count"] for r in flagged} == {k: v for k, v in summary.items() if v}
    assert summary["repeated_row"] == raw.count() - raw.select("row_id").distinct().count() > 0
    from tarmac.operators.profile import quality_summary

    direct = {r.check_name: r.failed_rows for r in quality_summary(raw).collect()}
    assert direct == summary


def test_dashboard_writes_all_tables(spark, scratch_dir, sf0001):
    out = f"{scratch_dir}/dash-{uuid.uuid4().hex[:8]}"
    head = composed.dashboard_refresh_to(spark, clean(spark, sf0001), out).first()
    assert head.Total_Flights == clean(spark, sf0001).count()
    for t in ("carrier_report", "airport_report", "travel_report"):
        assert spark.read.parquet(f"{out}/{t}").count() > 0


def test_delay_model_is_saved_and_reused(spark, scratch_dir, sf0001):
    model_dir = f"{scratch_dir}/model-{uuid.uuid4().hex[:8]}"
    raw = raw_flights(spark, sf0001)
    first = composed.delay_prediction_with(spark, raw, model_dir).collect()
    second = composed.delay_prediction_with(spark, raw, model_dir).collect()
    assert sorted(first) == sorted(second)
    ids = [r.row_id for r in first]
    assert len(ids) == len(set(ids)) > 0
    assert all(0.0 <= r.delay_probability <= 1.0 for r in first)
    test_rows = raw.where("fl_date >= date'2024-07-01' AND dep_delay IS NOT NULL AND NOT isnan(dep_delay)"
                          " AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)")
    assert set(ids) <= {r.row_id for r in test_rows.select("row_id").collect()}


def test_delay_model_held_out_auc(spark, scratch_dir, sf01):
    """Trained on flights before July 2024, judged on the later ones by ROC AUC."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    raw = raw_flights(spark, sf01)
    scored = composed.delay_prediction_with(spark, raw, f"{scratch_dir}/model-{uuid.uuid4().hex[:8]}")
    labels = raw.select("row_id", (F.col("dep_delay") > 60).cast("double").alias("label")).dropDuplicates(["row_id"])
    judged = scored.join(labels, "row_id")
    assert judged.count() >= 10_000
    auc = BinaryClassificationEvaluator(rawPredictionCol="delay_probability", labelCol="label").evaluate(judged)
    assert auc >= 0.62, auc
