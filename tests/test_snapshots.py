"""Features of past snapshots, and the models of future purchases trained on them."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from support import data_root, duck
from leadlens.operators import evaluation, propensity
from leadlens.operators.snapshots import purchase_snapshots
from leadlens.plans import propensity_jobs as P
from leadlens.sources import storage
from leadlens.sources.tables import read_raw

DAYS = {"train": date(2022, 7, 1), "test": date(2023, 7, 1)}
SIZES_SQL = """
WITH buys AS (SELECT user_email, TRY_CAST(purchased_at AS DATE) AS day FROM purchases WHERE user_email IS NOT NULL),
days(snapshot, d) AS (VALUES ('train', DATE '2022-07-01'), ('test', DATE '2023-07-01')),
known AS (
  SELECT snapshot, mailchimp_id,
         EXISTS (SELECT 1 FROM buys b WHERE b.user_email = s.user_email AND b.day < d) AS before,
         EXISTS (SELECT 1 FROM buys b WHERE b.user_email = s.user_email AND b.day >= d AND b.day < d + INTERVAL 1 YEAR) AS after,
         (SELECT COUNT(*) FROM tags t WHERE t.mailchimp_id = s.mailchimp_id AND t.tagged_at < d) AS events
  FROM subscribers s, days WHERE TRY_CAST(optin_time AS DATE) < d)
SELECT snapshot, COUNT(*), SUM(after::INT), SUM(events) FROM known WHERE NOT before GROUP BY 1 ORDER BY 1
"""


def tables(spark, source):
    return [read_raw(spark, source, t) for t in ("subscribers", "tags", "purchases")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshots_match_expected_sql(spark, folder):
    source = os.path.join(data_root(), folder)
    rows = purchase_snapshots(*tables(spark, source), DAYS).groupBy("snapshot").agg(F.count("*"), F.sum("made_purchase"), F.sum("events"))
    assert [tuple(map(str, r)) for r in rows.orderBy("snapshot").collect()] == [tuple(map(str, r)) for r in duck(source, SIZES_SQL)]


def test_later_rows_change_no_feature(spark, sf0001):
    """Dropping every event from the day on, or adding more, leaves the features as they are."""
    subscribers, tags, purchases = tables(spark, sf0001)
    day = {"train": DAYS["train"]}
    start = datetime(2022, 7, 1, tzinfo=timezone.utc)
    early = tags.where(F.col("tagged_at") < F.lit(start))
    later = tags.withColumn("tagged_at", F.lit(start))
    expected = purchase_snapshots(subscribers, tags, purchases, day)
    for changed in (early, early.unionByName(later)):
        got = purchase_snapshots(subscribers, changed, purchases, day)
        assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_time_zone_of_the_session_does_not_matter(spark, sf0001):
    expected = purchase_snapshots(*tables(spark, sf0001), DAYS).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = purchase_snapshots(*tables(spark, sf0001), DAYS).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_events_improve_on_the_profile(spark):
    source = os.path.join(data_root(), "sf0.1")
    rows = {r.feature_set: r for r in P.future_purchase_model(spark, source).collect()}
    assert set(rows) == {"profile", "events"} and rows["events"].test_buyers >= 500
    test = purchase_snapshots(*tables(spark, source), {"test": DAYS["test"]})
    alone = evaluation.rank_auc(test, "events", "made_purchase").first()["auc"]
    assert rows["events"].test_auc >= max(rows["profile"].test_auc, alone) - 0.02
    # The saved model takes snapshot rows as they are.
    root = storage.work_dir(spark, source, "models", "future_purchase_events")
    scored = propensity.score(PipelineModel.load(P.latest_model(spark, root)), test)
    assert evaluation.rank_auc(scored, "prediction_score_1", "made_purchase").first()["auc"] == pytest.approx(rows["events"].test_auc, abs=0.002)


def test_no_buyers_gives_no_model(spark, sf0001, monkeypatch):
    read = P.read_raw
    monkeypatch.setattr(P, "read_raw", lambda s, d, t: read(s, d, t).where("false") if t == "purchases" else read(s, d, t))
    assert [r.test_auc for r in P.future_purchase_model(spark, sf0001).collect()] == [None, None]
