"""Split, rating baselines and the propensity model: expected-result SQL where it exists, properties elsewhere."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from support import assert_same_rows, data_root, duck
from leadlens.operators import evaluation, propensity
from leadlens.operators.sampling import stratified_folds, stratified_split
from leadlens.plans import propensity_jobs as P
from leadlens.plans.lead_jobs import leads_of
from leadlens.sources import storage


@pytest.mark.parametrize("name,job,sql", [
    ("rating_threshold_metrics", P.rating_threshold_metrics, P.RATING_THRESHOLD_METRICS_SQL),
    ("rating_auc", P.rating_auc, P.RATING_AUC_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_baselines_match_expected_sql(spark, name, job, sql, folder):
    source = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, source), duck(source, sql), rel=1e-9)


def test_split_quotas_and_reproducibility(spark, sf001):
    split = P.lead_split(spark, sf001)
    counts = {(r.made_purchase, r.split): r["count"] for r in split.groupBy("made_purchase", "split").count().collect()}
    for cls in (0, 1):
        m = counts.get((cls, "train"), 0) + counts.get((cls, "test"), 0)
        assert counts.get((cls, "train"), 0) == math.floor(0.8 * m + 0.5)
    leads = leads_of(spark, sf001).select("mailchimp_id", "made_purchase")
    again = stratified_split(leads.repartition(7).orderBy(F.rand(3)), "made_purchase", "mailchimp_id", seed=123)
    a = {r.mailchimp_id: r.split for r in split.collect()}
    b = {r.mailchimp_id: r.split for r in again.collect()}
    assert a == b
    other = {r.mailchimp_id: r.split for r in stratified_split(leads, "made_purchase", "mailchimp_id", seed=5).collect()}
    assert other != a


def test_split_of_tiny_classes(spark):
    # Made-up ids: one class of 1 row, one of 3 rows, one of 0.
    df = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 0)], "mailchimp_id bigint, made_purchase int")
    got = {r.mailchimp_id: r.split for r in stratified_split(df, "made_purchase", "mailchimp_id").collect()}
    assert got[1] == "train"
    assert sorted(got[i] for i in (2, 3, 4)).count("train") == 2


def test_folds_are_balanced_per_class(spark, sf001):
    leads = leads_of(spark, sf001).select("mailchimp_id", "made_purchase")
    folded = stratified_folds(leads, "made_purchase", "mailchimp_id", folds=10, seed=1)
    for cls in (0, 1):
        sizes = [r["count"] for r in folded.where(F.col("made_purchase") == cls).groupBy("fold").count().collect()]
        assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1


def test_weighted_auc_equals_row_auc(spark, sf001):
    leads = leads_of(spark, sf001)
    by_rows = evaluation.rank_auc(leads, "member_rating", "made_purchase").collect()[0].auc
    cells = propensity.feature_cells(leads)
    by_cells = evaluation.rank_auc(cells, "member_rating", "made_purchase", weight="weight").collect()[0].auc
    assert by_rows == pytest.approx(by_cells, rel=1e-12)


@pytest.fixture(scope="module")
def trained(spark, sf001):
    import tempfile

    root = tempfile.mkdtemp(prefix="leadlens-model-", dir="/tmp")
    summary, path = P.train_and_save(spark, leads_of(spark, sf001), root)
    return summary.collect()[0], path


def test_training_beats_rating_alone_on_holdout(spark, sf001, trained):
    row, _ = trained
    assert (row.n_train, row.n_test) == (12001, 3000)
    test = P.split_leads(leads_of(spark, sf001)).where("split = 'test'")
    baseline = evaluation.rank_auc(test, "member_rating", "made_purchase", nulls_lowest=True).collect()[0].auc
    assert 0.0 <= row.test_auc <= 1.0
    assert row.test_auc >= baseline - 0.02


def test_saved_model_scores_like_identical_inputs(spark, sf001, trained):
    _, path = trained
    model = PipelineModel.load(path)
    # Made-up scoring rows: an unseen country, nulls, an empty code and a known lead's values.
    rows = [(1, 4, "us"), (2, None, None), (3, 4, "us"), (4, 2, ""), (5, 9, "zz-unseen")]
    df = spark.createDataFrame(rows, "row_id int, member_rating int, country_code string")
    scored = {r.row_id: r for r in propensity.score(model, df).collect()}
    assert scored[1].prediction_score_1 == scored[3].prediction_score_1
    for r in scored.values():
        assert 0.0 <= r.prediction_score_1 <= 1.0
        assert r.prediction_score_0 == pytest.approx(1.0 - r.prediction_score_1)
        assert r.prediction_label == (1 if r.prediction_score_1 >= 0.5 else 0)


def test_hot_cold_keeps_the_buyer_coverage(spark, sf001, trained):
    _, path = trained
    scored = propensity.score(PipelineModel.load(path), leads_of(spark, sf001))
    segments = evaluation.hot_cold_segments(scored, 0.99)
    joined = segments.join(scored.select("mailchimp_id", "made_purchase"), "mailchimp_id")
    buyers = joined.where("made_purchase = 1")
    hot_buyers = buyers.where("segment = 'hot'").count()
    assert hot_buyers >= 0.99 * buyers.count()
    cut = joined.where("segment = 'hot'").agg(F.min("prediction_score_1")).collect()[0][0]
    above = joined.where(F.col("prediction_score_1") > cut)
    assert above.where("made_purchase = 1").count() < 0.99 * buyers.count()
    table = evaluation.score_threshold_table(scored).collect()
    assert table[-1].cumulative_lead_share == pytest.approx(1.0)
    assert table[-1].cumulative_buyer_share == pytest.approx(1.0)
    shares = [r.cumulative_buyer_share for r in table]
    assert shares == sorted(shares)


def test_tuning_marks_one_best_setting(spark, sf001):
    rows = P.propensity_tune(spark, sf001, settings=6).collect()
    assert [r.setting_id for r in sorted(rows, key=lambda r: r.setting_id)] == list(range(1, 7))
    assert sum(r.best for r in rows) == 1
    best = max(rows, key=lambda r: (r.mean_auc, -r.setting_id))
    assert best.best and 0.0 <= best.mean_auc <= 1.0
    assert all("trees=" in r.params for r in rows)


def test_unknown_settings_are_errors():
    for wrong in ({"regParam": 0.1}, {"depth": 0}):
        with pytest.raises(ValueError, match="unknown"):
            propensity.settings_of(wrong)


def test_winning_settings_reach_the_saved_model(spark, sf0001):
    row = P.propensity_tuned_final(spark, sf0001, settings=4).collect()[0]
    best = next(r for r in P.propensity_tune(spark, sf0001, settings=4).collect() if r.best)
    assert (row.setting_id, row.params, row.mean_auc) == (best.setting_id, best.params, best.mean_auc)
    root = storage.work_dir(spark, sf0001, "models", "propensity_tuned")
    classifier = PipelineModel.load(P.latest_model(spark, root)).stages[-1]
    fitted = {"trees": len(classifier.trees), "depth": classifier.getMaxDepth(), "step": classifier.getStepSize()}
    assert propensity.describe(fitted) == row.params


def test_folds_of_a_fraction_are_those_of_its_split(spark, sf001):
    leads = leads_of(spark, sf001).select("mailchimp_id", "made_purchase")
    train = stratified_split(leads, "made_purchase", "mailchimp_id", seed=3).where("split = 'train'").drop("split")
    alone = {r.mailchimp_id: r.fold for r in stratified_folds(train, "made_purchase", "mailchimp_id", seed=3).collect()}
    both = stratified_folds(leads, "made_purchase", "mailchimp_id", seed=3, fraction=0.8).collect()
    assert len(both) == leads.count()
    assert {r.mailchimp_id: r.fold for r in both if r.fold is not None} == alone


def test_tuned_training_reads_the_leads_twice(spark, sf0001, monkeypatch):
    built = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch

    def counted_leads(*source):
        leads = leads_of(*source)
        return leads.mapInArrow(counted, leads.schema)

    monkeypatch.setattr(P, "leads_of", counted_leads)
    row = P.propensity_tuned_final(spark, sf0001, settings=2).first()
    leads = leads_of(spark, sf0001).count()
    assert row["n_train"] + row["n_test"] == leads
    # Once to count them per class, once to rank them.
    assert built.value <= 2 * leads


def test_shared_fits_score_like_single_ones(spark, sf0001):
    cells = P._training_folds(spark, sf0001)
    settings = [{"trees": t, "depth": 2, "step": 0.3} for t in (3, 9)]
    shared = propensity.random_search(cells, 10, settings)
    for i, params in enumerate(settings, 1):
        aucs = [r["auc"] for r in propensity.fold_metrics(cells, 10, params)]
        assert shared[i] == pytest.approx(sum(aucs) / 10, abs=1e-12)


def test_payoff_without_buyers_and_training_without_countries(spark, sf0001, monkeypatch):
    leads = leads_of(spark, sf0001).withColumn("country_code", F.lit(None).cast("string"))
    assert 0 <= propensity.score(propensity.fit(leads), leads).first().prediction_score_1 <= 1
    monkeypatch.setattr(P, "leads_of", lambda *_: leads.withColumn("made_purchase", F.lit(0)))
    rows = P.lead_targeting_payoff(spark, sf0001).collect()
    assert len(rows) == 4 and all(r.monthly_lost_sales == 0 and r.buyers == 0 for r in rows)


def test_targeting_payoff_worked_by_hand(spark):
    # Made-up scores: 10 training leads with 2 buyers, 4 unseen ones with 1 buyer.
    rows = [("train", 0.9, 1, 1.0), ("train", 0.5, 1, 1.0), ("train", 0.5, 0, 2.0), ("train", 0.1, 0, 6.0),
            ("test", 0.9, 0, 1.0), ("test", 0.5, 1, 1.0), ("test", 0.2, 0, 2.0)]
    df = spark.createDataFrame(rows, "split string, prediction_score_1 double, made_purchase int, weight double")
    got = {(r.policy, r.split): r for r in evaluation.targeting_payoff(df, "weight").collect()}
    assert len(got) == 4
    keep = got["keep_sales", "train"]
    assert (keep.threshold, keep.leads, keep.buyers, keep.hot_leads, keep.hot_buyers) == (0.5, 10, 2, 4, 2)
    assert (keep.monthly_savings, keep.monthly_lost_sales, keep.monthly_net, keep.goal_met) == (15.0, 0.0, 15.0, True)
    unseen = got["keep_sales", "test"]
    assert (unseen.leads, unseen.hot_leads, unseen.hot_buyers, unseen.monthly_net) == (4, 2, 1, 5.0)
    assert got["best_net", "train"].threshold == 0.5


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_holdout_auc_bar_on_small_and_odd_tables(spark, folder):
    import tempfile

    source = os.path.join(data_root(), folder)
    summary, _ = P.train_and_save(spark, leads_of(spark, source), tempfile.mkdtemp(prefix="leadlens-model-", dir="/tmp"))
    row = summary.collect()[0]
    test = P.split_leads(leads_of(spark, source)).where("split = 'test'")
    baseline = evaluation.rank_auc(test, "member_rating", "made_purchase", nulls_lowest=True).collect()[0].auc
    assert row.test_auc >= baseline - 0.02
