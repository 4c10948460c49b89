"""Purchase-propensity jobs: split, rating baselines, training, validation, tuning and scoring."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import evaluation, propensity
from leadlens.operators.sampling import stratified_folds, stratified_split
from leadlens.operators.snapshots import EVENT_NUMBERS, purchase_snapshots
from leadlens.plans.lead_jobs import LEADS_SQL, leads_of
from leadlens.sources import storage
from leadlens.sources.tables import read_raw

#: Days of the snapshots that the model of future purchases is trained and tested on.
SNAPSHOT_DAYS = {"train": date(2022, 7, 1), "test": date(2023, 7, 1)}

#: Also orders the folds of the training leads, so that one ranking gives both.
SPLIT_SEED = 123
TUNING_SEED = 123
TRAIN_FRACTION = 0.8
FOLDS = 10
SETTINGS = 100
MODEL_MARKER = "_COMMITTED"


def split_leads(leads: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Leads with ``split`` = 'train' or 'test', stratified by purchase outcome."""
    return stratified_split(leads, "made_purchase", "mailchimp_id", fraction=fraction, seed=seed)


def lead_split(spark: SparkSession, source_dir: str) -> DataFrame:
    leads = leads_of(spark, source_dir).select("mailchimp_id", "made_purchase")
    return split_leads(leads).select("mailchimp_id", "made_purchase", "split")


def rating_threshold_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    metrics = evaluation.threshold_metrics(leads_of(spark, source_dir), "member_rating", "made_purchase", [1, 2, 3, 4, 5])
    return metrics.withColumn("threshold", F.col("threshold").cast("int")).orderBy("threshold")


def rating_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.rank_auc(leads_of(spark, source_dir), "member_rating", "made_purchase")


def save_model(spark: SparkSession, model: PipelineModel, model_root: str) -> str:
    """Save a model as a new version under ``model_root``; the version counts once its marker exists."""
    path = f"{model_root.rstrip('/')}/{storage.new_version_name()}"
    model.write().save(path)
    spark.createDataFrame([(path,)], "model_path string").coalesce(1).write.parquet(f"{path}/{MODEL_MARKER}")
    return path


def latest_model(spark: SparkSession, model_root: str) -> str | None:
    return storage.latest_version(spark, model_root, marker=f"{MODEL_MARKER}/_SUCCESS")


def train_and_save(spark: SparkSession, leads: DataFrame, model_root: str, params: dict | None = None) -> tuple[DataFrame, str]:
    """Fit on the training split, measure the holdout AUC, refit on every lead and save.

    Returns a one-row summary (n_train, n_test, test_auc) and the saved model's
    path.  The saved model is reloaded and must score the training cells
    exactly as the fitted one does.
    """
    return _train_on_cells(spark, propensity.feature_cells(split_leads(leads), extra_keys=["split"]), model_root, params)


def _train_on_cells(spark: SparkSession, split_cells: DataFrame, model_root: str, params: dict | None) -> tuple[DataFrame, str]:
    cells = split_cells.repartition(1).cache()
    train_cells = cells.where(F.col("split") == "train").drop("split")
    test_cells = cells.where(F.col("split") == "test").drop("split")
    every_cell = cells.groupBy("member_rating", "country_code", propensity.LABEL).agg(
        F.sum(propensity.WEIGHT).alias(propensity.WEIGHT)
    )
    # The holdout model and the final model are independent fits: run them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        holdout_fit = pool.submit(propensity.fit_cells, train_cells, params)
        final_fit = pool.submit(propensity.fit_cells, every_cell, params)
        holdout_model, final = holdout_fit.result(), final_fit.result()
    scored_test = propensity.score(holdout_model, test_cells, keep=[propensity.LABEL, propensity.WEIGHT])
    test_auc = evaluation.rank_auc(scored_test, "prediction_score_1", propensity.LABEL, weight=propensity.WEIGHT).collect()[0]["auc"]
    sizes = {r["split"]: int(r["n"]) for r in cells.groupBy("split").agg(F.sum(propensity.WEIGHT).alias("n")).collect()}
    path = save_model(spark, final, model_root)
    reloaded = PipelineModel.load(path)
    before = propensity.score(final, every_cell, keep=["member_rating", "country_code", propensity.LABEL])
    after = propensity.score(reloaded, every_cell, keep=["member_rating", "country_code", propensity.LABEL])
    if before.exceptAll(after).limit(1).count() or after.exceptAll(before).limit(1).count():
        raise RuntimeError(f"reloaded model at {path} scores differently from the fitted one")
    cells.unpersist()
    summary = spark.createDataFrame(
        [(sizes.get("train", 0), sizes.get("test", 0), test_auc)], "n_train bigint, n_test bigint, test_auc double"
    )
    return summary, path


def _model_root(spark: SparkSession, source_dir: str) -> str:
    return storage.work_dir(spark, source_dir, "models", "propensity")


def propensity_train(spark: SparkSession, source_dir: str) -> DataFrame:
    summary, _ = train_and_save(spark, leads_of(spark, source_dir), _model_root(spark, source_dir))
    return summary


def saved_model_path(spark: SparkSession, source_dir: str) -> str:
    """Path of the latest model saved by ``propensity_train`` for this source, training one if there is none."""
    root = _model_root(spark, source_dir)
    path = latest_model(spark, root)
    if path is None:
        _, path = train_and_save(spark, leads_of(spark, source_dir), root)
    return path


def saved_model(spark: SparkSession, source_dir: str) -> PipelineModel:
    return PipelineModel.load(saved_model_path(spark, source_dir))


def _folded_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads with the ``fold`` of those in the 'train' split; that of 'test' leads is null."""
    leads = leads_of(spark, source_dir)
    return stratified_folds(leads, "made_purchase", "mailchimp_id", folds=FOLDS, seed=SPLIT_SEED, fraction=TRAIN_FRACTION)


def _training_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    return propensity.fold_cells(_folded_leads(spark, source_dir).where("fold IS NOT NULL"))


def propensity_cross_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of the untuned model per fold of the training leads, and its mean."""
    cells = _training_folds(spark, source_dir)
    rows = propensity.fold_metrics(cells, FOLDS)
    names = ["auc", "accuracy", "recall", "precision", "f1", "kappa", "mcc"]

    def mean(name):
        values = [r[name] for r in rows if r[name] is not None]
        return float(np.mean(values)) if values else None

    out = [(r["fold"], r["n"], *[r[k] for k in names]) for r in rows]
    out.append(("mean", sum(r["n"] for r in rows), *[mean(k) for k in names]))
    cells.unpersist()
    return spark.createDataFrame(
        out,
        "fold string, n bigint, auc double, accuracy double, recall double, precision double, "
        "f1 double, kappa double, mcc double",
    )


def _search(cells: DataFrame, settings: int) -> tuple[list[dict], dict[int, float | None], int]:
    """The drawn settings, their mean AUCs by number from 1, and the best one's number; frees the folds' ``cells``."""
    drawn = propensity.draw_settings(settings, TUNING_SEED)
    aucs = propensity.random_search(cells, FOLDS, drawn)
    cells.unpersist()
    return drawn, aucs, propensity.best_setting(aucs)


def propensity_tune(spark: SparkSession, source_dir: str, settings: int = SETTINGS) -> DataFrame:
    """Random search over the declared space; training cells are cached and shared by all settings."""
    drawn, aucs, best = _search(_training_folds(spark, source_dir), settings)
    return spark.createDataFrame(
        [(i, propensity.describe(p), aucs[i], i == best) for i, p in enumerate(drawn, 1)],
        "setting_id int, params string, mean_auc double, best boolean",
    )


def propensity_tuned_final(spark: SparkSession, source_dir: str, settings: int = SETTINGS) -> DataFrame:
    """Train the final model with the best settings of the search, check it on the holdout and save it.

    The model is saved beside the untuned one; ``propensity.score`` takes either.
    """
    # The search and the final model need only the number of leads per fold and features.
    alike = ["fold", "member_rating", "country_code", "made_purchase"]
    counts = _folded_leads(spark, source_dir).groupBy(*alike).agg(F.count(F.lit(1)).alias("leads")).persist()
    drawn, aucs, best = _search(propensity.fold_cells(counts.where("fold IS NOT NULL"), weight="leads"), settings)
    split = counts.withColumn("split", F.when(F.col("fold").isNull(), "test").otherwise("train"))
    cells = propensity.feature_cells(split, extra_keys=["split"], weight="leads")
    root = storage.work_dir(spark, source_dir, "models", "propensity_tuned")
    summary, _ = _train_on_cells(spark, cells, root, drawn[best - 1])
    counts.unpersist()
    return summary.select(
        F.lit(best).cast("int").alias("setting_id"),
        F.lit(propensity.describe(drawn[best - 1])).alias("params"),
        F.lit(aucs[best]).cast("double").alias("mean_auc"),
        "n_train",
        "n_test",
        "test_auc",
    )


def lead_targeting_payoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails saved, buyers kept and money gained by emailing hot leads only, on training and unseen leads."""
    cells = propensity.feature_cells(split_leads(leads_of(spark, source_dir)), extra_keys=["split"]).repartition(1).cache()
    train = cells.where(F.col("split") == "train")
    if train.select(propensity.LABEL).distinct().count() == 2:
        scored = propensity.score(propensity.fit_cells(train), cells)
    else:  # nothing to learn from one outcome: every lead scores alike
        scored = cells.withColumn("prediction_score_1", F.lit(0.0))
    return evaluation.targeting_payoff(scored, weight=propensity.WEIGHT)


def future_purchase_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do past events help to tell who will buy in the coming year?  One row per set of features.

    Both models learn from leads as they were known on the first snapshot day
    and are tested on those of the second; both are saved.
    """
    tables = (read_raw(spark, source_dir, t) for t in ("subscribers", "tags", "purchases"))
    cells = propensity.feature_cells(purchase_snapshots(*tables, SNAPSHOT_DAYS), extra_keys=["snapshot"], numbers=EVENT_NUMBERS).cache()
    label, weight = F.col(propensity.LABEL), F.col(propensity.WEIGHT)
    sizes = {
        r["snapshot"]: (int(r["n"]), int(r["buyers"]))
        for r in cells.groupBy("snapshot").agg(F.sum(weight).alias("n"), F.sum(weight * label).alias("buyers")).collect()
    }
    counts = [sizes.get(name, (0, 0)) for name in SNAPSHOT_DAYS]
    train, test = (cells.where(F.col("snapshot") == name).drop("snapshot") for name in SNAPSHOT_DAYS)
    learnable = 0 < counts[0][1] < counts[0][0]

    def measured(task: tuple) -> tuple:
        name, numbers = task
        auc = None
        if learnable:
            model = propensity.fit_cells(train, numbers=numbers)
            save_model(spark, model, storage.work_dir(spark, source_dir, "models", f"future_purchase_{name}"))
            scored = propensity.score(model, test, keep=[propensity.LABEL, propensity.WEIGHT])
            auc = evaluation.rank_auc(scored, "prediction_score_1", propensity.LABEL, weight=propensity.WEIGHT).first()["auc"]
        return (name, *counts[0], *counts[1], auc)

    with ThreadPoolExecutor(max_workers=2) as pool:
        rows = list(pool.map(measured, [("profile", propensity.PROFILE_NUMBERS), ("events", EVENT_NUMBERS)]))
    cells.unpersist()
    return spark.createDataFrame(
        rows, "feature_set string, n_train bigint, train_buyers bigint, n_test bigint, test_buyers bigint, test_auc double"
    )


def scored_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lead with its purchase probability under the saved model (a map-only transform)."""
    return propensity.score(saved_model(spark, source_dir), leads_of(spark, source_dir))


def lead_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every lead with the saved model and write the scored table."""
    scores = scored_leads(spark, source_dir).select(
        "mailchimp_id", "member_rating", "country_code", "prediction_label", "prediction_score_0", "prediction_score_1"
    )
    return spark.read.parquet(storage.write_version(scores, storage.work_dir(spark, source_dir, "lead_scores")))


def lead_score_threshold_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.score_threshold_table(scored_leads(spark, source_dir))


def hot_cold_lead_segments(spark: SparkSession, source_dir: str, coverage: float = 0.99) -> DataFrame:
    """Hot leads for sales emails, cold ones for nurturing; the table is written for the mailing tool."""
    segments = evaluation.hot_cold_segments(scored_leads(spark, source_dir), coverage)
    return spark.read.parquet(storage.write_version(segments, storage.work_dir(spark, source_dir, "lead_segments")))


def score_requests(model: PipelineModel, requests: DataFrame, keep: list[str]) -> DataFrame:
    """Score request rows: ratings cast to int first; the score is the predicted class's probability."""
    scored = propensity.score(model, requests.withColumn("member_rating", F.col("member_rating").cast("int")), keep=keep)
    return scored.withColumn(
        "prediction_score", F.greatest(F.col("prediction_score_1"), F.col("prediction_score_0"))
    ).drop("prediction_score_0", "prediction_score_1")


RATING_THRESHOLD_METRICS_SQL = LEADS_SQL + """,
thresholds AS (SELECT CAST(i AS INTEGER) AS threshold FROM range(1, 6) r(i)),
confusion AS (
  SELECT threshold,
         CAST(SUM(CASE WHEN member_rating >= threshold AND made_purchase = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS tp,
         CAST(SUM(CASE WHEN member_rating >= threshold AND made_purchase = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS fp,
         CAST(SUM(CASE WHEN member_rating < threshold AND made_purchase = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS fn,
         CAST(SUM(CASE WHEN member_rating < threshold AND made_purchase = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS tn
  FROM leads CROSS JOIN thresholds WHERE member_rating IS NOT NULL GROUP BY threshold),
rates AS (
  SELECT *, tp / NULLIF(tp + fp, 0) AS precision_, tp / NULLIF(tp + fn, 0) AS recall_,
         (tp + tn) / NULLIF(tp + fp + fn + tn, 0) AS accuracy_,
         ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / NULLIF((tp + fp + fn + tn) * (tp + fp + fn + tn), 0) AS expected_
  FROM confusion)
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       precision_ AS precision, recall_ AS recall,
       2 * precision_ * recall_ / NULLIF(precision_ + recall_, 0) AS f1,
       accuracy_ AS accuracy,
       (accuracy_ - expected_) / NULLIF(1 - expected_, 0) AS kappa,
       (tp * tn - fp * fn) / NULLIF(SQRT((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc
FROM rates ORDER BY threshold
"""

RATING_AUC_SQL = LEADS_SQL + """,
per_rating AS (
  SELECT member_rating AS r, SUM(made_purchase) AS pos, SUM(1 - made_purchase) AS neg
  FROM leads WHERE member_rating IS NOT NULL GROUP BY member_rating),
pairs AS (
  SELECT SUM(p.pos * n.neg * CASE WHEN p.r > n.r THEN 1.0 WHEN p.r = n.r THEN 0.5 ELSE 0.0 END) AS wins
  FROM per_rating p CROSS JOIN per_rating n),
totals AS (SELECT SUM(pos) AS positives, SUM(neg) AS negatives FROM per_rating)
SELECT CAST(COALESCE(positives, 0) AS BIGINT) AS positives, CAST(COALESCE(negatives, 0) AS BIGINT) AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc
FROM totals CROSS JOIN pairs
"""
