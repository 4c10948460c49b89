"""Purchase propensity: an MLlib pipeline of boosted trees that scores leads.

By default the features are exactly ``member_rating`` (numeric, nulls imputed
with the training mean) and ``country_code`` (a category, with one slot for
null, rare and unseen values); the label is ``made_purchase``.  Imputation,
encoding and the classifier live in one ``PipelineModel``, so a saved model
scores raw leads, batches and streams alike.

Training never touches lead rows one by one.  Features with few distinct
values mean a lead table of any size collapses, in one map-side aggregated
pass, into *cells*: one row per combination of features and label with the
number of leads as its weight.  Trees need nothing but weighted counts, so
cells give the same model as the leads.  Countries with few leads share a slot,
so the number of cells has a bound whatever the table holds.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import numpy as np
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.operators.evaluation import metric_columns, rank_auc

LABEL = "made_purchase"
WEIGHT = "weight"

#: Numeric features, each with the SQL that reads it from a lead.
PROFILE_NUMBERS: dict[str, str] = {"member_rating": "CAST(member_rating AS DOUBLE)"}

#: A country is a category of its own from so many training leads on (some fifty buyers), and from this share of all.
COUNTRY_LEADS = 1000
COUNTRY_SHARE = 0.001

#: Settings of the untuned model: few shallow trees, so that no small group of leads gets its own score.
DEFAULT_PARAMS: dict[str, float | int] = {"trees": 20, "depth": 2, "step": 0.1}
#: The search space.  Settings that differ only in ``trees`` share one fit.
DEPTHS = (1, 2, 3)
STEPS = (0.05, 0.1, 0.2, 0.3)
MOST_TREES = 25
#: Least share of the training leads in a leaf.
_LEAF_SHARE = 0.02

_FITS_AT_ONCE = 8


def feature_cells(
    leads: DataFrame,
    label: str = LABEL,
    extra_keys: Sequence[str] = (),
    numbers: Mapping[str, str] = PROFILE_NUMBERS,
    weight: str | None = None,
) -> DataFrame:
    """Leads collapsed to one weighted row per (extra keys, numeric features, country, label).

    A row of ``leads`` counts as one lead, or as many as its ``weight`` says.

    Countries below ``COUNTRY_LEADS`` or ``COUNTRY_SHARE`` become null, as the
    model treats them, so at most 1 / ``COUNTRY_SHARE`` remain.
    """
    keys = [*extra_keys, *numbers, LABEL]
    features = [F.expr(sql).alias(name) for name, sql in numbers.items()]
    size = F.col(weight) if weight else F.lit(1)
    columns = [*extra_keys, *features, "country_code", F.col(label).alias(LABEL), size.alias(WEIGHT)]
    raw = leads.select(*columns).groupBy(*keys, "country_code").agg(F.sum(WEIGHT).cast("double").alias(WEIGHT)).persist()
    total = raw.agg(F.sum(WEIGHT)).first()[0] or 0.0
    sizes = raw.where("country_code IS NOT NULL").groupBy("country_code").agg(F.sum(WEIGHT).alias("leads"))
    common = sizes.where(F.col("leads") >= max(COUNTRY_LEADS, COUNTRY_SHARE * total)).select("country_code", F.col("country_code").alias("common"))
    return (
        raw.join(F.broadcast(common), "country_code", "left")
        .groupBy(*keys, F.col("common").alias("country_code"))
        .agg(F.sum(WEIGHT).alias(WEIGHT))
    )


def settings_of(params: dict | None) -> dict:
    """The default settings with ``params`` in their place; a name or value the model doesn't know is an error."""
    unknown = set(params or {}) - set(DEFAULT_PARAMS)
    if unknown:
        raise ValueError(f"unknown model settings: {', '.join(sorted(unknown))}")
    p = dict(DEFAULT_PARAMS, **(params or {}))
    if not (p["trees"] >= 1 and p["depth"] >= 1 and 0 < p["step"] <= 1):
        raise ValueError(f"unknown values among the model settings: {describe(p)}")
    return p


def _encoder(cells: DataFrame, numbers: Mapping[str, str]) -> tuple[list, float]:
    """Unfitted stages that turn raw leads into a feature vector, and the non-buyers per buyer in ``cells``.

    The means and the buyers' odds of the training cells become part of the
    first stage, and so of the saved model.
    """
    weight = F.col(WEIGHT)
    seen = cells.agg(
        F.sum(F.when(F.col(LABEL) == 1, weight)).alias("buyers"),
        F.sum(F.when(F.col(LABEL) == 0, weight)).alias("others"),
        *[(F.sum(F.col(n) * weight) / F.sum(F.when(F.col(n).isNotNull(), weight))).alias(n) for n in numbers],
    ).collect()[0]
    if not seen["buyers"] or not seen["others"]:
        raise ValueError("training needs leads that bought and leads that did not")
    filled = [f"COALESCE({sql}, {float(seen[n] or 0.0)!r}D) AS {n}_filled" for n, sql in numbers.items()]
    # Country values are kept exactly as stored; the prefix only keeps an empty code apart from a missing one.
    return [
        SQLTransformer(
            statement=f"SELECT *, {', '.join(filled)}, {seen['buyers'] / seen['others']!r}D AS buyer_odds, "
            "CONCAT('country:', country_code) AS country_key FROM __THIS__"
        ),
        StringIndexer(inputCol="country_key", outputCol="country_index", handleInvalid="keep"),
        VectorAssembler(inputCols=[*(f"{n}_filled" for n in numbers), "country_index"], outputCol="features"),
    ], seen["others"] / seen["buyers"]


def _balanced(cells: DataFrame, others_per_buyer: float) -> DataFrame:
    """Cells with both outcomes at equal total weight, so that the first trees favour neither.

    ``score`` brings the probabilities back to the true share of buyers.
    """
    label = F.col(LABEL).cast("double")
    return cells.withColumn("label", label).withColumn(
        "balanced_weight", F.col(WEIGHT) * F.when(label == 1, others_per_buyer).otherwise(1.0)
    )


def _classifier(params: dict | None) -> GBTClassifier:
    p = settings_of(params)
    return GBTClassifier(
        labelCol="label",
        weightCol="balanced_weight",
        maxIter=int(p["trees"]),
        maxDepth=int(p["depth"]),
        stepSize=float(p["step"]),
        maxBins=int(1 / COUNTRY_SHARE) + 2,
        minWeightFractionPerNode=_LEAF_SHARE,
        checkpointInterval=-1,
        seed=1,
    )


def fit_cells(cells: DataFrame, params: dict | None = None, numbers: Mapping[str, str] = PROFILE_NUMBERS) -> PipelineModel:
    """Fit the whole pipeline on weighted cells."""
    classifier = _classifier(params)
    stages, others_per_buyer = _encoder(cells, numbers)
    encoder = Pipeline(stages=stages).fit(cells)
    # Boosting reads its input many times.
    encoded = encoder.transform(_balanced(cells, others_per_buyer)).cache()
    model = classifier.fit(encoded)
    encoded.unpersist()
    return PipelineModel([*encoder.stages, model])


def fit(leads: DataFrame, params: dict | None = None) -> PipelineModel:
    """Fit on lead rows (aggregated to cells first)."""
    return fit_cells(feature_cells(leads).cache(), params)


def _purchase_probability() -> Column:
    """The classifier's probability for equally frequent outcomes, brought back to the true share of buyers."""
    p = vector_to_array("probability")[1]
    return p * F.col("buyer_odds") / (p * F.col("buyer_odds") + 1.0 - p)


def score(model: Transformer, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``prediction_score_1`` (purchase probability), ``prediction_score_0`` and ``prediction_label``."""
    keep = list(keep) if keep is not None else df.columns
    p1 = F.col("prediction_score_1")
    return (
        model.transform(df)
        .select(*keep, _purchase_probability().alias("prediction_score_1"))
        .select(
            *keep,
            p1,
            (F.lit(1.0) - p1).alias("prediction_score_0"),
            F.when(p1 >= 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction_label"),
        )
    )


def fold_cells(folded_leads: DataFrame, weight: str | None = None) -> DataFrame:
    """Cells per fold, cached: the only table that cross-validation and tuning read.

    The finished groups, at most one per rating, country, label and fold, are
    brought together so that each of the many fits on them runs as one task.
    """
    return feature_cells(folded_leads, extra_keys=["fold"], weight=weight).repartition(1).cache()


def _each_fold(work: Callable[[int], object], folds: int) -> Iterable:
    with ThreadPoolExecutor(max_workers=_FITS_AT_ONCE) as pool:
        return list(pool.map(work, range(1, folds + 1)))


def fold_metrics(cells: DataFrame, folds: int, params: dict | None = None, threshold: float = 0.5) -> list[dict]:
    """Per fold, for a pipeline fitted on the other folds: leads evaluated, AUC and metrics at ``threshold``."""

    def held_out(fold: int) -> DataFrame:
        model = fit_cells(cells.where(F.col("fold") != fold), params)
        return score(model, cells.where(F.col("fold") == fold), keep=["fold", LABEL, WEIGHT])

    first, *others = _each_fold(held_out, folds)
    for other in others:
        first = first.unionByName(other)
    scored = first.cache()
    aucs = {r["fold"]: r["auc"] for r in rank_auc(scored, "prediction_score_1", LABEL, weight=WEIGHT, group="fold").collect()}
    hit = F.col("prediction_score_1") >= F.lit(threshold)
    positive = F.col(LABEL) == 1
    confusion = scored.groupBy("fold").agg(
        F.sum(F.when(hit & positive, F.col(WEIGHT)).otherwise(0.0)).alias("tp"),
        F.sum(F.when(hit & ~positive, F.col(WEIGHT)).otherwise(0.0)).alias("fp"),
        F.sum(F.when(~hit & positive, F.col(WEIGHT)).otherwise(0.0)).alias("fn"),
        F.sum(F.when(~hit & ~positive, F.col(WEIGHT)).otherwise(0.0)).alias("tn"),
    )
    counts = [F.col(c) for c in ("tp", "fp", "fn", "tn")]
    rows = confusion.select(
        "fold", sum(counts[1:], counts[0]).alias("n"), *[v.alias(k) for k, v in metric_columns(*counts).items()]
    ).collect()
    scored.unpersist()
    return [
        dict(r.asDict(), fold=str(r["fold"]), n=int(round(r["n"])), auc=aucs.get(r["fold"]))
        for r in sorted(rows, key=lambda r: r["fold"])
    ]


def draw_settings(n: int, seed: int) -> list[dict]:
    """``n`` different settings drawn from the search space, if it has so many.

    As few pairs of ``depth`` and ``step`` as ``n`` needs are drawn, then
    numbers of trees for each, since those cost no further fit.
    """
    rng = np.random.default_rng(seed)
    shapes = list(product(DEPTHS, STEPS))
    drawn = [shapes[i] for i in rng.permutation(len(shapes))[: math.ceil(n / MOST_TREES)]]
    settings = [{"trees": t, "depth": d, "step": s} for d, s in drawn for t in range(1, MOST_TREES + 1)]
    return [settings[i] for i in rng.permutation(len(settings))[:n]]


def describe(params: dict) -> str:
    return ", ".join(f"{k}={v:.6g}" if isinstance(v, float) else f"{k}={v}" for k, v in sorted(params.items()))


def _staged_scores(model, held: DataFrame, trees: dict[int, int]) -> DataFrame:
    """``held`` with a score for every setting: the sum of the first trees, as many as the setting has."""
    columns = [f"tree_{i}" for i in range(max(trees.values()))]
    for tree, column in zip(model.trees, columns):
        held = tree.setPredictionCol(column).transform(held)
    votes = F.array(*[F.col(c) * w for c, w in zip(columns, model.treeWeights)])
    counts = F.array(*[F.struct(F.lit(i).alias("setting_id"), F.lit(n).alias("n")) for i, n in trees.items()])
    return held.select(LABEL, WEIGHT, votes.alias("votes"), F.explode(counts).alias("s")).select(
        LABEL, WEIGHT, "s.setting_id", F.aggregate(F.slice("votes", F.lit(1), F.col("s.n")), F.lit(0.0), lambda a, x: a + x).alias("score")
    )


def random_search(cells: DataFrame, folds: int, settings: list[dict]) -> dict[int, float | None]:
    """Mean cross-validated AUC of every setting, by its number from 1.

    Per fold, one model is fitted for each pair of depth and step size, with the
    most trees that any setting asks for; its first trees are the model of every
    setting with fewer.
    """
    shapes: dict[tuple, dict[int, int]] = defaultdict(dict)
    for i, p in enumerate(settings, 1):
        shapes[p["depth"], p["step"]][i] = p["trees"]

    def encoded(fold: int) -> tuple[DataFrame, DataFrame]:
        train = cells.where(F.col("fold") != fold)
        stages, others_per_buyer = _encoder(train, PROFILE_NUMBERS)
        encoder = Pipeline(stages=stages).fit(train)
        return encoder.transform(_balanced(train, others_per_buyer)).cache(), encoder.transform(cells.where(F.col("fold") == fold))

    def aucs(task: tuple[int, tuple]) -> list[tuple[int, float | None]]:
        fold, (depth, step) = task
        train, held = tables[fold - 1]
        trees = shapes[depth, step]
        model = _classifier({"depth": depth, "step": step, "trees": max(trees.values())}).fit(train)
        scored = _staged_scores(model, held, trees)
        return [(r["setting_id"], r["auc"]) for r in rank_auc(scored, "score", LABEL, weight=WEIGHT, group="setting_id").collect()]

    tables = _each_fold(encoded, folds)
    found: dict[int, list[float]] = {i: [] for i in range(1, len(settings) + 1)}
    with ThreadPoolExecutor(max_workers=_FITS_AT_ONCE) as pool:
        for results in pool.map(aucs, product(range(1, folds + 1), shapes)):
            for setting, auc in results:
                if auc is not None:
                    found[setting].append(auc)
    for train, _ in tables:
        train.unpersist()
    return {i: math.fsum(a) / len(a) if a else None for i, a in found.items()}


def best_setting(aucs: dict[int, float | None]) -> int:
    """Number of the setting with the highest mean AUC, the lowest number among ties."""
    return min(aucs, key=lambda i: (math.inf if aucs[i] is None else -aucs[i], i))
