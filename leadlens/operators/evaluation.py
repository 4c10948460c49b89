"""Classifier quality from scores and labels: ROC AUC, threshold metrics, cut-off tables, segments.

Everything starts by counting positives and negatives per distinct score
value (map-side aggregated).  Scores from a rating or from a model over a
few categorical features take few distinct values, so the later window steps
run over a small table.  An optional weight column lets pre-aggregated rows
count as many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.arith import ratio
from leadlens.operators.running import with_running_sums


def _group_columns(group: str | Sequence[str] | None) -> list[str]:
    if group is None:
        return []
    return [group] if isinstance(group, str) else list(group)


def score_counts(
    df: DataFrame, score: str, label: str, weight: str | None = None, group: str | Sequence[str] | None = None
) -> DataFrame:
    """Per distinct score (and group): positive and negative counts (rows, or summed weights)."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    positive = F.col(label).cast("int") == 1
    keys = _group_columns(group) + [F.col(score).alias("_score")]
    return df.groupBy(*keys).agg(
        F.sum(F.when(positive, w).otherwise(0.0)).alias("_pos"),
        F.sum(F.when(positive, 0.0).otherwise(w)).alias("_neg"),
    )


def rank_auc(
    df: DataFrame,
    score: str,
    label: str,
    weight: str | None = None,
    nulls_lowest: bool = False,
    group: str | Sequence[str] | None = None,
) -> DataFrame:
    """Positives, negatives and the ROC AUC with ties counted half: one row, or one per ``group``.

    The AUC is the share of (positive, negative) pairs in which the positive
    scores higher; null when either class is empty.  Rows with a null score
    are left out unless ``nulls_lowest`` ranks them below every score.
    """
    counts = score_counts(df, score, label, weight, group)
    if not nulls_lowest:
        counts = counts.where(F.col("_score").isNotNull())
    keys = _group_columns(group)
    if keys:
        below = (
            Window.partitionBy(*keys).orderBy(F.col("_score").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
        )
        ranked = counts.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0.0)))
    else:
        ranked = with_running_sums(counts, "_score", ["_neg"]).withColumn("_neg_below", F.col("_neg_in_all") - F.col("_neg_so_far"))
    total = ranked.groupBy(*keys).agg(
        F.sum("_pos").alias("p"),
        F.sum("_neg").alias("n"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.lit(0.5) * F.col("_neg"))).alias("wins"),
    )
    return total.select(
        *keys,
        F.coalesce(F.col("p"), F.lit(0.0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("n"), F.lit(0.0)).cast("bigint").alias("negatives"),
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("wins") / (F.col("p") * F.col("n"))).alias("auc"),
    )


def metric_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """Precision, recall, F1, accuracy, Cohen's kappa and Matthews correlation; null on zero denominators."""
    tp, fp, fn, tn = (c.cast("double") for c in (tp, fp, fn, tn))
    total = tp + fp + fn + tn
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    expected = ratio((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), total * total)
    accuracy = ratio(tp + tn, total)
    return {
        "precision": precision,
        "recall": recall,
        "f1": ratio(F.lit(2.0) * precision * recall, precision + recall),
        "accuracy": accuracy,
        "kappa": ratio(accuracy - expected, F.lit(1.0) - expected),
        "mcc": ratio(tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))),
    }


def threshold_metrics(
    df: DataFrame, score: str, label: str, thresholds: Sequence[float], weight: str | None = None
) -> DataFrame:
    """Confusion counts and metrics when ``score >= t`` predicts the positive class, per threshold.

    Rows with a null score are left out.
    """
    counts = score_counts(df, score, label, weight).where(F.col("_score").isNotNull())
    grid = F.explode(F.array(*[F.lit(t) for t in thresholds])).alias("threshold")
    per = counts.select("*", grid)
    hit = F.col("_score") >= F.col("threshold")
    confusion = per.groupBy("threshold").agg(
        F.sum(F.when(hit, F.col("_pos")).otherwise(0.0)).alias("tp"),
        F.sum(F.when(hit, F.col("_neg")).otherwise(0.0)).alias("fp"),
        F.sum(F.when(hit, 0.0).otherwise(F.col("_pos"))).alias("fn"),
        F.sum(F.when(hit, 0.0).otherwise(F.col("_neg"))).alias("tn"),
    )
    cells = {c: F.col(c).cast("bigint") for c in ("tp", "fp", "fn", "tn")}
    return confusion.select(
        "threshold",
        *[v.alias(k) for k, v in cells.items()],
        *[v.alias(k) for k, v in metric_columns(*cells.values()).items()],
    )


def score_threshold_table(scored: DataFrame, score: str = "prediction_score_1", label: str = "made_purchase") -> DataFrame:
    """Per distinct score, highest first: leads, buyers, and cumulative lead and buyer shares."""
    counts = scored.groupBy(score).agg(
        F.count(F.lit(1)).alias("leads"), F.coalesce(F.sum(label), F.lit(0)).cast("bigint").alias("buyers")
    )
    return with_running_sums(counts, score, ["leads", "buyers"]).select(
        score,
        "leads",
        "buyers",
        ratio("leads_so_far", "leads_in_all").alias("cumulative_lead_share"),
        ratio("buyers_so_far", "buyers_in_all").alias("cumulative_buyer_share"),
    ).orderBy(F.col(score).desc_nulls_last())


def coverage_threshold(table: DataFrame, coverage: float, score: str = "prediction_score_1") -> float | None:
    """The highest score whose cumulative buyer share reaches ``coverage``; None without buyers."""
    row = (
        table.where(F.col("cumulative_buyer_share") >= F.lit(float(coverage)) - F.lit(1e-12))
        .agg(F.max(score).alias("s"))
        .collect()[0]
    )
    return row["s"]


def hot_cold_segments(
    scored: DataFrame, coverage: float = 0.99, score: str = "prediction_score_1", label: str = "made_purchase"
) -> DataFrame:
    """Label each lead 'hot' when its score reaches the cut-off that keeps ``coverage`` of buyers, else 'cold'.

    Equal scores always share a segment; with no buyers every lead is cold.
    """
    cut = coverage_threshold(score_threshold_table(scored, score, label), coverage, score)
    hot = F.lit(False) if cut is None else F.col(score) >= F.lit(cut)
    return scored.select(
        "mailchimp_id", score, F.when(hot, F.lit("hot")).otherwise(F.lit("cold")).alias("segment")
    )


#: Monthly money per lead: what not emailing it saves (5 sales emails, 0.5% unsubscribes, 5% conversion, 2000 per
#: customer), and what it is worth in sales (250000 per 100000 members).
SAVING_PER_LEAD = 5 * 0.5 * 5 * 2000 / 100**2
SALES_PER_LEAD = 250_000 / 100_000


def targeting_payoff(
    scored: DataFrame, weight: str, score: str = "prediction_score_1", label: str = "made_purchase", coverage: float = 0.99
) -> DataFrame:
    """What emailing only leads at or above a score brings, per cut-off policy and ``split``.

    Cut-offs are scores of 'train' leads: ``keep_sales`` is the highest that
    keeps ``coverage`` of the buyers, ``best_net`` the one with the highest
    monthly net gain (the lowest among ties).  Both are then applied to every split.
    """
    counts = score_counts(scored, score, label, weight, group="split").withColumn("_all", F.col("_pos") + F.col("_neg"))
    counts = counts.cache()
    def money(df: DataFrame) -> DataFrame:
        lost = F.when(F.col("buyers") > 0, SALES_PER_LEAD * F.col("leads") * (1 - F.col("hot_buyers") / F.col("buyers")))
        return (
            df.withColumn("monthly_savings", SAVING_PER_LEAD * (F.col("leads") - F.col("hot_leads")))
            .withColumn("monthly_lost_sales", F.coalesce(lost, F.lit(0.0)))
            .withColumn("monthly_net", F.col("monthly_savings") - F.col("monthly_lost_sales"))
        )

    cuts = money(
        with_running_sums(counts.where(F.col("split") == "train"), "_score", ["_all", "_pos"]).select(
            F.col("_score").alias("threshold"),
            F.col("_all_in_all").alias("leads"),
            F.col("_pos_in_all").alias("buyers"),
            F.col("_all_so_far").alias("hot_leads"),
            F.col("_pos_so_far").alias("hot_buyers"),
        )
    )
    kept = F.col("hot_buyers") >= coverage * F.col("buyers") - 1e-9
    chosen = cuts.agg(
        F.max(F.when(kept, F.col("threshold"))).alias("keep_sales"),
        F.min(F.struct(-F.round("monthly_net", 6), "threshold"))["threshold"].alias("best_net"),
    ).collect()[0]
    policies = F.explode(
        F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(chosen[p]).alias("threshold")) for p in ("keep_sales", "best_net")])
    )
    hot = F.col("_score") >= F.col("_p.threshold")
    applied = counts.select("*", policies.alias("_p")).groupBy("_p.policy", "split", "_p.threshold").agg(
        F.sum("_all").cast("bigint").alias("leads"),
        F.sum("_pos").cast("bigint").alias("buyers"),
        F.sum(F.when(hot, F.col("_all")).otherwise(0)).cast("bigint").alias("hot_leads"),
        F.sum(F.when(hot, F.col("_pos")).otherwise(0)).cast("bigint").alias("hot_buyers"),
    )
    reached = (F.col("hot_leads") <= 0.7 * F.col("leads")) & (F.col("hot_buyers") >= coverage * F.col("buyers") - 1e-9)
    return money(applied).withColumn("goal_met", reached)
