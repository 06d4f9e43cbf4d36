"""Evaluation of scored rows: confusion counts, accuracy, ROC, F1 by threshold, AUC.

All operators take any DataFrame with grouping columns, a 0/1 label and a score, so
they work for stored model scores and for freshly fitted models alike.

Exact curves need, for every distinct score v of a group, the number of positives and
negatives scoring at or above v. A single `Window.partitionBy(group).orderBy(score)`
would send every distinct score of a group to one task, which does not survive a group
holding a third of a very large table. `cumulative_counts` instead:

1. aggregates rows to one point per (group, score) with a map-side partial step;
2. cuts the score range into `buckets` fixed bands (a monotone function of the score);
3. takes running sums inside each (group, band) with a window, in parallel over bands;
4. adds the totals of all higher bands, from a small per-(group, band) table.

The result is exact whatever the bucketing; bucketing only balances the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netvigil.operators.bands import with_bands

DEFAULT_BUCKETS = 1 << 16


def _score_band(score: str, buckets: int, score_range: tuple[float, float] | None):
    """A monotone band index of the score: clamped linear on `score_range`, or on the
    logistic function of the score when no range is known (margins, raw scores)."""
    if score_range is None:
        return F.floor(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col(score))) * F.lit(buckets)).cast("int")
    lo, hi = score_range
    s = F.least(F.greatest(F.col(score), F.lit(lo)), F.lit(hi))
    return F.floor((s - F.lit(lo)) / F.lit(hi - lo) * F.lit(buckets)).cast("int")


def score_points(df: DataFrame, group_cols: list[str], score: str = "probability",
                 label: str = "label") -> DataFrame:
    """One row per (group, distinct score) with its positives and negatives.

    pos and the row count are plain sums (no shared sub-expression), so every branch
    that starts from these points reuses one shuffle.
    """
    agg = df.groupBy(*group_cols, score).agg(
        F.sum((F.col(label) == F.lit(1.0)).cast("long")).alias("pos"), F.count(F.lit(1)).alias("_n"))
    return agg.select(*group_cols, score, "pos", (F.col("_n") - F.col("pos")).alias("neg"))


def _band_offsets(band_totals: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per (group, band): totals of all higher bands, and the group totals P, N, m (small).

    `band_totals` has one row per (group, band) with _bpos, _bneg and _bpts.
    """
    higher = Window.partitionBy(*group_cols).orderBy(F.col("_band").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    return band_totals.select(
        "*",
        F.coalesce(F.sum("_bpos").over(higher), F.lit(0)).alias("_opos"),
        F.coalesce(F.sum("_bneg").over(higher), F.lit(0)).alias("_oneg"),
        F.coalesce(F.sum("_bpts").over(higher), F.lit(0)).alias("_opts"),
        F.sum("_bpos").over(whole).alias("P"),
        F.sum("_bneg").over(whole).alias("N"),
        F.sum("_bpts").over(whole).alias("m"),
    )


def _band_sums(within: DataFrame, group_cols: list[str], *extra) -> DataFrame:
    """One row per (group, band) from the within-band rows: positives, negatives, points."""
    return within.groupBy(*group_cols, "_band").agg(
        F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"), F.count(F.lit(1)).alias("_bpts"), *extra)


def _within_bands(pts: DataFrame, group_cols: list[str], score: str) -> DataFrame:
    """Running positives / negatives / point rank inside each (group, band), by score descending."""
    within = Window.partitionBy(*group_cols, "_band").orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return pts.select(
        *group_cols, "_band", score, "pos", "neg",
        F.sum("pos").over(within).alias("_rpos"),
        F.sum("neg").over(within).alias("_rneg"),
        F.row_number().over(within).alias("_rk"),
    )


def cumulative_counts(points: DataFrame, group_cols: list[str], score: str = "probability",
                      buckets: int = DEFAULT_BUCKETS, score_range: tuple[float, float] | None = (0.0, 1.0)
                      ) -> DataFrame:
    """Add tp / fp (rows scoring >= this point), point index k and group totals P / N.

    `points` is the output of `score_points`. Adds columns: tp, fp (cumulative
    positives and negatives at or above the score), k (1 for the highest score),
    P, N (group totals) and m (number of points in the group).
    """
    pts = points.withColumn("_band", _score_band(score, buckets, score_range))
    within = _within_bands(pts, group_cols, score)
    offsets = _band_offsets(_band_sums(within, group_cols), group_cols).drop("_bpos", "_bneg", "_bpts")
    out = within.join(offsets, [*group_cols, "_band"])
    return out.select(
        *group_cols, score, "pos", "neg",
        (F.col("_opos") + F.col("_rpos")).cast("bigint").alias("tp"),
        (F.col("_oneg") + F.col("_rneg")).cast("bigint").alias("fp"),
        (F.col("_opts") + F.col("_rk")).cast("int").alias("k"),
        F.col("P").cast("bigint").alias("P"),
        F.col("N").cast("bigint").alias("N"),
        F.col("m").cast("int").alias("m"),
    )


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def roc_curve(scored: DataFrame, group_cols: list[str], score: str = "probability",
              label: str = "label", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """ROC points per group: point 0 at (0,0), one per distinct score, then (1,1).

    Columns: group..., point, threshold, fpr, tpr. Rates are null when the group has
    no negatives (fpr) or no positives (tpr). The two end points are emitted by the
    row of the highest score, in the same pass as the others.
    """
    cum = cumulative_counts(score_points(scored, group_cols, score, label), group_cols, score, buckets)
    P, N = F.col("P"), F.col("N")

    def point(k, threshold, fp, tp):
        return F.struct(k.cast("int").alias("point"), threshold.cast("double").alias("threshold"),
                        _ratio(fp, N).alias("fpr"), _ratio(tp, P).alias("tpr"))

    inner = point(F.col("k"), F.col(score), F.col("fp"), F.col("tp"))
    start = point(F.lit(0), F.lit(None), F.lit(0), F.lit(0))
    end = point(F.col("m") + 1, F.lit(None), N, P)
    pts = F.when(F.col("k") == 1, F.array(start, inner, end)).otherwise(F.array(inner))
    return cum.select(*group_cols, F.inline(pts))


def f_measure_by_threshold(scored: DataFrame, group_cols: list[str], score: str = "probability",
                           label: str = "label", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """F1 at every distinct score used as a cut (score >= cut is positive).

    f_measure = 2tp / (tp + fp + P), and 0 when tp = 0.
    """
    cum = cumulative_counts(score_points(scored, group_cols, score, label), group_cols, score, buckets)
    return cum.select(
        *group_cols, F.col(score).cast("double").alias("threshold"), "tp", "fp",
        F.when(F.col("tp") > 0, 2.0 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("P")))
        .otherwise(F.lit(0.0)).alias("f_measure"))


def best_threshold(curve: DataFrame, group_cols: list[str]) -> DataFrame:
    """The cut with the largest F1 per group; ties go to the highest threshold."""
    best = F.max(F.struct(F.col("f_measure"), F.col("threshold"))).alias("_b")
    return curve.groupBy(*group_cols).agg(best).select(
        *group_cols, F.col("_b.threshold").alias("threshold"), F.col("_b.f_measure").alias("f_measure"))


def area_under_roc(scored: DataFrame, group_cols: list[str], score: str = "probability",
                   label: str = "label", buckets: int = DEFAULT_BUCKETS,
                   score_range: tuple[float, float] | None = (0.0, 1.0)) -> DataFrame:
    """Exact AUC per group: pairs ranked correctly, ties counted one half.

    Equal to the trapezoid area under `roc_curve`; null when a class is missing.
    sum over points of neg * (tp - pos / 2) splits into a part inside each band (from
    the within-band running sums) and higher-band positives times the band's
    negatives, so the whole computation is one pipeline of aggregations with no join.
    """
    pts = score_points(scored, group_cols, score, label).withColumn(
        "_band", _score_band(score, buckets, score_range))
    inside = F.sum(F.col("neg").cast("double") * (F.col("_rpos").cast("double") - F.col("pos").cast("double") / 2.0))
    bands = _band_offsets(_band_sums(_within_bands(pts, group_cols, score), group_cols, inside.alias("_in")),
                          group_cols)
    per_band = bands.select(*group_cols, "P", "N",
                            (F.col("_in") + F.col("_opos").cast("double") * F.col("_bneg")).alias("_s"))
    agg = per_band.groupBy(*group_cols).agg(F.sum("_s").alias("_s"), F.first("P").alias("P"),
                                            F.first("N").alias("N"))
    return agg.select(*group_cols, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                          F.col("_s") / (F.col("P").cast("double") * F.col("N").cast("double")))
                      .alias("auc"))


def auc_intervals(scored: DataFrame, group_cols: list[str], score: str = "probability",
                  label: str = "label", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """AUC per group with its standard error and 95% interval: auc, std_error, low and high.

    The AUC is the mean, over the positives, of the share of negatives that score lower. Its
    variance follows from the sample variances of these shares and of the positives' shares
    above each negative (DeLong). Both come from the running counts of the exact curve, as the
    shares on the wrong side, whose squares don't cancel when nearly all pairs are right.
    auc is null when a class is missing, the others when a class has fewer than two rows.
    """
    cum = cumulative_counts(score_points(scored, group_cols, score, label), group_cols, score, buckets)
    above = (F.col("fp") - F.col("neg") / 2.0) / F.col("N")  # negatives above a positive
    below = (F.col("P") - F.col("tp") + F.col("pos") / 2.0) / F.col("P")  # positives below a negative
    both = (F.col("P") > 0) & (F.col("N") > 0)
    sums = cum.groupBy(*group_cols).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        *[F.sum(F.when(both, F.col(n) * x ** k)).alias(f"_{n}{k}") for n, x in (("pos", above), ("neg", below)) for k in (1, 2)])

    def variance(n: str, rows: str) -> Column:
        """Sample variance of the shares, over their number."""
        m = F.col(rows)
        return F.greatest(F.col(f"_{n}2") - F.col(f"_{n}1") ** 2 / m, F.lit(0.0)) / (m - 1) / m

    auc = F.lit(1.0) - F.when(both, F.col("_pos1") / F.col("P"))
    error = F.when((F.col("P") > 1) & (F.col("N") > 1), F.sqrt(variance("pos", "P") + variance("neg", "N")))
    half = 1.96 * F.col("std_error")
    # greatest and least skip nulls, so a missing error has to be kept apart
    return (sums.select(*group_cols, auc.alias("auc"), error.alias("std_error"))
            .select("*", F.when(half.isNotNull(), F.greatest(F.col("auc") - half, F.lit(0.0))).alias("low"),
                    F.when(half.isNotNull(), F.least(F.col("auc") + half, F.lit(1.0))).alias("high")))


def binned_area_under_roc(scored: DataFrame, group_cols: list[str], score: str = "probability",
                          label: str = "label", bins: int = 1000) -> DataFrame:
    """Approximate AUC per group from at most `bins` score bins of about equally many rows.

    The curve over at most `bins` points per group is cheap, and the error small however
    close together the scores lie. Scores within a bin count as tied. Null when a class is
    missing.
    """
    is_pos = F.col(label) == F.lit(1.0)
    binned = (with_bands(scored, group_cols, score, bins, "_bin").groupBy(*group_cols, "_bin")
              .agg(F.count_if(is_pos).alias("pos"), F.count_if(~is_pos).alias("neg")))
    higher = Window.partitionBy(*group_cols).orderBy(F.col("_bin").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    with_above = binned.withColumn("_above", F.coalesce(F.sum("pos").over(higher), F.lit(0)))
    pairs = F.col("neg").cast("double") * (F.col("_above").cast("double") + F.col("pos").cast("double") / 2.0)
    agg = with_above.groupBy(*group_cols).agg(F.sum(pairs).alias("_s"), F.sum("pos").alias("P"),
                                              F.sum("neg").alias("N"))
    return agg.select(*group_cols, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                          F.col("_s") / (F.col("P").cast("double") * F.col("N").cast("double")))
                      .alias("auc"))


def confusion_counts(scored: DataFrame, group_cols: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn per group, positive meaning 1.0."""
    y, p = F.col(label) == 1.0, F.col(prediction) == 1.0
    return scored.groupBy(*group_cols).agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn"))


def accuracy_error(scored: DataFrame, group_cols: list[str], label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """n, errors, accuracy and error per group; null rates for an empty group."""
    agg = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(prediction) != F.col(label)).alias("errors"))
    err = _ratio(F.col("errors"), F.col("n"))
    return agg.select(*group_cols, "n", "errors", (F.lit(1.0) - err).alias("accuracy"), err.alias("error"))


def misclassified(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows whose predicted class differs from the actual class."""
    return scored.where(F.col(prediction) != F.col(label))
