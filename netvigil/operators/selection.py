"""Chi-square feature scoring and selection.

The Pearson test treats every distinct value of a feature as a category, however many
there are. The contingency counts are one distributed aggregation over
(position, value) with a map-side partial step; the label totals are the same for every
feature of a complete record, so they are counted once. Only the 41-row result, one
row per feature, reaches the p-value UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netvigil.functions.chisq import chi2_p_value_udf
from netvigil.functions.columns import FEATURE_COLUMNS


def chi_square_scores(df: DataFrame, features: list[str] = FEATURE_COLUMNS, label: str = "label",
                      max_labels: int = 64) -> DataFrame:
    """(position, statistic, dof, p_value) of each feature against the label.

    `df` must hold complete records (no null feature or label). statistic is
    n * (sum over cells of o^2 / (r * c) - 1), equal to sum((o - e)^2 / e) over all cells.
    """
    return chi_square_of_parts(df, [F.lit(True)], features, label, max_labels).drop("part")


def chi_square_of_parts(df: DataFrame, parts: list[Column], features: list[str] = FEATURE_COLUMNS, label: str = "label",
                        max_labels: int = 64) -> DataFrame:
    """The `chi_square_scores` of several, perhaps overlapping parts of the rows, all counted in one pass.

    Each part is a condition, and its position is the column `part` of the result.
    """
    marks = [f"_in{i}" for i in range(len(parts))]
    df = df.select(label, *features, *[part.alias(mark) for part, mark in zip(parts, marks)])
    label_rows = df.groupBy(label).agg(*[F.count_if(F.col(m)).alias(m) for m in marks]).collect()
    if len(label_rows) > max_labels:
        raise ValueError(f"label has {len(label_rows)} distinct values; expected at most {max_labels}")
    cells = F.inline(F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("double").alias("value"))
                               for i, c in enumerate(features)]))
    per_value = df.select(label, *marks, cells).groupBy("position", "value").agg(
        *[F.count_if(F.col(m) & (F.col(label) == F.lit(r[label]))).alias(f"_o{j}{m}") for j, r in enumerate(label_rows) for m in marks])
    sums, results = [], []
    for i, m in enumerate(marks):
        totals = {f"_o{j}{m}": float(r[m]) for j, r in enumerate(label_rows) if r[m]}
        rows = sum((F.col(o) for o in totals), F.lit(0)).cast("double")
        squares = sum((F.col(o).cast("double") * F.col(o) / F.lit(c) for o, c in totals.items()), F.lit(0.0))
        sums += [F.sum(F.when(rows > 0, squares / rows)).alias(f"_sum{i}"), F.count_if(rows > 0).alias(f"_values{i}")]
        found = F.greatest(F.lit(sum(totals.values())) * (F.col(f"_sum{i}") - 1.0), F.lit(0.0))
        stat = F.when(F.col(f"_values{i}") > 1, found).otherwise(F.lit(0.0)) if len(totals) > 1 else F.lit(0.0)
        dof = (F.greatest(F.col(f"_values{i}") - 1, F.lit(0)) * F.lit(max(len(totals) - 1, 0))).cast("bigint")
        results.append(F.struct(F.lit(i).alias("part"), F.col("position").cast("int").alias("position"), stat.alias("statistic"), dof.alias("dof")))
    scored = per_value.groupBy("position").agg(*sums).select(F.inline(F.array(*results)))
    return scored.withColumn("p_value", chi2_p_value_udf(F.col("statistic"), F.col("dof")))


def rank_features(scores: DataFrame) -> DataFrame:
    """Add rank 1.. by p_value ascending, ties to the lower position (41 rows: one partition)."""
    w = Window.orderBy(F.col("p_value"), F.col("position"))
    return scores.withColumn("rank", F.row_number().over(w))


def top_features(scores: DataFrame, k: int = 30) -> DataFrame:
    """The first min(k, features) by rank, with slot = index among the chosen positions ascending."""
    chosen = rank_features(scores).where(F.col("rank") <= k)
    return chosen.withColumn("slot", (F.row_number().over(Window.orderBy("position")) - 1).cast("int"))


def fpr_features(scores: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Features whose p-value is strictly below `alpha`."""
    return scores.where(F.col("p_value") < F.lit(alpha))


def chosen_positions(scores: DataFrame, k: int = 30) -> list[int]:
    """Ascending feature positions of the top-k selection (a fitted selector: k integers)."""
    return sorted(r.position for r in top_features(scores, k).select("position").collect())


def chosen_of_parts(df: DataFrame, parts: list[Column], features: list[str] = FEATURE_COLUMNS, label: str = "label",
                    k: int = 30) -> list[list[int]]:
    """The `chosen_positions` of each part of the rows, as `chi_square_of_parts` takes them."""
    ranked = sorted((r.part, r.p_value, r.position) for r in chi_square_of_parts(df, parts, features, label).collect())
    return [sorted([position for part, _, position in ranked if part == i][:k]) for i in range(len(parts))]
