"""Approximate aggregates: distinct counts, quantiles and frequent items.

All of them are mergeable partial aggregates (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), so they combine map-side
and never gather a group's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error bound sits five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def distinct_per_day(df: DataFrame, day_col, value_col: str) -> DataFrame:
    """Rows and approximate distinct ``value_col`` per day."""
    return df.groupBy(day_col.alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.approx_count_distinct(value_col, DISTINCT_RSD).alias("approx_users"))


def quantiles_per_day(df: DataFrame, day_col, value_col: str,
                      probs=(0.5, 0.9, 0.99), names=("p50", "p90", "p99")) -> DataFrame:
    """Exact count and approximate quantiles of ``value_col`` per day."""
    q = F.percentile_approx(value_col, list(probs), QUANTILE_ACCURACY)
    out = df.groupBy(day_col.alias("day")).agg(F.count(F.lit(1)).alias("n_scores"), q.alias("q"))
    return out.select("day", "n_scores", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def column_profiles(df: DataFrame, columns: dict[str, str],
                    probs=(0.5, 0.95, 0.99), names=("p50", "p95", "p99")) -> DataFrame:
    """Per named column: count, mean, approximate quantiles and maximum of non-null values.

    All columns are summarised in one pass, then stacked into one row per name.
    """
    aggs = []
    for i, c in enumerate(columns.values()):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"m{i}"),
                 F.percentile_approx(c, list(probs), QUANTILE_ACCURACY).alias(f"q{i}"),
                 F.max(c).alias(f"x{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("name"), F.col(f"n{i}").alias("n_values"),
                     F.col(f"m{i}").alias("mean"),
                     *[F.col(f"q{i}")[j].alias(n) for j, n in enumerate(names)],
                     F.col(f"x{i}").alias("max_value"))
            for i, name in enumerate(columns)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def frequent_items(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values with their counts, ranked.

    Counts are exact: a distributed count per value (combined map-side, so a
    value repeated by a bot is never gathered in one task) followed by a
    top-k, which Spark runs as a per-partition top-k and a merge of k rows
    per partition. Exact counts satisfy any approximate-count tolerance.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("approx_count"))
    order = [F.desc("approx_count"), F.asc(col)]
    top = counts.orderBy(*order).limit(k)
    from pyspark.sql.window import Window
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      col, "approx_count")
