"""Evaluation of predicted labels against reference labels.

Only the confusion counts read the data: one aggregation of (label,
prediction) pairs, combined map-side. Every metric is then computed from
that K x K table, which is as small as the number of classes squared.

For class c: tp is the diagonal cell, support the row sum (pairs labelled c),
predicted the column sum and N the total. A zero denominator counts as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.functions.rules import rule_code_to_label, weak_label


def lexicon_pairs(scored: DataFrame) -> DataFrame:
    """(label, prediction) pairs: weak label of the text against stored sentiment."""
    return (scored.where(F.col("text").isNotNull() & F.col("sentiment").isNotNull())
            .select(weak_label("text").alias("label"), F.col("sentiment").alias("prediction")))


def scorer_pairs(scored: DataFrame) -> DataFrame:
    """(scorer, label, prediction) for the lexicon label and both keyword rules."""
    base = scored.where(F.col("text").isNotNull()).select(
        weak_label("text").alias("label"), "sentiment",
        rule_code_to_label("nb_prediction").alias("rule_a"),
        rule_code_to_label("lr_prediction").alias("rule_b"),
        F.col("nb_prediction").isNull().alias("a_null"),
        F.col("lr_prediction").isNull().alias("b_null"))
    # Each document gives one pair per scorer with a non-null prediction; a
    # stored code outside 0, 1, 2 is kept as its own (unmatched) class.
    return base.select("label", F.explode(F.array(
        F.struct(F.lit("lexicon").alias("scorer"), F.col("sentiment").alias("prediction"),
                 F.col("sentiment").isNull().alias("skip")),
        F.struct(F.lit("rule_a").alias("scorer"), F.col("rule_a").alias("prediction"),
                 F.col("a_null").alias("skip")),
        F.struct(F.lit("rule_b").alias("scorer"), F.col("rule_b").alias("prediction"),
                 F.col("b_null").alias("skip")))).alias("p")
    ).where(~F.col("p.skip")).select(
        F.col("p.scorer").alias("scorer"), "label",
        F.coalesce(F.col("p.prediction"), F.lit("<other>")).alias("prediction"))


def confusion_counts(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Counts per (by..., label, prediction) that occur."""
    return pairs.groupBy(*by, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Dense confusion table over all class pairs, zeros included.

    Classes are the sorted distinct values seen as label or prediction. The
    grid is built by exploding the (small) class list twice, not by a cross
    join of the data.
    """
    counts = confusion_counts(pairs, by)
    classes = (counts.select(*by, F.explode(F.array("label", "prediction")).alias("c"))
               .groupBy(*by).agg(F.array_sort(F.collect_set("c")).alias("classes")))
    grid = (classes.select(*by, F.explode("classes").alias("label"), "classes")
            .select(*by, "label", F.explode("classes").alias("prediction")))
    return (grid.join(counts, [*by, "label", "prediction"], "left")
            .select(*by, "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def per_class(pairs_or_counts: DataFrame, by: tuple[str, ...] = (), counted: bool = False
              ) -> DataFrame:
    """support, predicted, tp, precision, recall and f1 per class."""
    counts = pairs_or_counts if counted else confusion_counts(pairs_or_counts, by)
    rows = counts.select(*by, F.explode(F.array(
        F.struct(F.col("label").alias("class"), F.col("n").alias("support"),
                 F.lit(0).cast("bigint").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n"))
                 .otherwise(0).cast("bigint").alias("tp")),
        F.struct(F.col("prediction").alias("class"), F.lit(0).cast("bigint").alias("support"),
                 F.col("n").alias("predicted"), F.lit(0).cast("bigint").alias("tp")))).alias("r"))
    stats = (rows.groupBy(*by, F.col("r.class").alias("class"))
             .agg(F.sum("r.support").cast("bigint").alias("support"),
                  F.sum("r.predicted").cast("bigint").alias("predicted"),
                  F.sum("r.tp").cast("bigint").alias("tp")))

    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    return stats.withColumns({
        "precision": ratio(F.col("tp"), F.col("predicted")),
        "recall": ratio(F.col("tp"), F.col("support")),
        "f1": ratio(2 * F.col("tp"), F.col("support") + F.col("predicted")),
    })


def weighted_metrics(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """n_pairs, accuracy and weighted precision, recall and F1 (null when no pairs).

    With ``by`` empty the result has exactly one row even without pairs.
    """
    classes = per_class(pairs, by)
    agg = classes.groupBy(*by).agg(
        F.sum("support").alias("N"), F.sum("tp").alias("TP"),
        F.sum(F.col("support") * F.col("precision")).alias("wp"),
        F.sum(F.col("support") * F.col("recall")).alias("wr"),
        F.sum(F.col("support") * F.col("f1")).alias("wf"))
    n = F.col("N")

    def share(c):
        return F.when(n > 0, F.col(c) / n)

    return agg.select(*by, F.coalesce(n, F.lit(0)).cast("bigint").alias("n_pairs"),
                      share("TP").alias("accuracy"), share("wp").alias("weighted_precision"),
                      share("wr").alias("weighted_recall"), share("wf").alias("weighted_f1"))


def single_row_metrics(pairs: DataFrame) -> DataFrame:
    """``weighted_metrics`` without keys, one row even when there are no pairs."""
    m = weighted_metrics(pairs)
    # A global aggregate always gives one row; take the metrics from it.
    return m.agg(F.coalesce(F.max("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
                 F.max("accuracy").alias("accuracy"),
                 F.max("weighted_precision").alias("weighted_precision"),
                 F.max("weighted_recall").alias("weighted_recall"),
                 F.max("weighted_f1").alias("weighted_f1"))


def agreement_matrix(scored: DataFrame) -> DataFrame:
    """Counts of (sentiment, rule A code, rule B code) with an all-agree flag."""
    s, a, b = F.col("sentiment"), F.col("nb_prediction"), F.col("lr_prediction")
    agree = (((s == "negative") & (a == 0.0) & (b == 0.0))
             | ((s == "positive") & (a == 1.0) & (b == 1.0))
             | ((s == "neutral") & (a == 2.0) & (b == 2.0)))
    return (scored.groupBy("sentiment", "nb_prediction", "lr_prediction")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("all_agree", F.coalesce(agree, F.lit(False))))


def disagreements(scored: DataFrame) -> DataFrame:
    """Documents whose lexicon label differs from the weak label of their text."""
    return (scored.where(F.col("text").isNotNull() & F.col("sentiment").isNotNull())
            .select("doc_id", "text", "score", "sentiment", weak_label("text").alias("weak_label"))
            .where(F.col("sentiment") != F.col("weak_label")))
