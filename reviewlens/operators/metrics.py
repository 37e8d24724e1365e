"""Held-out metrics from one confusion table (one pass over scored rows)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion(scored: DataFrame, label_col: str = "label",
              prediction_col: str = "prediction") -> DataFrame:
    """One row of tn, fp, fn, tp (1 is the helpful class)."""
    label = F.col(label_col).cast("double")
    pred = F.col(prediction_col).cast("double")

    def cell(lv, pv):
        return F.sum(F.when((label == lv) & (pred == pv), 1).otherwise(0)).cast("bigint")

    agg = scored.agg(cell(0.0, 0.0).alias("tn"), cell(0.0, 1.0).alias("fp"),
                     cell(1.0, 0.0).alias("fn"), cell(1.0, 1.0).alias("tp"))
    return agg.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("tn", "fp", "fn", "tp")])


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    return F.when(precision + recall > 0,
                  2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))


def with_metrics(table: DataFrame) -> DataFrame:
    """Adds accuracy and the class-weighted F1 to a confusion row."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    f1_pos = _f1(tp, fp, fn)
    f1_neg = _f1(tn, fn, fp)
    accuracy = F.when(n > 0, (tn + tp) / n)
    weighted = F.when(n > 0, ((tp + fn) / n) * f1_pos + ((tn + fp) / n) * f1_neg)
    return table.select("tn", "fp", "fn", "tp", accuracy.alias("accuracy"),
                        weighted.alias("weighted_f1"))


def model_metrics(scored: DataFrame, label_col: str = "label",
                  prediction_col: str = "prediction") -> DataFrame:
    """tn, fp, fn, tp, accuracy and weighted_f1 of scored rows."""
    return with_metrics(confusion(scored, label_col, prediction_col))


def accuracy(scored: DataFrame, label_col: str = "label",
             prediction_col: str = "prediction") -> DataFrame:
    """One row: the share of rows predicted correctly."""
    return model_metrics(scored, label_col, prediction_col).select("accuracy")


def weighted_f1(scored: DataFrame, label_col: str = "label",
                prediction_col: str = "prediction") -> DataFrame:
    """One row: per-class F1 weighted by true class frequency."""
    return model_metrics(scored, label_col, prediction_col).select(F.col("weighted_f1").alias("f1"))
