"""Regression and classification metrics over pairs, i.e. rows with a `label` and a `score`.

Every metric accepts grouping columns, so a single job can score all submissions, targets or folds.
Metrics use partial aggregation, so they scale to groups of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from foldwise.functions import softplus, sql, to_label
from foldwise.operators.roc import roc_auc

F1_SMOOTHING = 1e-7
MAX_LOSS = 100.0
SCORE_DECIMALS = 12
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def _aggregate(df: DataFrame, by: Sequence[str], *expressions: str) -> DataFrame:
    return df.groupBy(*by).agg(*map(F.expr, expressions))


def regression_error(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_pairs`, `mse`, `rmse` and `r2`. R-squared may be negative and is null if all labels are equal."""
    mse = "avg((score - label) * (score - label))"
    return _aggregate(
        pairs,
        by,
        "count(*) AS n_pairs",
        f"{mse} AS mse",
        f"sqrt({mse}) AS rmse",
        f"IF(max(label) > min(label), 1 - try_divide({mse}, var_pop(label)), NULL) AS r2",
    )


def confusion_matrix(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `tp`, `fp`, `fn`, `tn` and `accuracy`, treating scores above 0.5 as positive predictions."""
    return _aggregate(
        pairs.withColumn("_predicted", to_label(col("score"))),
        by,
        "count_if(_predicted = 1 AND label = 1) AS tp",
        "count_if(_predicted = 1 AND label = 0) AS fp",
        "count_if(_predicted = 0 AND label = 1) AS fn",
        "count_if(_predicted = 0 AND label = 0) AS tn",
    ).selectExpr("*", "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy")


def with_f1(confusion: DataFrame) -> DataFrame:
    """Add `precision`, `recall` and `f1` to a confusion matrix, smoothed to avoid division by zero."""
    eps = sql.number(F1_SMOOTHING)
    rates = confusion.selectExpr(
        "*", f"tp / (tp + fp + {eps}) AS precision", f"tp / (tp + fn + {eps}) AS recall"
    )
    return rates.selectExpr(
        "*", f"2 * precision * recall / (precision + recall + {eps}) AS f1"
    )


def f1_score(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix with accuracy, precision, recall and F1."""
    return with_f1(confusion_matrix(pairs, by))


def classification_report(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute support, precision, recall and F1 for classes '0' and '1' and the 'macro' and 'weighted' averages."""

    def build_class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
        safe_divide = "coalesce(try_divide({}, {}), 0D)".format
        return {
            "support": f"({tp} + {fn})",
            "precision": safe_divide(tp, f"{tp} + {fp}"),
            "recall": safe_divide(tp, f"{tp} + {fn}"),
            "f1": safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        }

    def average_metrics(weight_0: str, weight_1: str) -> dict[str, str]:
        means = {
            name: f"try_divide({weight_0} * {class_0[name]} + {weight_1} * {class_1[name]}, {weight_0} + {weight_1})"
            for name in ("precision", "recall", "f1")
        }
        return {"support": "tp + fp + fn + tn", **means}

    class_0 = build_class_metrics("tn", "fn", "fp")
    class_1 = build_class_metrics("tp", "fp", "fn")
    entries = {
        "0": class_0,
        "1": class_1,
        "macro": average_metrics("1", "1"),
        "weighted": average_metrics(class_0["support"], class_1["support"]),
    }
    structs = ", ".join(
        f"struct('{entry}' AS entry, {', '.join(f'{expr} AS {name}' for name, expr in metrics.items())})"
        for entry, metrics in entries.items()
    )
    return confusion_matrix(pairs, by).selectExpr(
        *map(sql.quoted, by), f"inline(array({structs}))", "accuracy"
    )


def log_loss(
    pairs: DataFrame, by: Sequence[str] = (), from_logits: bool = False
) -> DataFrame:
    """Compute mean cross-entropy, both unweighted and with positives weighted by negatives / positives.

    Scores are probabilities unless `from_logits` is set. For probabilities, scores outside [0, 1] are dropped
    and each loss is capped at MAX_LOSS. The weighted sum is divided by `n_pairs`, not by the total weight.
    """
    if from_logits:
        losses = pairs.withColumn(
            "_loss", softplus(F.expr("IF(label = 1, -score, score)"))
        )
    else:
        # The logarithm of 0 is null, which `least` skips.
        loss_expr = f"least(0 - IF(label = 1, ln(score), log1p(-score)), {sql.number(MAX_LOSS)})"
        losses = pairs.filter("score BETWEEN 0 AND 1").withColumn(
            "_loss", F.expr(loss_expr)
        )
    pos_weight = "try_divide(count_if(label = 0), count_if(label = 1))"
    return _aggregate(
        losses,
        by,
        "count(*) AS n_pairs",
        "avg(_loss) AS log_loss",
        f"{pos_weight} AS positive_weight",
        f"try_divide(sum(_loss * (1 - label)) + {pos_weight} * sum(_loss * label), count(*)) AS weighted_loss",
    )


def epoch_summary(
    batch_log: DataFrame, metrics: Sequence[str], size_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a per-batch log into `n_rows`, `n_batches` and each metric's mean, weighted by batch size."""
    means = [
        f"sum(`{name}` * `{size_col}`) / sum(IF(`{name}` IS NULL, NULL, `{size_col}`)) AS `{name}`"
        for name in metrics
    ]
    return _aggregate(
        batch_log, by, f"sum(`{size_col}`) AS n_rows", "count(*) AS n_batches", *means
    )


def batch_summary(pairs: DataFrame, leading: int, by: Sequence[str] = ()) -> DataFrame:
    """Compute the size-weighted mean of per-batch F1, as reported in training logs, and the overall F1.

    `pairs` must have a zero-based `batch_no`. `leading_f1` is the same mean over the first `leading` batches only.
    """
    batch_scores = f1_score(pairs, [*by, "batch_no"]).selectExpr(
        "*", "tp + fp + fn + tn AS n"
    )
    metrics = {"batch_f1": "f1", "leading_f1": f"IF(batch_no < {leading}, f1, NULL)"}
    metrics |= {f"{name}_share": f"{name} / n" for name in CONFUSION_COLUMNS}
    batch_log = batch_scores.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in metrics.items()]
    )
    count_exprs = [
        f"round({name}_share * n_rows) AS {name}" for name in CONFUSION_COLUMNS
    ]
    totals = epoch_summary(batch_log, list(metrics), "n", by).selectExpr(
        "*", "n_rows AS n_pairs", *count_exprs
    )
    return with_f1(totals).select(
        *by,
        "n_pairs",
        "n_batches",
        "batch_f1",
        "leading_f1",
        col("f1").alias("whole_f1"),
    )


def target_scores(
    binary_pairs: DataFrame, regression_pairs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `quality` per group and `target`: ROC AUC for binary targets and R-squared for regression targets."""
    keys = [*by, "target"]
    auc_scores = roc_auc(binary_pairs, keys).select(*keys, col("auc").alias("quality"))
    return auc_scores.unionByName(
        regression_error(regression_pairs, keys).select(
            *keys, col("r2").alias("quality")
        )
    )


def composite_score(
    scores: DataFrame, components: dict[str, Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Average `quality` over each component's targets, then average the components into `score`.

    An average is null if any of its inputs is null or missing.
    """
    means = []
    for component, targets in components.items():
        quality = when(col("target").isin(*targets), col("quality"))
        means.append(
            when(count(quality) == len(targets), avg(quality)).alias(component)
        )
    total = " + ".join(map(sql.quoted, components))
    return (
        scores.groupBy(*by)
        .agg(*means)
        .selectExpr("*", f"({total}) / {len(components)} AS score")
    )


def select_best_candidate(
    scores: DataFrame, candidate_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Select the candidate with the highest non-null `quality` per group, breaking ties by smallest candidate."""
    best_expr = f"min(struct(-round(quality, {SCORE_DECIMALS}) AS rank, `{candidate_col}`, quality)) AS best"
    return _aggregate(scores.filter("quality IS NOT NULL"), by, best_expr).select(
        *by, f"best.{candidate_col}", "best.quality"
    )
