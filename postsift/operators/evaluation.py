"""Classifier evaluation, calibration and input drift monitoring."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions import scores
from postsift.functions.text import is_blank
from postsift.models.linear import LinearModel
from postsift.operators.classify import Classifier, classify, score
from postsift.sources.storage import materialize

DRIFT_BINS = range(-5, 5)
_SCALE_TOLERANCE = 1e-10


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the rows with a binary label and non-blank text."""
    return labels.filter(F.col("is_disaster").isin(0, 1) & ~is_blank(F.col("text")))


def _count_labels_by_margin(
    labels: DataFrame, classifiers: Mapping[str, Classifier], *group_cols: str
) -> DataFrame:
    """Count valid positive (``ones``) and negative (``zeros``) labels per ``model`` and ``margin``.

    A placeholder row with zero counts ensures each model has a result even when there are no labels.
    """
    scored = filter_valid_labels(labels)
    for index, classifier in enumerate(classifiers.values()):
        scored = score(scored, classifier, name=f"_margin{index}")
    model_names = F.lit(list(classifiers))
    margins = F.map_from_arrays(
        model_names, F.array(*(f"_margin{index}" for index in range(len(classifiers))))
    )
    placeholders = labels.sparkSession.range(1, numPartitions=1).select(
        F.explode(model_names).alias("model"), F.lit(0.0).alias("margin")
    )
    label = F.col("is_disaster")
    return (
        scored.select(*group_cols, label, F.explode(margins).alias("model", "margin"))
        .dropna(subset="margin")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("model", "margin", *group_cols)
        .agg(
            F.count_if(label == 1).alias("ones"), F.count_if(label == 0).alias("zeros")
        )
    )


def evaluate_classifiers(
    labels: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and exact AUC for each classifier.

    The AUC is computed without pairwise comparisons or a global sort: margins are ranked within
    narrow bands, and the ranks are then offset by the cumulative totals of the lower bands.
    """
    positives = F.col("ones")
    negatives = F.col("zeros")
    predicted_positive = F.col("margin") > 0
    band_window = Window.partitionBy("model", "band").orderBy("margin")
    bands = (
        _count_labels_by_margin(labels, classifiers)
        .withColumn("band", F.floor(F.col("margin") * 16))
        .withColumn("beaten", F.sum(negatives).over(band_window) - negatives / 2)
        .groupBy("model", "band")
        .agg(
            F.sum(positives * F.col("beaten")).alias("wins"),
            F.sum(F.when(predicted_positive, positives).otherwise(0)).alias("tp"),
            F.sum(F.when(predicted_positive, negatives).otherwise(0)).alias("fp"),
            F.sum(positives).alias("ones"),
            F.sum(negatives).alias("zeros"),
        )
        .withColumn(
            "beaten",
            F.sum(negatives).over(Window.partitionBy("model").orderBy("band"))
            - negatives,
        )
    )
    tp = F.sum("tp")
    fp = F.sum("fp")
    total_positives = F.sum(positives)
    total_negatives = F.sum(negatives)
    u_statistic = F.sum(F.col("wins") + positives.cast("double") * F.col("beaten"))
    return bands.groupBy("model").agg(
        tp.alias("tp"),
        fp.alias("fp"),
        (total_positives - tp).alias("fn"),
        (total_negatives - fp).alias("tn"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, total_positives).alias("recall"),
        F.try_divide(2 * tp, tp + fp + total_positives).alias("f1"),
        F.try_divide(
            u_statistic, total_positives.cast("double") * total_negatives
        ).alias("auc"),
    )


def sweep_thresholds(labels: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute precision and recall at each observed confidence threshold, expressed in ten-thousandths."""
    threshold = F.when(
        F.col("prediction") == 1,
        F.rint(F.col("confidence") * 10**scores.CONFIDENCE_DECIMALS),
    )
    threshold_counts = (
        classify(labels.filter(F.col("is_disaster").isin(0, 1)), classifier)
        .groupBy(threshold.cast("int").alias("threshold"))
        .agg(F.count("*").alias("rows"), F.sum("is_disaster").alias("ones"))
    )
    # These unpartitioned windows see at most 5,002 rows: one per threshold, plus one for negative predictions.
    cumulative_window = Window.orderBy(F.desc_nulls_last("threshold"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    predicted_positives = F.sum("rows").over(cumulative_window)
    tp = F.sum("ones").over(cumulative_window)
    return threshold_counts.select(
        "threshold",
        predicted_positives.alias("kept"),
        tp.alias("true_kept"),
        (tp / predicted_positives).alias("precision"),
        F.try_divide(tp, F.sum("ones").over(full_window)).alias("recall"),
    ).dropna(subset="threshold")


def find_disagreements(
    posts: DataFrame, live: Classifier, candidate: Classifier
) -> DataFrame:
    """Return the distinct texts on which two classifiers disagree, with their row count as ``messages``.

    Predictions are compared before aggregating, so only the few rows that differ are shuffled.
    """
    scored = score(
        score(posts.select("text"), live, name="live"), candidate, name="candidate"
    )
    output_cols = [
        output_fn(F.max(model)).alias(f"{model}_{name}")
        for model in ("live", "candidate")
        for name, output_fn in (
            ("prediction", scores.prediction),
            ("confidence", scores.confidence),
        )
    ]
    disagreements = scored.filter(
        scores.prediction(F.col("live")) != scores.prediction(F.col("candidate"))
    )
    return disagreements.groupBy("text").agg(
        *output_cols, F.count("*").alias("messages")
    )


def compute_drift(posts: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the positive rate, truncated text count, out-of-vocabulary rate and score drift per run date.

    ``psi`` is the population stability index of the day's margins against those of all days.
    """
    text, sums = F.col("text"), F.col("sums")
    score_bin = F.least(
        F.greatest(F.floor("margin"), F.lit(DRIFT_BINS[0])), F.lit(DRIFT_BINS[-1])
    )
    daily_stats = (
        model.with_details(posts.filter(~is_blank(text)), text, "margin", "sums")
        .groupBy("run_date")
        .agg(
            F.count("*").alias("posts"),
            F.avg(scores.prediction(F.col("margin"))).alias("positive_share"),
            F.count_if(sums.runs > sums.tokens).alias("truncated"),
            F.try_divide(F.sum(sums.tokens - sums.known), F.sum(sums.tokens)).alias(
                "unknown_share"
            ),
            F.array(*(F.count_if(score_bin == bin_id) for bin_id in DRIFT_BINS)).alias(
                "bins"
            ),
        )
    )
    daily_stats = materialize(daily_stats)
    baseline = daily_stats.select(
        F.array(*(F.sum(F.col("bins")[index]) for index in range(len(DRIFT_BINS))))
    ).scalar()

    def to_proportions(counts_col: str) -> Column:
        smoothed_total = F.aggregate(
            counts_col, F.lit(float(len(DRIFT_BINS))), lambda acc, count: acc + count
        )
        return F.transform(counts_col, lambda count: (count + 1) / smoothed_total)

    psi_terms = F.zip_with(
        to_proportions("bins"),
        to_proportions("overall"),
        lambda p, q: (p - q) * F.log(p / q),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    return (
        daily_stats.withColumn("overall", baseline)
        .withColumn("psi", psi)
        .drop("bins", "overall")
    )


def calibrate(labels: DataFrame, classifiers: Mapping[str, Classifier]) -> DataFrame:
    """Fit a margin ``scale`` for each classifier on the training labels.

    Uses temperature scaling, regularized towards 1, and reports the holdout loss before and after
    calibration. Texts are scored once; the fit then uses label counts per distinct margin.
    """
    counts = materialize(_count_labels_by_margin(labels, classifiers, "holdout"))
    scale = _lookup_by_model(
        _fit_scales(counts.filter(~F.col("holdout")), list(classifiers))
    )
    positives = F.col("ones")
    negatives = F.col("zeros")
    is_holdout = F.col("holdout")

    def compute_holdout_loss(factor: Column) -> Column:
        margin = factor * F.col("margin")
        loss = positives * scores.log_loss(margin) + negatives * scores.log_loss(
            -margin
        )
        return F.sum(F.when(is_holdout, loss)) / F.sum(
            F.when(is_holdout, positives + negatives)
        )

    return counts.groupBy("model").agg(
        F.sum(F.when(~is_holdout, positives + negatives).otherwise(0)).alias(
            "training_rows"
        ),
        F.max(scale).alias("scale"),
        compute_holdout_loss(F.lit(1.0)).alias("loss_before"),
        compute_holdout_loss(scale).alias("loss_after"),
    )


def _lookup_by_model(values: Mapping[str, float]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col("model")
    ]


def _fit_scales(counts: DataFrame, models: list[str]) -> dict[str, float]:
    """Fit the scales of all models with Newton's method, using one aggregation per iteration.

    The loss is convex, so the sign of the gradient can be used to bracket the minimum. If a Newton
    step would leave the bracket, the search falls back to bisection.
    """
    scales = dict.fromkeys(models, 1.0)
    bounds = {model: [-math.inf, math.inf] for model in models}
    margin = F.col("margin")
    row_count = F.col("ones") + F.col("zeros")
    unconverged = list(models)
    while unconverged:
        probability = scores.sigmoid(_lookup_by_model(scales) * margin)
        derivatives = (
            counts.filter(F.col("model").isin(unconverged))
            .groupBy("model")
            .agg(
                F.sum(margin * (row_count * probability - F.col("ones"))),
                F.sum(margin * margin * row_count * probability * (1 - probability)),
            )
        )
        unconverged = []
        for model, gradient, hessian in derivatives.collect():
            scale = scales[model]
            step = (gradient + scale - 1) / (hessian + 1)
            bounds[model][step > 0] = scale
            low, high = bounds[model]
            if abs(step) <= _SCALE_TOLERANCE:
                scales[model] = scale - step
            elif high - low > _SCALE_TOLERANCE:
                scales[model] = (
                    scale - step if low < scale - step < high else (low + high) / 2
                )
                unconverged.append(model)
    return scales
