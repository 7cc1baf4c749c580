"""Non-payment risk model: a logistic regression on features available when an order is placed.

All features are categorical with bounded cardinality, so orders are pre-aggregated by feature combination and
the counts are used as sample weights. This is equivalent to fitting on all orders, but scans them only once.
"""

from datetime import date
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.numbers import literal_array
from tallyhouse.plans.delivery.statuses import is_paid_status
from tallyhouse.sources.scratch import materialize, materialize_with_aggregate

# Each entry is (SQL expression for a zero-based category index, cardinality).
_CATEGORICAL_FEATURES = (
    ("pmod(xxhash64(lower(device_type)), 61)", 61),
    ("pmod(coalesce(city_id, 0), 61)", 61),
    ("hour(order_dt) div 6", 4),
    ("least(floor(log2(greatest(final_cost, 1))), 19)", 20),
    ("int(coalesce(discount, 0) > 0)", 2),
)
*_FIRST_FEATURES, _N_FEATURES = accumulate(
    (size for _, size in _CATEGORICAL_FEATURES), initial=0
)

_REGULARISATION = 0.005
_TOLERANCE = 1e-4
_DECIMALS = 6


def _active_feature_indices() -> Column:
    """Return an array with the active one-hot index of each categorical feature."""
    return F.array(
        *(
            F.expr(f"int({offset} + {expr})")
            for offset, (expr, _) in zip(_FIRST_FEATURES, _CATEGORICAL_FEATURES)
        )
    )


def _fit_risk_model(training_orders: DataFrame) -> Column:
    """Fit the model and return it as a column expression. The risk defaults to 0.5 if there is no training data."""
    samples = training_orders.groupBy(
        "active", F.col("unpaid").cast("double").alias("label")
    ).count()
    one_hot = F.expr(
        f"transform(sequence(0, {_N_FEATURES - 1}), i -> double(array_contains(active, i)))"
    )
    # The row count is bounded, so use one sorted partition: a fixed summation order makes the fit deterministic.
    sorted_samples = samples.repartition(1).sortWithinPartitions("active", "label")
    encoded = sorted_samples.withColumn("features", array_to_vector(one_hot))
    samples, labels = materialize_with_aggregate(encoded, F.collect_set("label"))
    if len(labels) < 2:
        return F.lit(labels[0] if labels else 0.5)

    model = LogisticRegression(
        weightCol="count", regParam=_REGULARISATION, tol=_TOLERANCE
    ).fit(samples)
    coefficients = literal_array(model.coefficients.toArray().tolist(), "double")
    log_odds = F.aggregate(
        "active", F.lit(model.intercept), lambda acc, index: acc + coefficients[index]
    )
    return 1 / (1 + F.exp(-log_odds))


def label_orders(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add the ``unpaid`` label, which is true for orders with no paid status."""
    paid_ids = (
        statuses.where(is_paid_status())
        .select("order_id")
        .distinct()
        .withColumn("paid", F.lit(True))
    )
    return (
        orders.join(paid_ids, "order_id", "left")
        .withColumn("unpaid", F.isnull("paid"))
        .drop("paid")
    )


def score_orders(labelled_orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before ``cutoff`` and predict a ``risk`` between 0 and 1 for orders on or after it."""
    is_past = (F.col("order_dt") < timestamp_ntz_literal(cutoff)).alias("is_past")
    orders = materialize(
        labelled_orders.select(
            "order_id", "unpaid", is_past, _active_feature_indices().alias("active")
        )
    )
    risk = F.round(_fit_risk_model(orders.where("is_past")), _DECIMALS)
    return orders.where("NOT is_past").select("order_id", "unpaid", risk.alias("risk"))


def evaluate_scores(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC, the mean predicted risk and the observed share of unpaid orders."""
    labelled = predictions.withColumn("label", F.col("unpaid").cast("double"))
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="risk", numBins=0
    ).evaluate(labelled)
    return labelled.agg(
        F.when(F.min("label") < F.max("label"), roc_auc).alias("roc_auc"),
        F.avg("risk").alias("mean_risk"),
        F.avg("label").alias("unpaid_share"),
    )
