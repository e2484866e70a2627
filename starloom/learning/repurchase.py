"""Predict each customer's repurchase probability.

A logistic regression is trained on features as of one period before the cutoff, labelled by whether the customer
ordered during that period. It then scores the features as of the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.analytics.terms import filter_valid_purchases
from starloom.functions.dates import date_literal, months_before
from starloom.sources.scratch import materialize_with_metrics

PERIOD_MONTHS = 6
RECENT_DAYS = (90, 365)
# Assumed interval between orders for a customer who has ordered only once.
USUAL_GAP_DAYS = 90
REGULARIZATION = 1e-3
# Floating-point sums vary slightly with task order; rounding makes reruns deterministic.
_DECIMALS = 5


def repurchase_scores(
    sales: DataFrame, cutoff: date, period_months: int = PERIOD_MONTHS
) -> DataFrame:
    """Predict the `probability` that each customer who ordered before `cutoff` orders again in the next period.

    `cutoff` must be the first day of a month. `bought` holds the actual outcome and is not used by the model.
    """
    training_cutoff = months_before(cutoff, period_months)
    end = months_before(cutoff, -period_months)
    purchase_dates = (
        filter_valid_purchases(sales).select("customer_id", "order_date").distinct()
    )
    customers = purchase_dates.groupBy("customer_id").agg(
        _purchase_features(training_cutoff).alias("earlier"),
        _ordered_between(training_cutoff, cutoff).alias("returned"),
        _purchase_features(cutoff).alias("current"),
        _ordered_between(cutoff, end).alias("bought"),
    )
    is_training_row = F.isnotnull("earlier.recency")
    customers, metrics = materialize_with_metrics(
        customers.filter(F.isnotnull("current.recency")),
        examples=F.count_if(is_training_row),
        returned=F.count_if(is_training_row & F.col("returned")),
    )
    if 0 < metrics["returned"] < metrics["examples"]:
        probability = _fit(
            customers.filter(is_training_row).select(
                "earlier.*", F.col("returned").cast("double").alias("label")
            )
        )
    else:
        probability = F.lit((metrics["returned"] + 1) / (metrics["examples"] + 2))
    return customers.select("customer_id", "current.*", "bought").select(
        "customer_id", probability.alias("probability"), "bought"
    )


def _purchase_features(cutoff: date) -> Column:
    """Aggregate function: build the feature struct from a customer's purchase dates before `cutoff`.

    Long inactivity is a stronger signal for frequent customers, so recency is also expressed as missed orders.
    """
    as_of = date_literal(cutoff)
    age_days = F.when(F.col("order_date") < as_of, F.datediff(as_of, "order_date"))
    recency = F.min(age_days)
    tenure = F.max(age_days)
    purchase_days = F.count(age_days)
    features = {
        "recency": F.sqrt(recency),
        "tenure": F.log1p(tenure),
        "purchase_days": F.log1p(purchase_days),
        "orders_missed": F.log1p(
            recency * purchase_days / (tenure - recency + USUAL_GAP_DAYS)
        ),
        **{
            f"purchase_days_{lookback}": F.log1p(F.count_if(age_days <= lookback))
            for lookback in RECENT_DAYS
        },
    }
    return F.struct(*(value.alias(name) for name, value in features.items()))


def _ordered_between(start: date, end: date) -> Column:
    return F.bool_or(
        F.col("order_date").between(
            date_literal(start), date_literal(end - timedelta(days=1))
        )
    )


def _fit(training_data: DataFrame) -> Column:
    """Fit the model and return it as an expression over the feature columns, so that scoring is a plain projection."""
    feature_cols = [name for name in training_data.columns if name != "label"]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        training_data
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION, tol=1e-3
    ).fit(assembled)
    terms = (
        F.col(name) * round(float(weight), _DECIMALS)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, _DECIMALS)))))
