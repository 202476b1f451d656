"""Learned models over purchase behaviour: segments, join propensity and a revenue forecast.

Features are computed with DataFrame aggregations, one row per customer or per
day, and the models are fitted with Spark ML, so training scales with the
cluster. Only model parameters (a few centroids, a few coefficients) ever
reach the driver.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.expressions import AMOUNT_TYPE, is_standard_customer_code
from punchcard.operators.lineage import materialize
from punchcard.operators.relations import with_menu
from punchcard.plans.purchases import daily_revenue

RFM_FEATURES = ("recency_days", "frequency", "monetary")


def rfm_features(purchases: DataFrame, menu: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Recency, visit frequency and spend of every customer with a dated purchase."""
    days = (
        with_menu(purchases.where(F.col("customer_id").isNotNull()), menu)
        .groupBy("customer_id", "order_date")
        .agg(F.sum("price").alias("amount"))
    )
    stats = days.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count("order_date").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("monetary"),
    )
    return stats.where(F.col("last_order_date").isNotNull()).select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date"))
        .cast("int")
        .alias("recency_days"),
        F.col("frequency").cast("long"),
        "monetary",
    )


def _standardized(features: DataFrame, columns) -> DataFrame:
    """Scale each column to mean 0 and population standard deviation 1 (0 when constant)."""
    stats = features.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}_std") for c in columns],
    ).first()
    scaled = []
    for c in columns:
        mean, std = stats[f"{c}_mean"] or 0.0, stats[f"{c}_std"] or 0.0
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)
        scaled.append(z.alias(f"z_{c}"))
    return features.select("*", *scaled)


# Rounds go on until no centroid moves further than this, in standard deviations.
SETTLED = 1e-9
UNTIL_SETTLED = 2**31 - 1


def rfm_segments(
    purchases: DataFrame, menu: DataFrame, k: int = 4, seed: int = 7
) -> DataFrame:
    """Split customers into ``k`` segments by standardised recency, frequency and spend.

    K-means runs until its centroids have settled, so every customer is nearest
    to the mean of its own segment. A run that leaves a segment empty is made
    again from another start. There are no more segments than distinct points.
    """
    features = materialize(_standardized(rfm_features(purchases, menu), RFM_FEATURES))
    z_cols = [f"z_{c}" for c in RFM_FEATURES]
    k = min(k, features.select(*z_cols).distinct().limit(k).count())
    columns = ["customer_id", "recency_days", "frequency", "monetary"]
    if k < 2:
        return features.select(*columns, F.lit(0).alias("segment"))
    points = VectorAssembler(inputCols=z_cols, outputCol="features").transform(features)
    for start in count(seed):
        model = KMeans(k=k, seed=start, maxIter=UNTIL_SETTLED, tol=SETTLED).fit(points)
        sizes = model.summary.clusterSizes
        if len(sizes) == k and all(sizes):
            break
    return model.transform(points).select(*columns, F.col("prediction").alias("segment"))


PROPENSITY_FEATURES = (
    "log_purchases",
    "log_visit_days",
    "log_spend",
    "log_items",
    "log_span_days",
    "log_recency_days",
    "log_active_months",
    "first_visit_offset",
    "lines_per_visit",
    "average_price",
    "weekend_share",
    "standard_code",
)


def customer_behaviour(
    purchases: DataFrame,
    menu: DataFrame,
    span_start: str = "2023-01-01",
    as_of: str = "2024-12-31",
) -> DataFrame:
    """Purchase-only features per customer code (no membership information).

    Volume (purchases, visit days, spend, distinct items, active months),
    timing (first visit, recency, span), habits (lines per visit, average
    price, weekend share) and whether the code is well formed, since codes
    typed with a variant spelling at the till are a different population.
    """
    lines = (
        with_menu(purchases.where(F.col("customer_id").isNotNull()), menu)
        .groupBy("customer_id", "order_date", "product_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("spend"))
        .repartition("customer_id")
    )
    # From here on every step finds a customer's lines in one place. Distinct items,
    # days and months are counted by adding up, one level at a time.
    times_seen = F.row_number().over(
        Window.partitionBy("customer_id", "product_id").orderBy("order_date")
    )
    is_new = F.col("product_id").isNotNull() & (F.col("times_seen") == 1)
    totals = [F.sum(c).alias(c) for c in ("purchases", "spend", "items")]
    days = (
        lines.withColumn("times_seen", times_seen)
        .withColumn("items", is_new.cast("int"))
        .groupBy("customer_id", "order_date")
        .agg(*totals)
    )
    on_weekend = F.when(F.dayofweek("order_date").isin(1, 7), F.col("purchases")).otherwise(0)
    months = days.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        *totals,
        F.count("order_date").alias("visit_days"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
        F.sum(on_weekend).alias("on_weekend"),
    )
    stats = (
        months.groupBy("customer_id")
        .agg(
            *totals,
            F.sum("visit_days").alias("visit_days"),
            F.count("month").alias("active_months"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("on_weekend").alias("on_weekend"),
        )
        .withColumn("spend", F.coalesce("spend", F.lit(0)).cast("double"))
        .withColumn("weekend_share", F.col("on_weekend") / F.col("purchases"))
    )
    span = F.coalesce(F.datediff("last_day", "first_day"), F.lit(0))
    recency = F.coalesce(F.datediff(F.lit(as_of).cast("date"), F.col("last_day")), F.lit(0))
    offset = F.coalesce(F.datediff(F.col("first_day"), F.lit(span_start).cast("date")), F.lit(0))
    return stats.select(
        "customer_id",
        F.log1p("purchases").alias("log_purchases"),
        F.log1p("visit_days").alias("log_visit_days"),
        F.log1p("spend").alias("log_spend"),
        F.log1p("items").alias("log_items"),
        F.log1p(F.greatest(span, F.lit(0))).alias("log_span_days"),
        F.log1p(F.greatest(recency, F.lit(0))).alias("log_recency_days"),
        F.log1p("active_months").alias("log_active_months"),
        offset.cast("double").alias("first_visit_offset"),
        (F.col("purchases") / F.greatest(F.col("visit_days"), F.lit(1))).alias("lines_per_visit"),
        (F.col("spend") / F.greatest(F.col("purchases"), F.lit(1))).alias("average_price"),
        F.coalesce(F.col("weekend_share"), F.lit(0.0)).alias("weekend_share"),
        F.when(is_standard_customer_code(F.col("customer_id")), 1.0)
        .otherwise(0.0)
        .alias("standard_code"),
    )


def is_held_out(customer_id: Column) -> Column:
    """Customers kept out of training: codes ending in 0 or 1."""
    return F.substring(customer_id, -1, 1).isin("0", "1")


def member_join_propensity(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Score each buying customer's likelihood of being a loyalty member.

    A logistic regression on purchase behaviour, trained on customers whose
    code does not end in 0 or 1 and applied to all.
    """
    labels = members.select("customer_id", F.lit(1).alias("_member")).distinct()
    data = (
        customer_behaviour(purchases, menu)
        .join(labels, "customer_id", "left")
        .select("*", F.coalesce(F.col("_member"), F.lit(0)).cast("int").alias("label"))
        .drop("_member")
    )
    data = VectorAssembler(inputCols=list(PROPENSITY_FEATURES), outputCol="features").transform(data)
    data = materialize(data)
    train = data.where(~is_held_out(F.col("customer_id"))).withColumn(
        "label_d", F.col("label").cast("double")
    )
    classes = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    if len(classes) < 2:
        # Nothing to separate: every customer gets the training share of members.
        share = float(classes.get(1, 0)) / max(1, sum(classes.values()))
        return data.select("customer_id", "label", F.lit(share).alias("score"))
    model = LogisticRegression(
        featuresCol="features", labelCol="label_d", maxIter=100, regParam=0.001
    ).fit(train)
    scored = model.transform(data)
    return scored.select(
        "customer_id",
        "label",
        vector_to_array("probability").getItem(1).cast("double").alias("score"),
    )


def daily_revenue_forecast(
    purchases: DataFrame,
    menu: DataFrame,
    last_training_day: str = "2024-12-03",
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily revenue for the ``horizon_days`` after ``last_training_day``.

    A linear model of revenue on weekday indicators and a linear trend, fitted
    on all daily totals up to ``last_training_day`` (never on later days). Forecasts are clipped at zero.
    """
    cutoff = dt.date.fromisoformat(last_training_day)
    daily = daily_revenue(
        purchases.where(F.col("order_date") <= F.lit(cutoff)), menu
    ).select(F.col("order_date").alias("day"), F.col("revenue").cast("double").alias("label"))

    def design(df: DataFrame) -> DataFrame:
        weekday = F.dayofweek("day")
        cols = [F.when(weekday == d, 1.0).otherwise(0.0).alias(f"wd{d}") for d in range(1, 8)]
        trend = (F.datediff("day", F.lit(cutoff)) / F.lit(365.0)).alias("trend")
        framed = df.select("*", *cols, trend)
        return VectorAssembler(
            inputCols=[f"wd{d}" for d in range(1, 8)] + ["trend"], outputCol="features"
        ).transform(framed)

    days = daily.sparkSession.range(1, horizon_days + 1).select(
        F.date_add(F.lit(cutoff), F.col("id").cast("int")).alias("day")
    )
    if daily.limit(1).count() == 0:
        return days.select(
            F.col("day").alias("forecast_date"), F.lit(0.0).alias("revenue_forecast")
        )
    model = LinearRegression(featuresCol="features", labelCol="label", fitIntercept=False).fit(
        design(daily)
    )
    forecast = model.transform(design(days))
    return forecast.select(
        F.col("day").alias("forecast_date"),
        F.greatest(F.col("prediction"), F.lit(0.0)).cast("double").alias("revenue_forecast"),
    )
