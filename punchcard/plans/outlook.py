"""What customers are likely to do next: come back, and order something new."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.operators.lineage import materialize
from punchcard.operators.relations import priced
from punchcard.plans.visits import visit_dates

RETURN_FEATURES = (
    "log_recency", "log_month", "log_quarter", "log_half", "log_year", "log_visits", "log_age",
    "overdue", "away_quarter", "away_half",
)


def visiting_habits(visits: DataFrame, today: Column) -> DataFrame:
    """Each customer's habits as known on ``today``, from their distinct ``order_date``s."""
    ago = F.datediff(today, "order_date")
    past = ago >= 0
    within = lambda days: F.log1p(F.count_if(past & (ago < days)))
    recency, age = F.min(F.when(past, ago)), F.max(F.when(past, ago))
    count = F.count_if(past)
    return visits.groupBy("customer_id", "today").agg(
        F.log1p(recency).alias("log_recency"),
        within(30).alias("log_month"),
        within(90).alias("log_quarter"),
        within(180).alias("log_half"),
        within(365).alias("log_year"),
        F.log1p(count).alias("log_visits"),
        F.log1p(age).alias("log_age"),
        # How long ago the last visit is against the usual time between two.
        F.log1p(recency * count / F.greatest(age - recency, F.lit(30))).alias("overdue"),
        (recency >= 90).cast("double").alias("away_quarter"),
        (recency >= 180).cast("double").alias("away_half"),
        F.max(F.when(~past, 1.0).otherwise(0.0)).alias("label"),
    ).where("log_recency IS NOT NULL")


def customer_return_forecast(
    purchases: DataFrame, cutoff: str = "2024-10-02", days: int = 90, lessons: int = 2
) -> DataFrame:
    """Each customer's chance of another visit within ``days`` days after ``cutoff``.

    A logistic regression learns from the past: it sees every customer as they were
    ``days`` days before the cutoff, and that long before again, ``lessons`` times in all,
    and whether they came back in time. Nothing after the cutoff is read.
    """
    end = F.lit(cutoff).cast("date")
    visits = visit_dates(purchases).withColumnRenamed("visit_date", "order_date")
    visits = visits.where(F.col("order_date") <= end)
    todays = F.array(*(F.date_sub(end, days * lesson) for lesson in range(lessons + 1)))
    seen = visits.select("*", F.explode(todays).alias("today")).where(
        F.col("order_date") <= F.date_add("today", days)
    )
    habits = materialize(
        VectorAssembler(inputCols=list(RETURN_FEATURES), outputCol="features")
        .transform(visiting_habits(seen, F.col("today")))
        .select("customer_id", "today", "features", "label")
    )
    past, present = habits.where(F.col("today") < end), habits.where(F.col("today") == end)
    returned = past.agg(F.avg("label"), F.count("*")).first()
    if returned[0] in (None, 0.0, 1.0):
        # Nothing to tell apart yet: everyone gets the share seen so far.
        share = F.lit(0.5 if returned[0] is None else float(returned[0]))
        return present.select("customer_id", share.alias("return_probability"))
    model = LogisticRegression(regParam=1e-4, maxIter=100).fit(past)
    return model.transform(present).select(
        "customer_id", vector_to_array("probability")[1].alias("return_probability")
    )


# Steps in which the votes for an item are counted, and cells of a table that a task holds at a time.
VOTE_STEPS = 2**40
CELLS_AT_A_TIME = 1_000_000


def known_items(
    batches: Iterator[pa.RecordBatch], names: pa.Array
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Some customers at a time, with a table of customers by names: 1 for what they ``bought``."""
    rows = max(1, CELLS_AT_A_TIME // max(1, len(names)))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            customers = batch.slice(start, rows)
            bought = customers.column("bought")
            owner = np.repeat(np.arange(len(bought)), bought.value_lengths().to_numpy())
            known = np.zeros((len(bought), len(names)))
            known[owner, pc.index_in(bought.flatten(), names).to_numpy()] = 1
            yield customers, known


def buyers_of_both(tastes: DataFrame, names: pa.Array) -> np.ndarray:
    """How many customers bought both of two names, as a table of names by names."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buyers = np.zeros((len(names), len(names)))
        for _, known in known_items(batches, names):
            buyers += known.T @ known
        item, other = np.nonzero(buyers)
        counts = (item, other, buyers[item, other])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in counts], ["item", "other", "buyers"])

    pairs = tastes.mapInArrow(count, "item long, other long, buyers double")
    together = np.zeros((len(names), len(names)))
    for item, other, buyers in pairs.groupBy("item", "other").agg(F.sum("buyers")).collect():
        together[item, other] = buyers
    return together


def item_recommendations(
    purchases: DataFrame, menu: DataFrame, cutoff: str = "2024-10-02", k: int = 10
) -> DataFrame:
    """The ``k`` items each customer hasn't bought yet and is most likely to buy.

    Every item a customer knows speaks for others as often as its buyers bought those too;
    the items with the largest sum are recommended, equal ones by name. The votes of all
    items are one table of names by names, which grows with the menu but not with the
    purchases. Each task adds them up for its own customers, so no votes are shuffled.
    """
    known = (
        priced(purchases.where(F.col("order_date") <= F.lit(cutoff).cast("date")), menu)
        .where(F.col("customer_id").isNotNull() & F.col("product_name").isNotNull())
        .select("customer_id", "product_name")
        .distinct()
    )
    tastes = materialize(
        known.groupBy("customer_id").agg(F.array_sort(F.collect_list("product_name")).alias("bought"))
    )
    # The names come from the menu, which doesn't grow with the purchases.
    sold = tastes.select(F.explode("bought").alias("product_name")).distinct().orderBy("product_name")
    names = pa.array([row["product_name"] for row in sold.collect()], pa.string())
    together = buyers_of_both(tastes, names)
    # Whole multiples of a small power of two add up exactly, in any order.
    votes = np.floor(together / together.diagonal()[:, None] * VOTE_STEPS) / VOTE_STEPS

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for customers, known in known_items(batches, names):
            scores = np.where(known == 1, -np.inf, known @ votes)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            fresh = len(names) - known.sum(axis=1)
            customer, place = np.nonzero(np.arange(best.shape[1]) < fresh[:, None])
            columns = [
                customers.column("customer_id").take(pa.array(customer)),
                pa.array(place + 1, pa.int32()),
                names.take(pa.array(best[customer, place])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["customer_id", "item_rank", "product_name"])

    return tastes.mapInArrow(recommend, "customer_id string, item_rank int, product_name string")
