"""Member points balances kept current as purchases arrive, without recomputing history.

The balance table stores, per member, the points earned before an arrival point.
A run takes the purchase rows that arrived from the stored point on and before the
latest arrival time, turns them into points by the member points rule, and appends
the points earned
per member (a merge-on-read table: readers sum them per member, and writes
compact it now and then). The new points and the new arrival point are
committed together, so a run that stops part-way leaves the previous state
intact and the next run picks up exactly where the last commit ended.

More rows can still arrive with the latest arrival time itself. Its points are
therefore added when balances are read and stored only once later rows exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard.functions.expressions import (
    DEFAULT_BONUS_ITEMS,
    DEFAULT_MULTIPLIER,
    DEFAULT_RATE,
    TOTAL_POINTS_TYPE,
)
from punchcard.plans.points import member_points
from punchcard.sources.versioned import (
    VersionedTable,
    merge_on_read,
    read_resolved,
    summed_per_key,
)

BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("total_points", T.DecimalType(25, 2)),
    ]
)


def update_points_balance(
    spark: SparkSession,
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    balance_root: str,
    up_to_micros: int | None = None,
    bonus_items: Sequence[str] = DEFAULT_BONUS_ITEMS,
    rate: int = DEFAULT_RATE,
    multiplier: int = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Fold purchases that arrived since the stored arrival point into the balances.

    Arrival points are ``loaded_at`` instants in microseconds since the epoch,
    which do not depend on any time zone. The balances returned cover all rows
    with ``loaded_at`` up to ``up_to_micros`` (default: the latest present) or, if
    an earlier run went further, up to where that one came.
    """
    table = VersionedTable(spark, balance_root)
    resolve = summed_per_key(["customer_id"], {"total_points": TOTAL_POINTS_TYPE})
    head = table.current()
    since = head.state["loaded_before_micros"] if head else None
    arrived_at = lambda micros: F.timestamp_micros(F.lit(micros))
    earned = lambda rows: member_points(rows, menu, members, bonus_items, rate, multiplier)
    if up_to_micros is None:
        up_to_micros = purchases.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    if up_to_micros is None:
        return read_resolved(table, resolve, BALANCE_SCHEMA)
    if since is None or up_to_micros > since:
        arrived = purchases.where(F.col("loaded_at") < arrived_at(up_to_micros))
        if since is not None:
            arrived = arrived.where(F.col("loaded_at") >= arrived_at(since))
        run_id = int(head.state.get("batch_id", -1)) + 1 if head else 0
        merge_on_read(
            table, earned(arrived), run_id, resolve, {"loaded_before_micros": int(up_to_micros)}
        )
        since = up_to_micros
    latest = earned(purchases.where(F.col("loaded_at") == arrived_at(since)))
    stored = read_resolved(table, resolve, BALANCE_SCHEMA)
    return (
        stored.unionByName(latest)
        .groupBy("customer_id")
        .agg(F.sum("total_points").cast(TOTAL_POINTS_TYPE).alias("total_points"))
    )


# After every arrival has been folded in, the balances equal member points
# over the whole purchases table.
POINTS_BALANCE_INCREMENTAL_SQL = """
SELECT p.customer_id,
       SUM(m.price * 10 * CASE WHEN m.product_name = 'sushi' THEN 2 ELSE 1 END)
         AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date >= b.join_date
GROUP BY p.customer_id
"""
