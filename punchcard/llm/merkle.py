"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are hashed into leaves. The leaves of each group form a tree of their own,
and the groups' top digests form the tree that ends in the root. Whoever holds the
root can check any row by its proof alone, without reading the others.

Trees are built by pivoting slots: conditional aggregates over the children of a
parent spread their digests into one column per slot. All columns joined and hashed
give the parent; the columns other than a node's own are its siblings, which is one
step of its proof.

Nodes are cut into blocks of neighbours, and a block's levels are windows inside one
partition and one sort order, so a tree of a thousand leaves costs one shuffle. The
tops of the blocks, a thousandth of the rows, are built up the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.llm.numbering import number_rows
from punchcard.operators.relations import broadcast_if_bounded

# Most leaves under one block's top.
BLOCK_LEAVES = 1024

STEPS = "array<struct<before:string,after:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """The leaf of a row: SHA-256 over each value's length in bytes and the value, ``-`` if null."""
    fields = []
    for value in values:
        text = value.cast("string")
        sized = F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        fields.append(F.coalesce(sized, F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    step = lambda digest, at: F.sha2(F.concat(at["before"], digest, at["after"]), 256)
    return F.aggregate(proof, leaf, step)


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all sibling digests of a proof, from the leaf to the root."""
    siblings = F.transform(proof, lambda at: F.concat(at["before"], at["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def climb(nodes: DataFrame, group: str, digest: str, fanout: int) -> DataFrame:
    """Add ``_steps``, the proof up to the top of the node's group, and that ``_top``.

    ``nodes`` has a ``_position`` in its group. While a level has several nodes,
    each run of ``fanout`` of them has one parent; the last run may be shorter.
    """
    largest = (nodes.agg(F.max("_position")).first()[0] or 0) + 1
    levels, leaves = 0, 1
    while leaves < largest and leaves * fanout <= max(BLOCK_LEAVES, fanout):
        levels, leaves = levels + 1, leaves * fanout
    sizes = nodes.groupBy(group).agg((F.max("_position") + 1).alias("_size"))
    at = lambda level: F.floor(F.col("_position") / fanout**level)
    above = [f"_above{level}" for level in range(levels, 0, -1)]
    block = at(levels).alias("_block")
    climbed = (
        nodes.join(broadcast_if_bounded(sizes), group)
        .select("*", block, *(at(level).alias(f"_above{level}") for level in range(levels, 0, -1)))
        .repartition(group, "_block")
        .withColumns({"_top": F.col(digest), "_steps": F.array().cast(STEPS)})
    )
    for level in range(1, levels + 1):
        # Further columns only narrow the window, so all levels share one sort order.
        family = Window.partitionBy(group, "_block", *above[: levels - level + 1])
        own = F.pmod(at(level - 1), F.lit(fanout))
        slots = [f"_slot{slot}" for slot in range(fanout)]
        climbed = climbed.withColumns(
            {
                name: F.coalesce(F.max(F.when(own == slot, F.col("_top"))).over(family), F.lit(""))
                for slot, name in enumerate(slots)
            }
        )
        side = lambda chosen: F.concat(
            *(F.when(chosen(slot), F.col(name)).otherwise("") for slot, name in enumerate(slots))
        )
        step = F.struct(
            side(lambda slot: own > slot).alias("before"), side(lambda slot: own < slot).alias("after")
        )
        several = F.col("_size") > fanout ** (level - 1)
        climbed = climbed.withColumns(
            {
                "_steps": F.when(several, F.array_append("_steps", step)).otherwise(F.col("_steps")),
                "_top": F.when(several, F.sha2(F.concat(*slots), 256)).otherwise(F.col("_top")),
            }
        ).drop(*slots)
    climbed = climbed.drop("_size", *above)
    if leaves >= largest:
        return climbed.drop("_block")
    tops = climbed.groupBy(group, F.col("_block").alias("_position")).agg(F.max("_top").alias("_node"))
    upper = climb(tops, group, "_node", fanout).select(
        group,
        F.col("_position").alias("_block"),
        F.col("_steps").alias("_upper"),
        F.col("_top").alias("_end"),
    )
    return (
        climbed.join(upper, [group, "_block"])
        .withColumns({"_steps": F.concat("_steps", "_upper"), "_top": F.col("_end")})
        .drop("_block", "_upper", "_end")
    )


def with_proofs(
    rows: DataFrame,
    columns: Sequence[str],
    group: str = "lang",
    key: str = "doc_id",
    keep: Sequence[str] | None = None,
    fanout: int = 2,
) -> DataFrame:
    """Add ``leaf``, ``subroot``, ``root`` and ``proof`` to every row.

    The leaf covers ``columns``. Rows of a group stand in the order of ``key``,
    those without one first, rows with the same key in the order of their leaves;
    equal rows have equal leaves but proofs of their own. Groups stand in bytewise
    order, the one of null first. ``proof`` lists for each level the siblings
    before and after the node; :func:`fold` leads from a leaf back to the root. An
    empty table has no root and gives no row. ``keep`` names the columns carried
    along, all by default; those named like a new one give way to it.
    """
    new = {"leaf", "subroot", "root", "proof"}
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() not in new]
    group_key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(
        *(F.col(c).alias(f"_kept{i}") for i, c in enumerate(kept)),
        group_key.alias("_group"),
        F.col(key).alias("_key"),
        row_digest([F.col(c) for c in columns]).alias("_leaf"),
    )
    carried = [f"_kept{i}" for i in range(len(kept))]
    numbered = number_rows(leaves, "_group", ["_key", "_leaf"], [*carried, "_leaf"])
    trees = climb(numbered, "_group", "_leaf", fanout).withColumnRenamed("_top", "_subroot")

    subroots = trees.where("_position = 0").select(
        F.lit(0).alias("_all"), F.col("_group").alias("_name"), F.col("_subroot").alias("_node")
    )
    ordered = number_rows(subroots, "_all", ["_name"], ["_name", "_node"])
    crown = climb(ordered, "_all", "_node", fanout).select(
        F.col("_name").alias("_group"), F.col("_steps").alias("_last"), F.col("_top").alias("root")
    )
    return trees.join(broadcast_if_bounded(crown), "_group").select(
        *(F.col(f"_kept{i}").alias(c) for i, c in enumerate(kept)),
        F.col("_leaf").alias("leaf"),
        F.col("_subroot").alias("subroot"),
        "root",
        F.concat("_steps", "_last").alias("proof"),
    )
