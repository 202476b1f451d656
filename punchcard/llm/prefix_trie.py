"""A trie of conversations that begin alike.

Conversations sampled from the same opening share their first turns, and training can
read those once. Each distinct opening of ``d`` turns is a node of depth ``d``; the
root is the opening without any turn.

Comparing turn by turn costs a pass per turn, so turns are hashed in blocks of
``BLOCK_TURNS``. Conversations are grouped by their successive block digests first.
Where all conversations that come to a block go on with the same one, its turns are
nodes as they stand. Only where siblings diverge are the openings inside the block
compared, and there each distinct block counts once, however many copies it has.

A node's number is the exclusive or of what its blocks hash to, each with its place.
It can be added up in parts, so a conversation of any length spreads over many tasks.

Sums over subtrees need no walk through the tree either. Every conversation leads its
own nodes, those of which it is the smallest member, and shares its turns before them.
What a subtree saves is what its members share below its top, and its leaves are the
members that lead one, so both add up like the members themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.llm.batches import record_batch
from punchcard.llm.numbering import number_rows
from punchcard.operators.lineage import materialize
from punchcard.operators.relations import broadcast_if_bounded

BLOCK_TURNS = 4
# Blocks of a conversation that are numbered in one task.
BLOCKS_PER_CELL = 1024
# Ids that differ in these lowest bits only are joined into one text before hashing.
ID_BITS = 16

NODE = "struct<a:bigint,b:bigint>"


def node_number(place: Column, said: Column) -> Column:
    """128 bits for the turns digested in ``said`` standing in the block ``place``."""
    digest = F.sha2(F.concat(place.cast("string"), F.lit(":"), said), 256)
    halves = (F.xxhash64(F.substring(digest, start, 32)) for start in (1, 33))
    return F.struct(*(half.alias(name) for half, name in zip(halves, "ab", strict=True)))


def combined(one: Column, other: Column) -> Column:
    return F.struct(*(one[h].bitwiseXOR(other[h]).alias(h) for h in "ab"))


def read_blocks(turns: DataFrame) -> DataFrame:
    """Conversations in blocks: ``conv_id``, the node ``at`` which a block starts, its ``path``.

    The path holds a node per turn: ``depth``, ``node``, the parent ``up``, ``bytes``
    of the turn's text and those of all turns ``before`` it.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    digested = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        F.substring(said, 1, 32).alias("said"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    place = F.floor(F.col("_position") / BLOCK_TURNS)
    blocks = (
        number_rows(digested, "conv_id", ["turn", "role", "said"], ["said", "bytes"])
        .withColumns({"place": place, "cell": F.floor(place / BLOCKS_PER_CELL)})
        .repartition("conv_id", "cell")
        .groupBy("conv_id", "cell", "place")
        .agg(F.sort_array(F.collect_list(F.struct("_position", "said", "bytes"))).alias("turns"))
    )
    opening = lambda i: F.array_join(F.slice(F.col("turns")["said"], F.lit(1), i + 1), "")
    numbers = F.transform("turns", lambda _, i: node_number(F.col("place"), opening(i)))
    size = F.aggregate(F.col("turns")["bytes"], F.lit(0).cast("long"), lambda a, b: a + b)
    blocks = blocks.withColumns({"numbers": numbers, "size": size}).withColumn(
        "whole", F.element_at("numbers", -1)
    )

    # What stands before a block: in its cell, and in the cells before that.
    parts = {
        "a": lambda over: F.bit_xor("whole.a").over(over),
        "b": lambda over: F.bit_xor("whole.b").over(over),
        "size": lambda over: F.sum("size").over(over),
    }
    cells = blocks.groupBy("conv_id", "cell").agg(
        F.struct(F.bit_xor("whole.a").alias("a"), F.bit_xor("whole.b").alias("b")).alias("whole"),
        F.sum("size").alias("size"),
    )
    earlier = lambda *keys: (
        Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = cells.select(
        "conv_id", "cell", *(f(earlier("conv_id", "cell")).alias(f"_{n}") for n, f in parts.items())
    ).where("cell > 0")
    here = {f"_here_{n}": f(earlier("conv_id", "cell", "place")) for n, f in parts.items()}
    blocks = blocks.withColumns(here).join(
        broadcast_if_bounded(carried), ["conv_id", "cell"], "left"
    )
    both = {n: [F.coalesce(f"{side}{n}", F.lit(0)) for side in ("_here_", "_")] for n in parts}
    at = F.struct(*(both[h][0].bitwiseXOR(both[h][1]).alias(h) for h in "ab"))
    blocks = blocks.select(
        "conv_id", "place", "turns", "numbers", at.alias("at"), (both["size"][0] + both["size"][1]).alias("before")
    )

    def step(number: Column, i: Column) -> Column:
        above = F.when(i == 0, F.col("at")).otherwise(
            combined(F.col("at"), F.get("numbers", i - 1))
        )
        inside = F.aggregate(
            F.slice(F.col("turns")["bytes"], F.lit(1), i), F.lit(0).cast("long"), lambda a, b: a + b
        )
        return F.struct(
            (F.col("place") * BLOCK_TURNS + i + 1).alias("depth"),
            combined(F.col("at"), number).alias("node"),
            above.alias("up"),
            F.get(F.col("turns")["bytes"], i).alias("bytes"),
            (F.col("before") + inside).alias("before"),
        )

    return materialize(blocks.select("conv_id", "at", F.transform("numbers", step).alias("path")))


# How the members of a node add up; ``first`` is the smallest one and what it shares.
MEMBERS = {"first": F.min, "n_convs": F.sum, "shared": F.sum, "n_leaves": F.sum}


def add_up(rows: DataFrame, *keys: str, **more: Column) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(column.alias(name) for name, column in more.items()),
        *(function(name).alias(name) for name, function in MEMBERS.items()),
    )


def read_nodes(blocks: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes with their members added up.

    ``conversations`` says for each ``conv_id`` how many bytes it has ``shared`` and
    how many leaves it leads (``n_leaves``).
    """
    members = conversations.select(
        "conv_id", F.struct("conv_id", "shared").alias("first"), F.lit(1).alias("n_convs"), "shared",
        "n_leaves",
    )
    end = F.element_at("path", -1)["node"]
    distinct = add_up(
        blocks.withColumn("end", end).join(members, "conv_id"), "at", "end", path=F.any_value("path")
    )
    alone = (
        distinct.groupBy("at")
        .agg(F.count("*").alias("siblings"), F.min("end").alias("end"))
        .where("siblings = 1")
    )
    turns = distinct.join(alone, ["at", "end"], "left").select(
        F.inline("path"), "siblings", *MEMBERS
    )
    fields = ["depth", "node", "up", "bytes", "before"]
    root = members.withColumns(
        {
            "node": F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")),
            "up": F.lit(None).cast(NODE),
            **{name: F.lit(0).cast("long") for name in ("depth", "bytes", "before")},
        }
    )
    same = add_up(turns.where("siblings IS NULL").drop("siblings"), *fields)
    return (
        turns.where("siblings = 1").select(*fields, *MEMBERS)
        .unionByName(same)
        .unionByName(add_up(root, *fields))
    )


def ends_digests(conversations: DataFrame) -> DataFrame:
    """SHA-256 over the ids of the conversations that end at each node, in order.

    Ids are joined into texts of bounded length first; a node's texts then pass through
    one hash one after another, so memory stays small however many end there.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = (
        conversations.groupBy("node", F.shiftright("conv_id", ID_BITS).alias("piece"))
        .agg(F.array_join(ids, ",").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "piece")
        .select("node.a", "node.b", "ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                if (a, b) == node:
                    running.update(f",{ids}".encode())
                    continue
                if node is not None:
                    done.append((*node, running.hexdigest()))
                node, running = (a, b), hashlib.sha256(ids.encode())
            yield record_batch(done, names, types)
        if node is not None:
            yield record_batch([(*node, running.hexdigest())], names, types)

    names, types = ["a", "b", "ends_sha256"], [pa.int64(), pa.int64(), pa.string()]
    return pieces.mapInArrow(digest, "a long, b long, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256"
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by
    ``turn``, null first, those with the same one by role and by a digest of what they
    say; a null role or text is empty, repeated rows are turns of their own, and rows
    without ``conv_id`` are left out. ``conversations`` may list further ``conv_id``
    that have no turns; they belong to the root alone. Without any conversation there
    is no node.

    Returns ``conv_id``, the node's smallest member, which names it together with
    ``depth``; ``parent_conv_id``; the numbers of members (``n_convs``), children and
    leaves; ``saved_bytes``, the text that need not be read again if each opening in
    the subtree is read once; and ``ends_sha256`` over the members that end here.
    """
    blocks = read_blocks(turns)
    last = F.max_by(F.element_at("path", -1), F.element_at("path", -1)["depth"])
    ended = blocks.groupBy("conv_id").agg(last.alias("last"))
    if conversations is not None:
        listed = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))
        ended = listed.distinct().join(ended, "conv_id", "full")
    nothing = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    ended = materialize(
        ended.select(
            "conv_id",
            F.coalesce("last.node", nothing).alias("node"),
            F.coalesce(F.col("last.before") + F.col("last.bytes"), F.lit(0)).alias("bytes"),
        )
    )

    # First find who leads which nodes, then add up what members share and lead.
    unknown = ended.select(
        "conv_id", F.lit(0).cast("long").alias("shared"), F.lit(0).cast("long").alias("n_leaves")
    )
    ends = ended.groupBy("node").agg(F.count("*").alias("n_ends"))
    led = (
        read_nodes(blocks, unknown)
        .join(ends, "node", "left")
        .groupBy("first.conv_id")
        .agg(
            F.sum("bytes").alias("own"),
            F.max((F.coalesce("n_ends", F.lit(0)) == F.col("n_convs")).cast("long")).alias("n_leaves"),
        )
    )
    known = ended.join(led, "conv_id", "left").select(
        "conv_id",
        (F.col("bytes") - F.coalesce("own", F.lit(0))).alias("shared"),
        F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
    )
    nodes = materialize(read_nodes(blocks, materialize(known)))

    children = nodes.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    names = (F.col("node").alias("up"), F.col("first.conv_id").alias("parent_conv_id"))
    # The root has the most children; it is one row, so they need no shuffle.
    root = F.broadcast(nodes.where("depth = 0").select(*names))
    upper = nodes.where("depth <= 1").join(root, "up", "left")
    named = upper.unionByName(nodes.where("depth > 1").join(nodes.select(*names), "up"))
    saved = (
        F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("before")
    )
    return (
        named.join(children, "node", "left")
        .join(ends_digests(ended), "node", "left")
        .select(
            F.col("first.conv_id").alias("conv_id"),
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            saved.alias("saved_bytes"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
