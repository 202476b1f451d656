"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles. Documents whose fingerprints differ in at most ``radius`` bits
are linked, and linked documents form a group.

Finding the links without comparing everything:

- Equal fingerprints are merged first, so copies cost one row.
- A fingerprint is cut into ``radius + 1`` blocks. Two fingerprints within the
  radius agree in at least one block, so the shard of each block value holds
  every pair that shares it.
- Each shard builds a BK-tree, whose children are keyed by their Hamming
  distance to the parent, and follows only the edges within the radius.
- A shard with more fingerprints than ``tree_size`` (near copies by the
  thousand, or a very large corpus) would make its tree slow. It is split in the same
  way by the bits in which its members may still differ, until every tree is small.

Each shard reports links to one member per group, not all pairs; the groups of
all shards are then merged as connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.batches import record_batch, with_computed
from punchcard.operators.graph import connected_components
from punchcard.operators.lineage import materialize

BITS = 64
SEED = 42
ALL_BITS = (1 << BITS) - 1
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# For each byte value the bits it holds, highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
BYTE_OFFSETS = np.arange(8) * 256


def shingles(text: str, words_each: int) -> list[bytes]:
    """Runs of words of the lower-cased text; a shorter text is one shingle, an empty one none."""
    words = text.encode("utf-8").translate(LOWER).split()
    if len(words) <= words_each:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(words_each)), strict=False)))


def fingerprint(text: str, words_each: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without any word."""
    found = shingles(text, words_each)
    if not found:
        return 0
    hashes = b"".join([xxhash.xxh64_digest(s, SEED) for s in found])
    codes = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8) + BYTE_OFFSETS
    times = np.bincount(codes.ravel(), minlength=8 * 256).reshape(8, 256)
    votes = (times @ BYTE_BITS).ravel()
    return int(np.packbits(2 * votes > len(found)).view(">i8")[0])


def bits_apart(a: int, b: int) -> int:
    """Hamming distance of two signed 64-bit fingerprints."""
    return ((a ^ b) & ALL_BITS).bit_count()


class BKTree:
    """Fingerprints arranged by Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = bits_apart(node[0], value)
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All values at most ``radius`` bits from ``value``."""
        open_nodes = [self.root] if self.root else []
        while open_nodes:
            held, children = open_nodes.pop()
            distance = bits_apart(held, value)
            if distance <= radius:
                yield held
            for step in range(distance - radius, distance + radius + 1):
                if step in children:
                    open_nodes.append(children[step])


def shard_links(members: dict[int, int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all members within the radius: (document, first of its group)."""
    tree, leader = BKTree(), {value: value for value in members}

    def first(value: int) -> int:
        while leader[value] != value:
            leader[value] = value = leader[leader[value]]
        return value

    for value in members:
        for near in tree.within(value, radius):
            a, b = first(value), first(near)
            leader[max(a, b)] = min(a, b)
        tree.add(value)
    return [(members[v], members[first(v)]) for v in members if first(v) != v]


def signed(bits: int) -> int:
    """64 bits as the signed number that Spark holds them in."""
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def finer_masks(mask: int, radius: int) -> list[int]:
    """``mask`` with one of ``radius + 1`` parts of its free bits added, for every part."""
    free = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    cuts = [round(i * len(free) / (radius + 1)) for i in range(radius + 2)]
    return [mask | sum(free[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def search_shards(
    crowded: DataFrame, finer: dict[int, list[int]], radius: int, tree_size: int
) -> DataFrame:
    """Split shards of fingerprints (mask, fp, rep) by ``finer`` masks and search the parts.

    The members of a shard agree in the bits of its mask. Returns (src, dst) links
    between representatives, and the members of parts beyond ``tree_size`` as
    (mask, fp, src) with a null ``dst``.
    """
    masks = F.create_map(
        *(
            part
            for mask, parts in finer.items()
            for part in (F.lit(signed(mask)), F.array(*(F.lit(signed(m)) for m in parts)))
        )
    )
    shards = (
        crowded.select(F.explode(masks[F.col("mask")]).alias("mask"), "fp", "rep")
        .select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("bits"), "fp", "rep")
        .repartition("mask", "bits")
        .sortWithinPartitions("mask", "bits", "fp")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, members, large, rows = (None, None), {}, False, []

        def close() -> None:
            if large:
                rows.extend((shard[0], fp, rep, None) for fp, rep in members.items())
            elif len(members) > 1:
                rows.extend((None, None, a, b) for a, b in shard_links(members, radius))

        def flush() -> pa.RecordBatch:
            batch = record_batch(rows, ["mask", "fp", "src", "dst"], [pa.int64()] * 4)
            rows.clear()
            return batch

        for batch in batches:
            columns = (batch.column(i).to_pylist() for i in range(4))
            for mask, bits, fp, rep in zip(*columns, strict=True):
                if (mask, bits) != shard:
                    close()
                    shard, members, large = (mask, bits), {}, False
                members[fp] = rep
                if len(members) > tree_size:
                    large = True
                    rows.extend((mask, f, r, None) for f, r in members.items())
                    members = {}
            if rows:
                yield flush()
        close()
        yield flush()

    return shards.mapInArrow(search, "mask long, fp long, src long, dst long")


def find_links(prints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints (fp, rep) within the radius."""
    crowded, masks, links = prints.select(F.lit(0).cast("long").alias("mask"), "fp", "rep"), [0], []
    while masks:
        finer = {mask: finer_masks(mask, radius) for mask in masks}
        searched = materialize(search_shards(crowded, finer, radius, tree_size))
        links.append(searched.where("dst IS NOT NULL").select("src", "dst"))
        crowded = searched.where("dst IS NULL").select("mask", "fp", F.col("src").alias("rep"))
        masks = [mask & ALL_BITS for (mask,) in crowded.select("mask").distinct().collect()]
    return reduce(DataFrame.unionAll, links).distinct()


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words_each: int = 3,
    radius: int = 2,
    tree_size: int = 2_000,
) -> DataFrame:
    """The fingerprint and group of every document: ``doc_id``, ``fp``, ``component_id``.

    ``component_id`` is the least id in the group, the document itself
    included. Documents without words share the fingerprint 0 and are linked
    like others. Ids are whole numbers; a row without one links nothing and
    takes the group of its fingerprint, or null if only such rows have it.
    """
    if tree_size < 2**radius:
        raise ValueError("a tree must have room for all fingerprints that differ in radius bits")

    def compute():
        return lambda texts: [[fingerprint(t, words_each) for t in texts]]

    found = materialize(with_computed(docs, text, [("fp", "long")], compute, keep=[doc_id]))
    prints = materialize(
        found.groupBy("fp").agg(F.min(doc_id).cast("long").alias("rep")).where("rep IS NOT NULL")
    )
    links = materialize(find_links(prints, radius, tree_size))
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(nodes, links)
    component = F.coalesce("component", "rep").alias("component_id")
    by_print = prints.join(groups, F.col("rep") == F.col("node"), "left").select("fp", component)
    return found.join(by_print, "fp", "left").select(doc_id, "fp", "component_id")
