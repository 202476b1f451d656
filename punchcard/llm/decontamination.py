"""Finding benchmark questions and answers inside training documents.

Texts are normalised to their words: A-Z in lower case, everything but letters
and digits a gap (all characters beyond ASCII count as letters). A benchmark
item is cut into windows of ten consecutive words; an item with fewer words is
one window. All windows form one Aho-Corasick automaton, and every document is
scanned once, whole, for all of them together.
Matches are mapped back to positions in the original text.

The automaton goes to every executor. It takes about two hundred times as many bytes
as its items, so it holds at most ``BLOCK_BYTES`` of benchmark text. A larger benchmark
is searched block by block. Each block is a job of its own that writes what it found, so
a task never holds two automata.

A null text has no words. An item without words matches nothing.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import repeat
from math import isqrt

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.batches import with_computed
from punchcard.operators.lineage import materialize
from punchcard.operators.relations import broadcast_if_bounded

# Words of an original text, whose A-Z are not yet in lower case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WINDOW_WORDS = 10
# Stands for all words that no item has.
UNKNOWN = "\0\0"
BLOCK_BYTES = 2_500_000

# Per byte: digits, letters and all bytes beyond ASCII stay, A-Z turn to lower
# case, the rest to spaces.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def normal_words(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(NORMAL).split()


class Windows:
    """The windows of (id, text) items as one automaton.

    Every distinct word of the items is written as two letters, so a window has few
    states however long its words are. The first and the second letter come from
    different alphabets, so matches begin and end with a word. Each alphabet has about
    the square root of the number of words, as the automaton tries a state's next
    letters in turn.
    """

    def __init__(self, items: list[tuple[str | None, str]]) -> None:
        split = [(item, normal_words(text)) for item, text in items]
        distinct = dict.fromkeys(word for _, words in split for word in words)
        base = isqrt(len(distinct)) + 1
        self.codes = {
            word: chr(1 + n % base) + chr(1 + base + n // base) for n, word in enumerate(distinct)
        }
        owners: dict[str, set] = {}
        for item, words in split:
            coded = "".join(map(self.codes.get, words))
            for start in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
                window = coded[2 * start : 2 * (start + WINDOW_WORDS)]
                owners.setdefault(window, set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for window, found in owners.items():
            self.automaton.add_word(window, (len(window) // 2, found))
        self.automaton.make_automaton()

    def matches(self, words: list[bytes]) -> list[tuple[int, int, set]]:
        """First and last word of every window found in a text, and the window's items."""
        if not len(self.automaton):
            return []
        coded = "".join(map(self.codes.get, words, repeat(UNKNOWN)))
        found = ((end // 2, held) for end, held in self.automaton.iter(coded))
        return [(last - size + 1, last, ids) for last, (size, ids) in found]


def scan(
    windows: Windows, text: str, items: list[str] = (), runs: list[int] = ()
) -> tuple[int, list[str], list[int]]:
    """Words of a text, ids of the items found, and its runs of hit words.

    Runs are word numbers: start and end of the first run, of the second, and so
    on. ``items`` and ``runs`` are what other windows have found in the text; these
    runs may overlap.
    """
    words = normal_words(text)
    matches = windows.matches(words)
    if not matches and not runs:
        return len(words), list(items), []
    depth, found = np.zeros(len(words) + 1, dtype=np.int64), set(items)
    earlier = np.array(runs, dtype=np.int64)
    np.add.at(depth, earlier[::2], 1)
    np.add.at(depth, earlier[1::2], -1)
    for first, last, ids in matches:
        depth[first] += 1
        depth[last + 1] -= 1
        found |= ids
    inside = np.concatenate([[False], np.cumsum(depth[:-1]) > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return len(words), sorted(found - {None}), edges.tolist()


def original_spans(text: str, runs: list[int]) -> list[tuple[int, int]]:
    """Where runs of words stand in the original text."""
    if not runs:
        return []
    places = [m.span() for m in WORD.finditer(text)]
    return [
        (places[a][0], places[b - 1][1]) for a, b in zip(runs[::2], runs[1::2], strict=True)
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep=None,
) -> DataFrame:
    """Add what each document shares with the benchmark.

    New columns: ``n_words``, ``n_hit`` (words inside any matching window),
    ``item_ids`` (strings, sorted; an item without id hits but isn't listed),
    ``hit_starts`` and ``hit_ends`` (code points in the original text).
    """
    items = benchmark.select(
        F.col(item_id).cast("string").alias("id"), F.coalesce(item_text, F.lit("")).alias("text")
    ).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    kept = list(docs.columns if keep is None else keep)

    def searching(number: int):
        rows = [tuple(row) for row in items.where(block == number).collect()]
        sent = docs.sparkSession.sparkContext.broadcast(rows)

        def compute():
            windows = Windows(sent.value)

            def columns(texts: list[str], items=repeat(()), runs=repeat(())):
                found = [
                    scan(windows, t, i or (), r or ())
                    for t, i, r in zip(texts, items, runs, strict=False)
                ]
                spans = [original_spans(t, row[2]) for t, row in zip(texts, found, strict=True)]
                return [
                    [row[0] for row in found],
                    [sum(row[2][1::2]) - sum(row[2][::2]) for row in found],
                    [row[1] for row in found],
                    *([[span[i] for span in row] for row in spans] for i in range(2)),
                    [row[2] for row in found],
                ]

            return columns

        return compute

    fields = [
        ("n_words", "long"), ("n_hit", "long"), ("item_ids", "array<string>"),
        ("hit_starts", "array<long>"), ("hit_ends", "array<long>"), ("_hit_runs", "array<long>"),
    ]
    if blocks == 1:
        return with_computed(docs, text, fields, searching(0), kept).drop("_hit_runs")
    carried = docs.select(*(docs[c] for c in dict.fromkeys([*kept, text])))
    rows = materialize(carried.withColumn("_row", F.monotonically_increasing_id()))
    hits = [
        materialize(
            with_computed(rows, text, fields, searching(number), ["_row"])
            .where("n_hit > 0")
            .select("_row", "item_ids", "_hit_runs")
        )
        for number in range(1, blocks)
    ]
    earlier = reduce(DataFrame.unionAll, hits).groupBy("_row").agg(
        F.flatten(F.collect_list("item_ids")).alias("_items"),
        F.flatten(F.collect_list("_hit_runs")).alias("_runs"),
    )
    known = rows.join(broadcast_if_bounded(earlier), "_row", "left")
    return with_computed(known, text, fields, searching(0), kept, ["_items", "_runs"]).drop("_hit_runs")
