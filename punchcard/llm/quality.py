"""Quality rules whose cutoffs come with a guarantee.

Each rule measures one fault of a text (symbols per word, share of capitals,
repeated passages, ...). The limits of all rules rise together, level by level, in the
fixed proportions of ``PACES``, so one number says how faulty a document is: the lowest
level whose limits it keeps. Documents above the cutoff of their language are rejected.

Cutoffs are chosen on labelled documents, per stratum (a language). Going down from the
most lenient cutoff, one is safe as long as an exact binomial test on the
labelled good documents rules out that more than ``max_risk`` of all good ones
lie above it. Testing in this fixed order needs no correction for the number
of cutoffs; the strata share the error budget ``delta`` (Bonferroni), so with
probability ``1 - delta`` every chosen cutoff keeps its promise. Of the safe cutoffs the
one with the least cost on the labels is taken, a rejected good document costing as much
as ten bad ones kept; the most lenient if several tie.

A stratum with too few labelled good documents to prove anything gets no cutoff and
loses no document to the rules; it takes no share of the error budget either.

Words are runs of anything but ASCII white space. A null text has no words.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.llm.batches import with_computed
from punchcard.operators.lineage import materialize
from punchcard.operators.relations import broadcast_if_bounded

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_capitals",
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Every rule is a fault between 0 (none) and 1, cut into this many steps.
STEPS = 100
GOOD_COST = 10
RULES = {
    "symbols": lambda: F.try_divide("n_symbols", "n_words"),
    "capitals": lambda: F.try_divide("n_capitals", "word_chars"),
    "repeated_words": lambda: F.try_divide("n_repeat_words", "n_words"),
    "repeated_lines": lambda: F.try_divide("n_dup_lines", "n_lines"),
    "few_distinct_words": lambda: 1 - F.try_divide("n_distinct_words", "n_words"),
}
# Steps by which the limits of the rules rise from one level to the next. The tenth level has the usual
# limits of hand-made filters: a symbol in ten words, three tenths of repeated lines.
PACES = {
    "symbols": 1, "capitals": 3, "repeated_words": 3, "repeated_lines": 3, "few_distinct_words": 7,
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, upto = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, upto)
            upto = at + 3
    return covered


def text_counts(text: str) -> tuple[int, ...]:
    """The counts behind the rules, in the order of ``COUNTS``."""
    raw = text.encode("utf-8")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        sum(map(str.isupper, text)) if not text.islower() else 0,
    )


def measure(docs: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """Add the counts of every whole text as long columns."""

    def compute():
        return lambda texts: list(zip(*map(text_counts, texts), strict=True))

    return with_computed(docs, text, [(name, "long") for name in COUNTS], compute, keep)


def base_failed() -> Column:
    """Whether a measured document is too short or more than half repetition."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def faults() -> Column:
    """An array of (rule, step): how strongly a measured document breaks each rule."""
    return F.array(
        *(
            F.struct(
                F.lit(rule).alias("rule"),
                F.ceil(F.least(F.lit(1.0), F.coalesce(fault(), F.lit(0.0))) * STEPS)
                .cast("int")
                .alias("step"),
            )
            for rule, fault in RULES.items()
        )
    )


def fault_levels() -> Column:
    """An array of (rule, level): the lowest level at which a document keeps each rule."""
    paces = F.create_map(*(F.lit(x) for pair in PACES.items() for x in pair))
    return F.transform(
        faults(),
        lambda f: F.struct(f["rule"], F.ceil(f["step"] / paces[f["rule"]]).cast("int").alias("level")),
    )


def provable(n: int, risk: float, error: float) -> bool:
    """Whether ``n`` trials without a failure rule out a failure rate above ``risk``."""
    return n * math.log1p(-risk) <= math.log(error)


def tolerated(n: int, risk: float, error: float) -> int:
    """The most failures among ``n`` that still rule out a failure rate above ``risk``.

    The largest k with P(Binomial(n, risk) <= k) <= error, or -1 if even no
    failure at all proves nothing.
    """
    total, k, log_odds = 0.0, -1, math.log(risk) - math.log1p(-risk)
    log_p = n * math.log1p(-risk)
    while k < n:
        total += math.exp(log_p)
        if total > error:
            break
        k += 1
        log_p += math.log((n - k) / (k + 1)) + log_odds if k < n else 0.0
    return k


def best_cutoff(levels: pd.DataFrame, risk: float, error: float) -> int | None:
    """The safe cutoff of least cost, from counts of ``good`` and ``bad`` documents per ``level``."""
    good, bad = (dict(zip(levels["level"], levels[c], strict=True)) for c in ("good", "bad"))
    allowed = tolerated(sum(good.values()), risk, error)
    chosen, least_cost, lost, caught = None, 0, 0, 0
    for cutoff in range(STEPS - 1, -1, -1):
        lost += good.get(cutoff + 1, 0)
        caught += bad.get(cutoff + 1, 0)
        if lost > allowed:
            break
        cost = GOOD_COST * lost - caught
        if cost < least_cost:
            chosen, least_cost = cutoff, cost
    return chosen


def learn_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    stratum: str = "lang",
    max_risk: float = 0.02,
    delta: float = 0.05,
) -> DataFrame:
    """The chosen cutoffs: one row (``stratum``, ``cutoff``) per stratum that has one.

    ``measured`` comes from :func:`measure`; ``labels`` has ``doc_id`` and
    ``quality``, 1 for good documents (a document labelled more than once is
    good if any label says so). Every labelled document that passes the base
    rules counts; Spark reduces them to one row per stratum and level.
    A null stratum is one of its own. Without labels the result is empty.
    """
    good = labels.where(F.col("quality").isNotNull()).groupBy(doc_id).agg(
        (F.max("quality") == 1).alias("good")
    )
    histogram = materialize(
        measured.where(~base_failed())
        .select(
            doc_id,
            F.coalesce(F.col(stratum), F.lit("")).alias("stratum"),
            F.array_max(F.transform(fault_levels(), lambda f: f["level"])).alias("level"),
        )
        .join(good, doc_id)
        .groupBy("stratum", "level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    sizes = [n for _, n in histogram.groupBy("stratum").agg(F.sum("good")).collect()]
    tests = next(m for m in count(1) if sum(provable(n, max_risk, delta / m) for n in sizes) <= m)

    def choose(found: pd.DataFrame) -> pd.DataFrame:
        cutoff = best_cutoff(found, max_risk, delta / tests)
        rows = [] if cutoff is None else [(found["stratum"].iloc[0], cutoff)]
        return pd.DataFrame(rows, columns=["stratum", "cutoff"])

    return histogram.groupBy("stratum").applyInPandas(choose, "stratum string, cutoff int")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Decide for every measured document whether to keep it.

    Adds ``base_failed`` (too short, or more than half of it repeated),
    ``broken_rules`` and ``kept``, false if either speaks against the document.
    """
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoff").alias("_cutoff"))
    above = F.filter(fault_levels(), lambda f: f["level"] > F.col("_cutoff"))
    return (
        measured.join(
            broadcast_if_bounded(limits),
            F.coalesce(F.col(stratum), F.lit("")) == F.col("_stratum"),
            "left",
        )
        .withColumn("base_failed", base_failed())
        .withColumn("broken_rules", F.coalesce(F.transform(above, lambda f: f["rule"]), F.array()))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop("_stratum", "_cutoff")
    )
