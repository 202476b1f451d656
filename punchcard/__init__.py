"""Loyalty analytics on Spark: purchases, menu and members in, spend, visits, points and ledgers out.

Packages:

- ``punchcard.sources``: reading the input tables with declared schemas, and
  versioned tables that are replaced, appended to or merged atomically.
- ``punchcard.functions``: column expressions (points, flags, dates, code checks).
- ``punchcard.operators``: shared relational steps (pricing, compacted purchase
  lines, top rows per group, bounded broadcasts, connected components, checkpoints).
- ``punchcard.plans``: the analyses and jobs as DataFrame transformations.
- ``punchcard.streaming``: Structured Streaming versions of the jobs.
- ``punchcard.reports``: every analysis and job as ``(spark, tables_folder) -> DataFrame``.
"""

__version__ = "0.1.0"
