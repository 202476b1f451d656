"""Run one analysis or job from the command line.

    spark-submit --py-files punchcard.zip punchcard/__main__.py customer_spend \\
        --tables /data/loyalty --output /data/marts/customer_spend

With ``--output`` the result is published there as a versioned table (readers
see the previous or the new version, never a mix); without it a sample of
rows is printed. ``--list`` prints the available names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from punchcard import reports
from punchcard.sources.versioned import VersionedTable


def available() -> list[str]:
    """Names of every analysis and job that runs over a tables folder."""
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="punchcard", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="analysis or job to run")
    parser.add_argument("--tables", help="folder holding purchases, menu, members, member_updates")
    parser.add_argument("--output", help="folder to publish the result to as a versioned table")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the available names")
    args = parser.parse_args(argv)

    names = available()
    if args.list or not args.name:
        print("\n".join(names))
        return 0
    if args.name not in names or not args.tables:
        parser.error(f"need one of the listed names and --tables (see --list): {args.name!r}")

    spark = SparkSession.builder.appName(f"punchcard {args.name}").getOrCreate()
    result = getattr(reports, args.name)(spark, args.tables)
    if args.output:
        version = VersionedTable(spark, args.output).replace(result)
        print(f"published {args.name} version {version.version} to {args.output}")
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
