"""Command line entry point for ``spark-submit``: count k-mers of FASTA files.

    spark-submit seqtally/cli.py INPUT [INPUT ...] --output PATH
        [--k 5] [--counting-type non-canonical|canonical|both]
        [--scope continuous|record] [--clean] [--table] [--overwrite]

Without ``--table`` the result is the one-file sorted, timed text report;
with it, a Parquet count table (for large k).  The session comes from the
cluster's configuration; nothing here sets a master.
"""

from __future__ import annotations

import argparse
import os
import sys


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="seqtally", description="Exact k-mer counts of FASTA files.")
    p.add_argument("inputs", nargs="+", help="FASTA files or folders, plain or gzip, any Hadoop file system")
    p.add_argument("--output", required=True, help="report folder (one text file) or table path")
    p.add_argument("--k", type=int, default=5)
    p.add_argument("--counting-type", default="non-canonical", choices=["non-canonical", "canonical", "both"])
    p.add_argument("--scope", default="continuous", choices=["continuous", "record"])
    p.add_argument("--clean", action="store_true", help="strict cleaning before bases are formed")
    p.add_argument("--table", action="store_true", help="write a Parquet count table instead of the report")
    p.add_argument("--overwrite", action="store_true", help="replace an existing table (tables only)")
    args = p.parse_args(argv)
    if args.k < 1:
        p.error("--k must be at least 1")
    return args


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    from seqtally.plans import jobs

    args = parse(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("seqtally").getOrCreate()
    if args.table:
        jobs.fasta_to_count_table(
            spark, args.inputs, args.output, args.k, args.counting_type, args.scope, args.clean, args.overwrite
        )
    else:
        jobs.fasta_to_report(spark, args.inputs, args.output, args.k, args.counting_type, args.scope, args.clean)
    return 0


if __name__ == "__main__":
    # Started as a script, only its own folder is on the path.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    sys.exit(main())
