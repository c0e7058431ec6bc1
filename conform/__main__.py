"""Command line: ``python -m conform CSV_PATH SPEC_PATH OUT_PATH [--overwrite]``.

Reads a headered CSV file, drops rows with blank cells, maps the columns by
the JSON spec, profiles every output column and writes the JSON report into
the folder ``OUT_PATH``. A bad spec or header exits with status 2 before
any data is read, and nothing is written. Submit it with ``spark-submit``
to run on a cluster; the session's settings come from the submitter.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from conform.plans.pipeline import run_pipeline
from conform.plans.spec import SpecError
from conform.sources.csv_files import HeaderError


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="conform", description=__doc__.splitlines()[0])
    parser.add_argument("csv_path")
    parser.add_argument("spec_path")
    parser.add_argument("out_path")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing report")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("conform").getOrCreate()
    try:
        run_pipeline(spark, args.csv_path, args.spec_path, args.out_path, overwrite=args.overwrite)
    except (SpecError, HeaderError) as exc:
        print(f"conform: {exc}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
