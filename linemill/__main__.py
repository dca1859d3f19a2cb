"""Run a file-to-file job: ``python -m linemill JOB INPUT OUTPUT``.

With spark-submit: ``spark-submit --py-files linemill.zip linemill/__main__.py JOB INPUT OUTPUT``.
Each job reads text files (a file, folder or glob) and writes sorted text lines to
OUTPUT, failing if OUTPUT exists. ``deidentify_records`` reads its 16-byte key
from the file named by ``--key-file``; the key never appears on the command line.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from linemill.plans import calls, listens, patents, patients, payroll, prose, temperatures, weather

JOBS = {
    "word_count": prose.run_word_count,
    "word_length_histogram": prose.run_word_length_histogram,
    "hot_cold_days": weather.run_hot_cold_days,
    "sub_patent_count": patents.run_sub_patent_count,
    "max_temperature": temperatures.run_max_temperature,
    "average_salary": payroll.run_average_salary,
    "unique_listeners": listens.run_unique_listeners,
    "heavy_callers": calls.run_heavy_callers,
    "deidentify_records": patients.run_deidentify_records,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linemill", description="Run a linemill job from text files to a text report.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--key-file", help="file holding the 16-byte key of deidentify_records")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"linemill-{args.job}").getOrCreate()
    if args.job == "deidentify_records":
        if not args.key_file:
            parser.error("deidentify_records needs --key-file")
        with open(args.key_file, "rb") as f:
            key = f.read().rstrip(b"\r\n")
        JOBS[args.job](spark, args.input, args.output, key)
    elif args.job == "unique_listeners":
        invalid = JOBS[args.job](spark, args.input, args.output)
        print(f"invalid_records\t{invalid.first().invalid_records}")
    else:
        JOBS[args.job](spark, args.input, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
