"""linemill: batch and streaming jobs over raw text lines, built on Spark DataFrames.

The package turns headerless text files (plain prose, delimited records, fixed-width
readings, whitespace-separated pairs) into typed tables, separates malformed lines,
and runs grouped counts, sums, extremes, means, distinct counts and column
encryption over them. Every step is a built-in Spark expression, so the same plan
runs on a laptop and on a cluster.

Layout:
    sources    readers for line tables and text files, field splitters, sinks
    functions  column expressions: tokenizers, strict number and time parsing,
               Java-compatible float text, AES pseudonymisation
    operators  DataFrame-to-DataFrame building blocks (filters, aggregates, ...)
    plans      the ready-made jobs and the queries derived from them
    streaming  incremental versions of the jobs for files that keep arriving
"""

__version__ = "0.1.0"
