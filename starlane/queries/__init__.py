"""Report and job entry points, each taking a SparkSession and a directory of typed source tables.

The directory contains one `<table>.parquet` per source. Jobs write to a temporary directory under
`spark.checkpoint.dir` that is deleted when the application exits. To keep their output, call them
through `starlane.jobs` or `starlane.streaming` with your own output directories.

Each function with a deterministic result has a matching `..._SQL` constant containing a naive
reference implementation in DuckDB SQL. The tests compare the two results.
"""
