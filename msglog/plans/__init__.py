"""Batch jobs over the archived message log and the consumers' bookkeeping tables.

Each job is a function ``job(spark, folder, **params)`` that reads its tables
from ``folder`` (one ``<name>.parquet`` per table) and returns a DataFrame.
The DuckDB SQL constants beside a job state the same result independently; the
test suite compares the two.
"""
