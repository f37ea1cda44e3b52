"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables in the standard layout.

Queries that publish tables write them to a new directory under ``spark.checkpoint.dir``; the jobs in
``walletlens.plans`` and ``walletlens.streaming`` accept an explicit output directory. Each module has a
companion ``*_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
