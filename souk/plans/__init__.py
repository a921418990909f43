"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Every function here has the signature `(spark, root) -> DataFrame`: it reads
the nine raw Parquet sources under `root`, builds the curated model lazily
and returns the job's result. Layer jobs also write versioned Parquet
layers under the session's shared checkpoint folder.
"""
