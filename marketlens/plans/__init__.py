"""Ready-to-run queries and jobs, with one package per domain.

Each takes a SparkSession and the raw data directory, and returns a DataFrame. Those that write
output also accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
