"""The jobs: each takes DataFrames, and a ``*_job(spark, root)`` twin reads the tables under ``root``."""
