"""Composed jobs: the star schema build, ingest and load runs, and the
``(spark, data_dir)`` entry points that read a data folder and return a
result DataFrame."""
