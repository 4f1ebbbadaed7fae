"""The jobs: each module holds one family of reports.

Functions named after a report take DataFrames and return a DataFrame.
Functions ending in ``_job`` take a SparkSession and the folder holding the
tables (``<folder>/<table>.parquet``) and run the report over those tables
with its standard parameters.
"""
