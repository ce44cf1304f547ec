"""Composed jobs: each query function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the landed tables as ``<name>.parquet``.  The functions only
build lazy plans; nothing is collected to the driver.
"""
