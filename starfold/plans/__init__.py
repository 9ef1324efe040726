"""Batch jobs and reports. Each takes a SparkSession and a data directory, and returns its main result.

Jobs that write tables also take an ``output_dir``; see `starfold.sources.storage.TableStore`.
Where a result can be expressed in plain SQL, the sibling module ``<name>_sql`` holds the reference query.
"""
