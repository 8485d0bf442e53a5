"""Quarterly bank call-report panels on Spark.

The package turns release archives of call reports (zipped, multi-part CSV
files) into a checked Parquet panel with one row per bank per quarter, and runs
the panel analyses on it: industry totals, deposit concentration, ownership
changes, guarded appends and period-label handling.

Layout:

* ``functions`` – column expressions (quarter dates, holder ids, CSV fields).
* ``sources``   – readers for the release listings, release lines and tables.
* ``operators`` – DataFrame-in, DataFrame-out building blocks.
* ``plans``     – end-to-end jobs built from the operators.
* ``streaming`` – Structured Streaming versions of the jobs.
"""

KEY = ("CALLYMD", "CERT")
