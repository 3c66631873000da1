"""starweave: messy claim extracts in, dimensional warehouse out, on Spark.

The library is a set of DataFrame -> DataFrame functions:

* ``starweave.functions``  column expressions: missing markers, lenient and strict
  dates, amounts, header and accent cleaning.
* ``starweave.sources``    readers and writers: Parquet extract tables, delivered CSV
  text, spreadsheet cells, CSV folders, Parquet or JDBC warehouses.
* ``starweave.operators``  set-based building blocks: staging, insert-only dimensions
  with stable surrogate ids, fact resolution, duplicate handling.
* ``starweave.plans``      complete jobs: warehouse loads and the reports built on
  the claim extracts.
* ``starweave.streaming``  the same loads and checks as Structured Streaming jobs.
"""

__version__ = "0.1.0"
