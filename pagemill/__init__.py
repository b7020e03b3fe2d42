"""pagemill: turn captured answers of a paginated image-search API into datasets.

The package re-expresses an image-search ingestion job as Spark DataFrame
operators.  Answers of the search API and image downloads arrive as captured
tables; the operators classify them, plan and sample result pages, flatten
and parse hits into typed records, point every record at its stored object,
attach downloaded bytes, and write Parquet records plus one object per image.

Layout:

* ``pagemill.functions``  column rules (outcomes, JSON hit rules, URLs, bytes)
* ``pagemill.sources``    table readers with declared schemas, HTTP fetching
* ``pagemill.operators``  DataFrame -> DataFrame operators
* ``pagemill.sinks``      record and object writers
* ``pagemill.plans``      jobs that read a folder of tables and run operators
* ``pagemill.streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
