"""wattlake: a Spark-native warehouse and report library for power-plant statistics.

Raw monthly generator and production feeds (saved API response pages), the
lookup lists the API serves, a plant atlas and a fuel taxonomy are turned
into typed DataFrames: lookup dimensions, plants and counties, generators,
status intervals and monthly production facts.  Reports, repairs and
data-quality audits are plain DataFrame functions on top of them.

Sub-packages:

* ``sources``   readers for the raw tables and the Parquet warehouse
* ``functions`` column expressions shared by every step (months, measures,
                 name matching, first/last-row aggregation)
* ``operators`` loads, repairs and audits
* ``plans``     reports and end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
