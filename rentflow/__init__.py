"""rentflow: rental-listing analytics on Spark DataFrames and Structured Streaming.

Packages:

* ``functions`` - column expressions (comma split, number literals, city keys, UTC time buckets,
  great-circle distance).
* ``sources``   - readers for the tables, raw text lines, topic logs and the keyed store.
* ``sinks``     - writers for text pairs, JSON documents, keyed-store cells and topic logs.
* ``operators`` - DataFrame-to-DataFrame transformations (parsing, aggregates, change tracking, ...).
* ``streaming`` - Structured Streaming jobs built from the same operators.
* ``plans``     - ready-to-run jobs over a folder of tables, one function per report or job.
"""

__version__ = "0.1.0"
