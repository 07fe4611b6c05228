"""meteolake: weather forecast ingestion and analytics on Spark.

Forecast documents (one nested JSON body per place and fetch) are unnested
into hourly and daily records, carried as JSON messages over topics, and
curated into typed, day-partitioned tables. The same DataFrame transforms
serve batch jobs and Structured Streaming queries; analytics over the curated
tables are plain DataFrame plans that Catalyst optimises.

Sub-packages:

* ``functions``  column expressions (parsing, formatting, ids, geodesy)
* ``sources``    table readers, request building, fetching, topic frames
* ``operators``  DataFrame -> DataFrame transforms
* ``sinks``      table creation and idempotent writes
* ``streaming``  Structured Streaming feeds and stateful operators
* ``plans``      named jobs taking ``(spark, data_dir)``
"""

__all__ = ["feeds"]
