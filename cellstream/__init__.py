"""cellstream: event-stream analytics for call records, logins, text and grid messages on Spark.

Every operator is a plain function from DataFrame to DataFrame.  Batch and streaming inputs share
the same column expressions; the modules are

* ``sources``   - typed readers for the call, login, text, broker and grid tables
* ``functions`` - column expressions (tokenising, parsing, time formatting, window arithmetic)
* ``operators`` - aggregates, windows with watermarks, running values, joins, patterns, UDF hooks
* ``plans``     - complete jobs over a folder of tables, one function per job
* ``streaming`` - Structured Streaming jobs, idempotent sinks and keyed-state processors
"""

__version__ = "0.1.0"
