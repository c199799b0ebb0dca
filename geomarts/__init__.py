"""Geo-social analytics marts on Apache Spark.

The package turns a nested, geotagged event log of a social network
(messages, reactions, channel subscriptions) and a table of city centres
into analytical marts: user geo profiles, zone activity, and friend
recommendations, plus the reports, quality checks, incremental refreshes
and streaming jobs around them.

Layout:

* ``sources``   – readers for the event log and the city table, against declared schemas.
* ``functions`` – column expressions: great-circle distance, time parsing, local time.
* ``operators`` – reusable DataFrame -> DataFrame steps (normalisation, nearest zone,
  stays, counters, pair finding, graph algorithms, sketches).
* ``plans``     – the marts and reports, each a function of input DataFrames.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
