"""reelrank: ratings analytics and recommendation as Spark DataFrame jobs.

Modules:

- ``reelrank.schemas`` / ``reelrank.tables``: the five movie-rating tables and their declared types.
- ``reelrank.functions``: column expressions (strict time parsing, keyed hashing).
- ``reelrank.operators``: DataFrame-to-DataFrame operators (reports, checks, metrics, models).
- ``reelrank.sources``: delimited files, Avro, JDBC and catalog registration.
- ``reelrank.plans``: end-to-end jobs that read a folder of tables and return a DataFrame.
- ``reelrank.streaming``: Structured Streaming ingest and running aggregates.
"""

__version__ = "0.1.0"
