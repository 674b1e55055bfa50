"""galeforce: Spark-native enrichment and quality jobs for wind-turbine telemetry.

The package turns raw turbine readings and message feeds into enriched, analysable
records.  Every job is a ``DataFrame -> DataFrame`` transform (or a thin writer
around one) so that Catalyst can push filters into the Parquet scans, prune
columns, and choose join strategies at runtime.

Sub-packages:

* :mod:`galeforce.sources`   -- declared-schema table reads, message decoding, file and log scans
* :mod:`galeforce.functions` -- Column expressions: exact rounding, metrics, text rules, noise
* :mod:`galeforce.operators` -- dimension shaping, lookups, as-of joins, time-series checks, reports
* :mod:`galeforce.sinks`     -- table appends, partitioned JSON archives, dual and dead-letter sinks
* :mod:`galeforce.plans`     -- end-to-end exports and message enrichment built from the operators
* :mod:`galeforce.streaming` -- Structured Streaming ingest, enrichment and stateful step checks
* :mod:`galeforce.jobs`      -- named jobs that read a folder of tables and return a DataFrame
"""

__version__ = "0.1.0"
