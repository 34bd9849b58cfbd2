"""netlens: network-telemetry analytics on Spark.

Log normalisation and parsing, hourly anomaly detection, NDJSON document
ingest, SNMP walk decoding and metric alerting, written as DataFrame jobs
that scale with the data.  Each job takes the folder holding its input
tables (or ready DataFrames) and returns a DataFrame; writers live in
``netlens.sinks`` and continuous forms in ``netlens.streaming``.
"""

__version__ = "0.1.0"
