"""keyline: keyed record-log analytics on Spark.

Record logs are tables (or streams) of envelope rows -- key, value, topic,
partition, offset, timestamp, timestampType -- the schema Spark's Kafka source
produces.  The library decodes their payloads (UTF-8 text, JSON counts,
8-byte longs, framed Avro), tokenizes and counts text, keeps keyed and overall
running totals, folds changelogs, takes record-time snapshots of keyed state,
audits logs and consumer positions, and publishes tables back as keyed
records.  Every job is a DataFrame-to-DataFrame function, so the same operators
serve batch reads and Structured Streaming.
"""

__version__ = "0.1.0"


def _ship_with_udfs() -> None:
    """Pickle this package's functions by value, so executors need not install it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_udfs()
