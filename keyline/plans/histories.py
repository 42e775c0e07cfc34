"""Jobs along the time lines of keys, members and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import timeline
from keyline.plans.tables import log, table


def keyed_table_history(spark: SparkSession, folder: str, name: str = "count_log") -> DataFrame:
    """Every value that a key of the topic has had, with the time span in which it held.

    Late records take their place in the past.  A null value deletes the key:
    it ends the span before it and has none of its own.
    """
    changes = log(spark, folder, name).select("key", "timestamp", "value", "partition", "offset")
    spans = timeline.history(changes, "key", "timestamp", "offset")
    return spans.where(F.col("value").isNotNull()).select(
        "key", "value", "partition", "offset", F.col("timestamp").alias("valid_from"), "valid_to"
    )


def reading_adherence_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Each count reading with the member's adherence record that was newest when the reading was taken."""
    facts = table(spark, folder, "adherence_facts").na.drop()
    take = ["transaction_id", "measure_code", "pdc_rate", "adherent_benefit_flag", "date_of_extract"]
    readings = table(spark, folder, "count_readings").select("reading_id", "member", "count", "read_at")
    return timeline.enrich_as_of(readings, facts.withColumnRenamed("member_id", "member"), "member", "read_at", "date_of_extract", take, ["transaction_id"])


def pageview_sessions(spark: SparkSession, folder: str, gap_minutes: float = 30) -> DataFrame:
    """Each user's page views grouped into visits that end after ``gap_minutes`` without a view."""
    visits = timeline.sessions(table(spark, folder, "page_views"), "userid", "viewtime", "pageid", int(gap_minutes * 60_000))
    return visits.select("userid", "session_start", "session_end", "views", "pages")


def reading_anomalies(spark: SparkSession, folder: str, window: int = 30, least: int = 10, factor: float = 10) -> DataFrame:
    """Count readings far outside what their member reported just before.

    A reading is judged by up to ``window`` readings before it, once there are
    ``least``: it is an anomaly if it lies more than ``factor`` times their
    usual distance from their median.
    """
    readings = table(spark, folder, "count_readings").where("member IS NOT NULL AND count IS NOT NULL")
    timed = readings.select("reading_id", "member", "read_at", "count", F.unix_micros("read_at").alias("_us"))
    known = timeline.values_before(timed, "count", "_before", "member", "_us", ["_us", "reading_id"], window).where(F.size("_before") >= least)
    # One-row generators keep the median from being worked out again for each value, and both from running again in the filter.
    once = lambda value, name: F.inline(F.array(F.struct(value.alias(name))))
    judged = known.select("*", once(timeline.median("_before"), "median"))
    distances = F.transform("_before", lambda x: F.abs(x - F.col("median")))
    judged = judged.select("*", once(timeline.median(distances), "spread"))
    return judged.where(F.abs(F.col("count") - F.col("median")) > factor * F.col("spread")).select("reading_id", "member", "read_at", "count", "median", "spread")
