"""Jobs over framed Avro logs and the typed tables published as Avro."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import avro, avro_body, binary
from keyline.functions.pseudonyms import pseudonym
from keyline.operators import avro_records, prefix, records
from keyline.operators.joins import sized_broadcast
from keyline.operators.quarantine import set_aside
from keyline.plans.tables import log, table
from keyline.session import materialize, run_folder
from keyline.sources import topics
from keyline.sources.envelope import ENVELOPE_COLUMNS, dedupe_positions, key_text, read_log
from keyline.sources.registry import fingerprint_table, load_registry

AVRO_LOG = "avro_log"
COUNT_SCHEMA_ID = 1
ADHERENCE_SCHEMA_ID = 2

ADHERENCE_COLUMNS = [
    "member_id", "transaction_id", "measure_code", "measure_description", "ndc_code",
    "date_of_extract", "pdc_numerator", "adherent_benefit_flag", "pdc_rate", "refills_used",
    "event_id", "contributor_entity", "dataset_name",
]


def registry(spark: SparkSession, folder: str):
    return load_registry(table(spark, folder, "avro_schemas"))


def _avro_records(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    df = log(spark, folder, AVRO_LOG, topic).where(F.col("value").isNotNull())
    df = df.select("topic", "partition", "offset", "key", key_text("key").alias("key_text"), "value")
    return dedupe_positions(df)


def _fail_or_keep(df: DataFrame, on_error: str, what: str) -> DataFrame:
    if on_error == "fail":
        return df.withColumn(
            "error",
            F.when(F.col("error").isNotNull(), F.raise_error(F.concat(F.lit(f"{what} at offset "), F.col("offset").cast("string"), F.lit(": "), F.col("error")))),
        )
    return df


def avro_ingest(spark: SparkSession, folder: str, topic: str = "counts-avro", schema_id: int = COUNT_SCHEMA_ID, on_error: str = "report", path: str | None = None) -> DataFrame:
    """Framed records of one expected schema id; any other frame is rejected.

    ``on_error="fail"`` fails the job instead; ``"quarantine"`` also writes the
    table to ``path``, rejected frames apart.
    """
    reg = registry(spark, folder)
    df = avro_records.decode(_avro_records(spark, folder, topic), reg, reg[schema_id], "registry_id", {schema_id})
    df = _fail_or_keep(df, on_error, "rejected frame")
    if on_error == "quarantine":
        df = set_aside(df, F.col("error").isNotNull(), path or run_folder(spark, "avro_ingest"))
    return df.select(
        "partition", "offset", F.col("key_text").alias("key"), "count",
        F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
    )


def avro_schema_evolution(spark: SparkSession, folder: str, topic: str = "counts-avro", reader_id: int = COUNT_SCHEMA_ID) -> DataFrame:
    """Records of any registered writer version read into the reader's version, fields matched by name."""
    reg = registry(spark, folder)
    df = avro_records.decode(_avro_records(spark, folder, topic), reg, reg[reader_id], "registry_id")
    ok = F.col("error").isNull()
    return df.select(
        "partition", "offset", F.when(ok, F.col("writer_id")).alias("writer_id"), "count",
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
    )


def avro_single_object_ingest(spark: SparkSession, folder: str, topic: str = "counts-single", reader_id: int = COUNT_SCHEMA_ID) -> DataFrame:
    """Single-object records, each writer schema found by its fingerprint."""
    reg = registry(spark, folder)
    df = avro_records.decode(_avro_records(spark, folder, topic), reg, reg[reader_id], "single_object")
    ok = F.col("error").isNull()
    return df.select(
        "partition", "offset", F.col("key_text").alias("key"), F.when(ok, F.col("writer_id")).alias("writer_id"),
        "count", F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
    )


def decoded_avro_counts(spark: SparkSession, folder: str, topic: str, framing: str) -> DataFrame:
    """Count records of a framed topic decoded with the count reader schema, plus their errors."""
    reg = registry(spark, folder)
    return avro_records.decode(_avro_records(spark, folder, topic), reg, reg[COUNT_SCHEMA_ID], framing)


def avro_running_total(spark: SparkSession, folder: str, topic: str = "counts-avro", width: int = prefix.DEFAULT_WIDTH) -> DataFrame:
    """Decoded count records in (partition, offset) order with the total over all keys so far.

    Invalid frames are written to a quarantine table with raw bytes and a reason.
    """
    df = materialize(decoded_avro_counts(spark, folder, topic, "registry_id"))
    quarantine = run_folder(spark, "avro_quarantine")
    df.where(F.col("error").isNotNull()).select("topic", "partition", "offset", "key", "value", F.col("error").alias("reason")).write.parquet(quarantine)
    good = df.where(F.col("error").isNull()).select(F.col("key_text").alias("key"), "partition", "offset", "count", "writer_id")
    out = prefix.running(good, "count", "total", [], ["partition", "offset"], "offset", "sum", True, width)
    return out.select("key", "partition", "offset", "count", "writer_id", "total")


def _adherence_names(schema) -> dict[str, str]:
    return {f.name: avro_records.snake_case(f.name) for f in schema.fields}


def adherence_mixed_ingest(spark: SparkSession, folder: str, topic: str = "adherence-in") -> DataFrame:
    """Decode a topic mixing adherence records (id 2) and count records (id 1), each by its writer schema.

    Count records go to their own table, invalid frames to a quarantine with a
    reason, and every decoded adherence record is also rendered as JSON text.
    Returns the adherence table.
    """
    reg = registry(spark, folder)
    src = _avro_records(spark, folder, topic).withColumn("_sid", avro_records.registry_id(F.col("value")))
    adherence_schema = reg[ADHERENCE_SCHEMA_ID]
    names = _adherence_names(adherence_schema)
    adh = materialize(avro_records.decode(src.where(F.col("_sid") == ADHERENCE_SCHEMA_ID), reg, adherence_schema, "registry_id", {ADHERENCE_SCHEMA_ID}, names))
    cnt = materialize(avro_records.decode(src.where(F.col("_sid") == COUNT_SCHEMA_ID), reg, reg[COUNT_SCHEMA_ID], "registry_id", {COUNT_SCHEMA_ID}))
    other = src.where(F.col("_sid").isNull() | ~F.col("_sid").isin(ADHERENCE_SCHEMA_ID, COUNT_SCHEMA_ID)).withColumn(
        "error", F.when(F.col("_sid").isNull(), F.lit("bad header")).otherwise(F.lit("unknown or unexpected schema id"))
    )
    base = run_folder(spark, "adherence_mixed_ingest")
    q_cols = ["topic", "partition", "offset", "key", "value", F.col("error").alias("reason")]
    adh.where(F.col("error").isNotNull()).select(*q_cols).unionByName(
        cnt.where(F.col("error").isNotNull()).select(*q_cols)
    ).unionByName(other.select(*q_cols)).write.parquet(f"{base}/quarantine")
    cnt.where(F.col("error").isNull()).select("partition", "offset", F.col("key_text").alias("key"), "count").write.parquet(f"{base}/counts")
    good = adh.where(F.col("error").isNull()).select("partition", "offset", F.col("key_text").alias("key"), *ADHERENCE_COLUMNS)
    good.select(F.to_json(F.struct("partition", "offset", "key", *ADHERENCE_COLUMNS)).alias("value")).write.text(f"{base}/rendered")
    return good


def adherence_measure_report(spark: SparkSession, folder: str, topic: str = "adherence-in") -> DataFrame:
    """Per quality measure, how many members take their medication as prescribed, each judged by their newest record."""
    reg = registry(spark, folder)
    schema = reg[ADHERENCE_SCHEMA_ID]
    df = avro_records.decode(_avro_records(spark, folder, topic), reg, schema, "registry_id", {ADHERENCE_SCHEMA_ID}, _adherence_names(schema))
    newest = df.where(F.col("error").isNull()).groupBy("measure_code", "member_id").agg(
        F.max(F.struct("date_of_extract", "partition", "offset", "adherent_benefit_flag", "pdc_rate")).alias("last")
    )
    return newest.groupBy("measure_code").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("last.adherent_benefit_flag").alias("adherent"),
        (F.count_if("last.adherent_benefit_flag") / F.count(F.lit(1))).alias("adherent_rate"), F.avg("last.pdc_rate").alias("mean_pdc_rate"),
    )


def json_topic_to_avro(spark: SparkSession, folder: str, topic: str = "counts-avro", path: str | None = None) -> DataFrame:
    """The JSON count topic as framed Avro records of the count schema, keys, positions and times kept.

    Empty values become null values, so deletions survive.  Values that don't
    decode, and null counts, which the schema forbids, go to
    ``<path>/quarantine`` with a reason; the rest to ``<path>/topic``.
    """
    path = path or run_folder(spark, "json_topic_to_avro")
    schema = registry(spark, folder)[COUNT_SCHEMA_ID]
    df = materialize(records.count_records(log(spark, folder, "count_log"), with_time=True))
    reason = F.coalesce("reason", F.when((F.col("status") == "ok") & F.col("count").isNull(), F.lit("null_count")))
    df.withColumn("reason", reason).where("reason IS NOT NULL").select(
        "key", "value", "topic", "partition", "offset", "timestamp", "reason"
    ).write.parquet(f"{path}/quarantine")
    framed = avro_records.encode_framed(COUNT_SCHEMA_ID, schema, {"count": F.col("count")})
    good = df.where(reason.isNull()).withColumns({"value": F.when(F.col("count").isNotNull(), framed), "topic": F.lit(topic), "timestampType": F.lit(0)})
    good.select(*ENVELOPE_COLUMNS).write.parquet(f"{path}/topic")
    return read_log(spark, f"{path}/topic").select("key", "value", "partition", "offset", "timestamp")


def topic_pseudonymize(spark: SparkSession, folder: str, secret: str = "example-secret", path: str | None = None) -> DataFrame:
    """The count and Avro topics with member handles replaced by keyed pseudonyms, in keys and adherence records.

    Equal handles get equal pseudonyms everywhere, so the topics can still be
    joined by member.  A value of the mixed adherence topic that is neither a
    sound adherence record nor a sound count record may hide a handle: such
    records go to ``<path>/quarantine`` with a reason, the others to
    ``<path>/topics``.
    """
    path = path or run_folder(spark, "topic_pseudonymize")
    reg = registry(spark, folder)
    if reg[ADHERENCE_SCHEMA_ID].fields[0].name != "memberId":
        raise ValueError("the member has to be the first field of an adherence record")
    logs = dedupe_positions(log(spark, folder, "count_log").unionByName(log(spark, folder, AVRO_LOG)))
    named = logs.withColumn("key", pseudonym(F.col("key"), secret).cast("binary"))
    mixed = F.coalesce((F.col("topic") == "adherence-in") & F.col("value").isNotNull(), F.lit(False))
    open_values = named.where(mixed)
    is_count = F.coalesce(avro_records.registry_id(F.col("value")) == COUNT_SCHEMA_ID, F.lit(False))
    read = [
        avro_records.decode(part, reg, reg[i], "registry_id", {i}).select(*ENVELOPE_COLUMNS, "error", member.alias("_member"))
        for part, i, member in (
            (open_values.where(~is_count), ADHERENCE_SCHEMA_ID, F.col("memberId")),
            (open_values.where(is_count), COUNT_SCHEMA_ID, F.lit(None).cast("string")),
        )
    ]
    checked = materialize(read[0].unionByName(read[1]))
    checked.where("error IS NOT NULL").select(*ENVELOPE_COLUMNS, F.col("error").alias("reason")).write.parquet(f"{path}/quarantine")
    hidden = avro_body.with_first_text(F.col("value"), 5, pseudonym(F.col("_member"), secret))
    sound = checked.where("error IS NULL").withColumn("value", F.when(F.col("_member").isNotNull(), hidden).otherwise(F.col("value")))
    released = sound.select(*ENVELOPE_COLUMNS).unionByName(named.where(~mixed).select(*ENVELOPE_COLUMNS))
    released.write.parquet(f"{path}/topics")
    return read_log(spark, f"{path}/topics").select("topic", "partition", "offset", "timestamp", "key", "value")


def schema_id_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, frame kind and writer reference: records, and whether the registry knows the reference."""
    reg = registry(spark, folder)
    df = dedupe_positions(log(spark, folder, AVRO_LOG).where(F.col("value").isNotNull()).select("topic", "partition", "offset", "value"))
    refs = df.select("topic", avro_records.frame_kind(F.col("value")).alias("frame"), avro_records.writer_ref(F.col("value")).alias("writer_ref"))
    counted = refs.groupBy("topic", "frame", "writer_ref").agg(F.count(F.lit(1)).alias("records"))
    ids = table(spark, folder, "avro_schemas").select(F.lit("registry_id").alias("frame"), F.col("schema_id").cast("string").alias("writer_ref"))
    fps = fingerprint_table(spark, reg).select(F.lit("single_object").alias("frame"), F.col("fingerprint").alias("writer_ref"))
    known = sized_broadcast(ids.unionByName(fps).distinct().withColumn("known", F.lit(True)))
    return counted.join(known, ["frame", "writer_ref"], "left").select(
        "topic", "frame", "writer_ref", "records", F.coalesce("known", F.lit(False)).alias("known")
    )


def sum_by_key_all_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, counts summed over the JSON topic and the Avro topics, each decoded in its own format."""
    reg = registry(spark, folder)
    json_counts = records.kept_counts(log(spark, folder, "count_log")).select("key_text", "count")
    framed = _avro_records(spark, folder, None).where(F.col("topic").isin("counts-avro", "counts-single", "adherence-in"))
    framed = framed.where(F.col("key").isNotNull())
    decoded = avro_records.decode(framed, reg, reg[COUNT_SCHEMA_ID], "auto")
    avro_counts = decoded.where(F.col("error").isNull() & F.col("count").isNotNull()).select("key_text", "count")
    return records.sum_by_key(json_counts.unionByName(avro_counts))


# ----------------------------------------------------------------------------
# Publishing typed tables as Avro.


def validate_required_fields(spark: SparkSession, folder: str, on_error: str = "report", path: str | None = None) -> DataFrame:
    """Adherence rows with the names of their null required fields (table column order).

    ``on_error="fail"`` raises on the first violating row; ``"quarantine"`` also
    writes the table to ``path``, violating rows apart.
    """
    df = table(spark, folder, "adherence_facts").select(*ADHERENCE_COLUMNS)
    out = df.withColumn("violations", avro_records.required_violations(ADHERENCE_COLUMNS))
    if on_error == "fail":
        out = out.withColumn(
            "violations",
            F.when(F.size("violations") > 0, F.raise_error(F.concat(F.lit("required fields are null: "), F.array_join("violations", ", ")))).otherwise(F.col("violations")),
        )
    if on_error == "quarantine":
        return set_aside(out, F.size("violations") > 0, path or run_folder(spark, "adherence_facts")).drop("quarantined")
    return out


def _count_publish_rows(spark: SparkSession, folder: str, framing: str) -> tuple[DataFrame, DataFrame]:
    reg = registry(spark, folder)
    schema = reg[COUNT_SCHEMA_ID]
    readings = table(spark, folder, "count_readings")
    body = avro.encode_record(schema, {"count": F.col("count")})
    frame = avro.registry_frame(COUNT_SCHEMA_ID, body) if framing == "registry_id" else avro.single_object_frame(schema, body)
    good = readings.where(F.col("count").isNotNull()).select(
        "reading_id", F.col("member").cast("binary").alias("key"), frame.alias("value"), "read_at"
    )
    bad = readings.where(F.col("count").isNull()).withColumn("violations", F.array(F.lit("count")))
    return good, bad


def avro_count_publish(spark: SparkSession, folder: str, topic: str = "counts-avro", partitions: int = 6) -> DataFrame:
    """Count readings as registry-framed Avro records keyed by member, published and audited.

    Readings with a null count violate the schema and go to a quarantine.
    """
    good, bad = _count_publish_rows(spark, folder, "registry_id")
    base = run_folder(spark, "avro_count_publish")
    bad.write.parquet(f"{base}/quarantine")
    published = topics.publish(
        spark, good.withColumn("read_at_us", F.unix_micros("read_at")), f"{base}/topic", topic, partitions,
        ["read_at_us", "reading_id"], spread="reading_id", timestamp=F.col("read_at"), bucket_on="read_at_us",
    )
    published.audit.write.parquet(f"{base}/audit")
    return good.select("reading_id", "key", "value")


def avro_single_object_export(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings as single-object Avro payloads (C3 01 + schema fingerprint + body)."""
    good, bad = _count_publish_rows(spark, folder, "single_object")
    bad.write.parquet(f"{run_folder(spark, 'avro_single_object_export')}/quarantine")
    return good.select("reading_id", "value")


def adherence_avro_publish(spark: SparkSession, folder: str, topic: str = "adherence-in", partitions: int = 6) -> DataFrame:
    """Validate adherence rows, cut times to milliseconds and publish them as framed Avro (id 2).

    Rows with null required fields are quarantined with the field names; the
    written topic is audited per partition.
    """
    reg = registry(spark, folder)
    schema = reg[ADHERENCE_SCHEMA_ID]
    names = _adherence_names(schema)
    facts = table(spark, folder, "adherence_facts").select(*ADHERENCE_COLUMNS)
    checked = facts.withColumn("violations", avro_records.required_violations(ADHERENCE_COLUMNS))
    base = run_folder(spark, "adherence_avro_publish")
    checked.where(F.size("violations") > 0).write.parquet(f"{base}/quarantine")
    good = checked.where(F.size("violations") == 0)
    columns = {f.name: F.col(names[f.name]) for f in schema.fields}
    value = avro_records.encode_framed(ADHERENCE_SCHEMA_ID, schema, columns)
    rows = good.select("transaction_id", F.col("member_id").cast("binary").alias("key"), value.alias("value"))
    published = topics.publish(
        spark, rows.withColumn("_row", F.monotonically_increasing_id()), f"{base}/topic", topic, partitions,
        ["_row"], spread="_row",
    )
    published.audit.write.parquet(f"{base}/audit")
    return rows


def long_payload_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Counts as 8-byte big-endian payloads; a null count gives a null payload."""
    return table(spark, folder, "count_readings").select("reading_id", binary.long_to_be8("count").alias("value"))


def long_payload_decode_rows(payloads: DataFrame) -> DataFrame:
    """Decode (reading_id, kind, payload) rows: 8 bytes give a signed long, null gives null, other lengths are invalid."""
    p = F.col("payload")
    return payloads.select(
        "reading_id", "kind", binary.be8_to_long(p).alias("count"),
        (p.isNull() | (F.octet_length(p) == 8)).alias("valid"),
    )



def avro_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and reason, how many framed Avro records fail to decode as the topic's count or adherence type.

    Each topic's records decode against the reader type its consumers use
    (counts, or adherence records on the mixed topic, where count records
    are valid too); the failures are grouped by reason.
    """
    reg = registry(spark, folder)
    src = _avro_records(spark, folder, None)
    counts_side = avro_records.decode(src.where(F.col("topic") != "adherence-in"), reg, reg[COUNT_SCHEMA_ID], "auto")
    mixed = src.where(F.col("topic") == "adherence-in").withColumn("_sid", avro_records.registry_id(F.col("value")))
    adherence = avro_records.decode(mixed.where(F.col("_sid").isNull() | (F.col("_sid") != COUNT_SCHEMA_ID)), reg, reg[ADHERENCE_SCHEMA_ID], "registry_id", {ADHERENCE_SCHEMA_ID}, _adherence_names(reg[ADHERENCE_SCHEMA_ID]))
    counts_in_mixed = avro_records.decode(mixed.where(F.col("_sid") == COUNT_SCHEMA_ID), reg, reg[COUNT_SCHEMA_ID], "registry_id", {COUNT_SCHEMA_ID})
    errors = (
        counts_side.select("topic", "error")
        .unionByName(adherence.select("topic", "error"))
        .unionByName(counts_in_mixed.select("topic", "error"))
        .where(F.col("error").isNotNull())
    )
    return errors.groupBy("topic", F.col("error").alias("reason")).agg(F.count(F.lit(1)).alias("records"))
