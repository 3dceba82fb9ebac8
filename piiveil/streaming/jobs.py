"""Streaming jobs over login events, guest reviews and erasure requests.

Each job runs its stream until all available input is processed
(``availableNow``) below a run folder holding the checkpoint and the output,
then returns the output as read back. Running again on the same run folder
resumes from the checkpoint: processed input is not read again, committed
output is not written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piiveil.functions.pii import has_email, has_phone, login_token, normalized
from piiveil.operators.erasure import open_requests, subjects
from piiveil.session import new_run_dir
from piiveil.sources.database import read_table
from piiveil.sources.schemas import ERASURE_REQUESTS, GUEST_REVIEWS, LOGIN_EVENTS, \
    PROPERTY_CONTACTS
from piiveil.streaming.io import BatchSink, read_stream, run_batches, to_parquet


def _run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, job)


def login_events_stream_redact(spark: SparkSession, root: str, out_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Copy login events without personal data: the login name becomes the
    SHA-256 token of its identity; address, agent and session are dropped."""
    out = _run_dir(spark, "stream-redact", out_dir)
    s = read_stream(spark, root, "login_events", LOGIN_EVENTS, max_files)
    redacted = s.select("event_id", "property_id", "outcome", "event_time", "ingested_at",
                        login_token("login_name").alias("login_token"))
    to_parquet(redacted, f"{out}/data", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/data")


def login_events_stream_dedupe(spark: SparkSession, root: str, out_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Emit each login event once: its earliest delivery.

    A streaming aggregation keeps, per event_id, the delivery with the
    smallest ingested_at (``min`` over a struct led by ingested_at) in the
    checkpointed state store (RocksDB), so each micro-batch costs in proportion
    to its own rows, however long the history. There is no watermark: a copy
    arriving any time later is still recognised. In update mode each batch
    commits the events it touched with their current earliest delivery; the
    result keeps, per event, the row of its latest committed batch, which is
    the earliest delivery over the whole stream whatever the arrival order.
    """
    out = _run_dir(spark, "stream-dedupe", out_dir)
    sink = BatchSink(spark, f"{out}/sink")
    cols = [f.name for f in LOGIN_EVENTS.fields]
    others = [c for c in cols if c not in ("event_id", "ingested_at")]
    s = read_stream(spark, root, "login_events", LOGIN_EVENTS, max_files)
    best = (s.groupBy("event_id")
            .agg(F.min(F.struct("ingested_at", *others)).alias("b")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch.select(*[F.col("event_id") if c == "event_id" else F.col(f"b.{c}")
                                  for c in cols], F.lit(batch_id).cast("bigint").alias("_batch")), batch_id)

    run_batches(best, handle, f"{out}/checkpoint", output_mode="update").awaitTermination()
    stored = sink.read_all(T.StructType(LOGIN_EVENTS.fields
                                        + [T.StructField("_batch", T.LongType())]))
    latest = stored.groupBy("event_id").agg(
        F.max_by(F.struct(*[c for c in cols if c != "event_id"]), "_batch").alias("r"))
    return latest.select(*[F.col("event_id") if c == "event_id" else F.col(f"r.{c}")
                           for c in cols])


def review_pii_stream_monitor(spark: SparkSession, root: str, out_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Per day and language: reviews and reviews leaking an e-mail address or
    a phone number, over the whole stream, late rows included.

    A streaming aggregation without watermark (state is one row per day and
    language); each batch commits the complete current counts and the result
    is the latest committed snapshot."""
    out = _run_dir(spark, "stream-reviews", out_dir)
    sink = BatchSink(spark, f"{out}/sink")
    s = read_stream(spark, root, "guest_reviews", GUEST_REVIEWS, max_files)
    text = F.coalesce(F.col("review_text"), F.lit(""))
    agg = (s.groupBy(F.to_date("submitted_at").alias("day"), "language")
           .agg(F.count("*").alias("n_reviews"),
                F.count_if(has_email(text)).alias("n_email"),
                F.count_if(has_phone(text)).alias("n_phone")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch, batch_id)

    run_batches(agg, handle, f"{out}/checkpoint", output_mode="complete").awaitTermination()
    schema = T.StructType([T.StructField("day", T.DateType()),
                           T.StructField("language", T.StringType()),
                           *[T.StructField(c, T.LongType()) for c in
                             ("n_reviews", "n_email", "n_phone")]])
    return sink.read_latest(schema)


def mask_contacts(contacts: DataFrame, subject_ids: DataFrame) -> DataFrame:
    """Contacts whose e-mail identity is one of ``subject_ids.subject`` get
    full_name 'REDACTED', email NULL and phone NULL."""
    hits = subject_ids.select("subject").distinct().withColumn("hit", F.lit(True))
    j = contacts.join(hits, normalized("email") == hits["subject"], "left")
    hit = F.col("hit").isNotNull()
    repl = {"full_name": F.lit("REDACTED"), "email": F.lit(None).cast("string"),
            "phone": F.lit(None).cast("string")}
    return j.select([F.when(hit, repl[c]).otherwise(contacts[c]).alias(c) if c in repl
                     else contacts[c] for c in contacts.columns])


def erasure_stream_contacts_mask(spark: SparkSession, root: str,
                                 out_dir: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    """Keep a masked copy of property_contacts current as erasure requests
    stream in.

    Each batch commits the subjects of its open contacts requests; the new
    version of the masked table is built from all committed subjects and
    published whole. The masked set only grows, so arrival order does not
    change the final table."""
    out = _run_dir(spark, "stream-contacts", out_dir)
    subj_sink = BatchSink(spark, f"{out}/subjects")
    versions = BatchSink(spark, f"{out}/versions")
    contacts = read_table(spark, root, "property_contacts")
    subj_schema = T.StructType([T.StructField("subject", T.StringType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = subjects(open_requests(batch, ("contacts", "all")), keep_empty=True).select("subject")
        subj_sink.write(new.distinct(), batch_id)
        everyone = subj_sink.read_all(subj_schema, upto=batch_id)
        versions.write(mask_contacts(contacts, everyone), batch_id)

    s = read_stream(spark, root, "erasure_requests", ERASURE_REQUESTS, max_files)
    run_batches(s, handle, f"{out}/checkpoint").awaitTermination()
    if versions.committed().isEmpty():
        return contacts
    return versions.read_latest(PROPERTY_CONTACTS)


def login_after_erasure_stream_alerts(spark: SparkSession, root: str,
                                      out_dir: str | None = None,
                                      max_files: int | None = None) -> DataFrame:
    """Alert once per (request, event) for a login at or after the person's
    open erasure request covering logins.

    A stream-static join against the open requests (small; AQE broadcasts it
    on its measured size), then streaming de-duplication on the pair with
    state in the checkpoint, into an exactly-once file sink."""
    out = _run_dir(spark, "stream-alerts", out_dir)
    req = subjects(open_requests(read_table(spark, root, "erasure_requests"),
                                 ("logins", "all")), keep_empty=True).select(
        "request_id", "subject", "received_at")
    s = read_stream(spark, root, "login_events", LOGIN_EVENTS, max_files)
    logins = s.select("event_id", "property_id", "event_time",
                      normalized("login_name").alias("subject"))
    alerts = (logins.join(req, "subject")
              .where(F.col("event_time") >= F.col("received_at"))
              .select("request_id", "event_id", "property_id", "event_time")
              .dropDuplicates(["request_id", "event_id"]))
    to_parquet(alerts, f"{out}/data", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/data")
