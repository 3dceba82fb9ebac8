"""Erasure jobs: locating subjects, evidence, late logins, identity clusters,
post-masking checks and closing served requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.jobs import common
from piiveil.jobs.masking import masked_batch_tables
from piiveil.operators import erasure as E
from piiveil.operators.identity_graph import identity_clusters as clusters_of
from piiveil.operators.identity_graph import pairs_in_clusters
from piiveil.functions.pii import email_identifier, phone_identifier
from piiveil.session import new_run_dir
from piiveil.sources.sinks import write_new


def erasure_logins_after_request(spark: SparkSession, root: str) -> DataFrame:
    """Logins by persons after their open erasure request covering logins."""
    t = common.database(spark, root)
    return E.logins_after_request(t["login_events"], t["erasure_requests"])


def erasure_subject_locator(spark: SparkSession, root: str) -> DataFrame:
    """Per open request, where its subject's e-mail identity occurs."""
    t = common.database(spark, root)
    return E.subject_locator(t["erasure_requests"], t)


def erasure_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Rows each open request reaches; written apart from the masked data."""
    t = common.database(spark, root)
    path = write_new(E.audit_trail(t["erasure_requests"], t),
                     f"{new_run_dir(spark, 'audit')}/erasure_trail")
    return spark.read.parquet(path)


def erasure_requests_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per person identity over repeated requests."""
    return E.dedupe_requests(common.database(spark, root)["erasure_requests"])


def masking_residual_check(spark: SparkSession, root: str) -> DataFrame:
    """After the real batch: rows still holding a covered open subject."""
    original, masked = masked_batch_tables(spark, root)
    return E.residual_check(original["erasure_requests"], masked, spark)


def erasure_requests_close(spark: SparkSession, root: str, run_id: str | None = None
                           ) -> DataFrame:
    """After the real batch has published its tables, mark served open
    requests as done and write the requests as a new version.

    Served is decided on the published (masked) tables as read back."""
    from piiveil.jobs.masking import real_batch
    original = common.database(spark, root)
    _, published = real_batch(spark, root, run_id)
    current = dict(original)
    for r in published.collect():
        current[r.table_name] = spark.read.schema(original[r.table_name].schema).parquet(
            r.new_location)
    closed = E.close_served(original["erasure_requests"], current)
    path = write_new(closed, f"{new_run_dir(spark, 'close')}/erasure_requests")
    return spark.read.schema(original["erasure_requests"].schema).parquet(path)


def pii_email_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Identities shared by each pair of e-mail sources."""
    t = common.database(spark, root)
    return E.email_overlap(spark, {
        "properties.owner_email": (t["properties"], "owner_email"),
        "property_contacts.email": (t["property_contacts"], "email"),
        "guest_reviews.guest_email": (t["guest_reviews"], "guest_email"),
        "login_events.login_name": (t["login_events"], "login_name"),
        "erasure_requests.subject_email": (t["erasure_requests"], "subject_email"),
    })


def pii_subjects_per_property(spark: SparkSession, root: str) -> DataFrame:
    """Distinct e-mail identities of contacts, guests and logins per property."""
    t = common.database(spark, root)
    return E.subjects_per_property({
        "contact": (t["property_contacts"], "email"),
        "guest": (t["guest_reviews"], "guest_email"),
        "login": (t["login_events"], "login_name"),
    })


def _identity_sources(t):
    return [(t["properties"], "owner_email", "owner_phone"),
            (t["property_contacts"], "email", "phone"),
            (t["erasure_requests"], "subject_email", "subject_phone")]


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Person clusters of e-mail addresses and telephone numbers."""
    from piiveil.session import checkpoint_dir
    checkpoint_dir(spark)
    return clusters_of(_identity_sources(common.database(spark, root)))


def erasure_linked_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts linked to each open contacts request through shared identifiers."""
    from piiveil.session import checkpoint_dir
    checkpoint_dir(spark)
    t = common.database(spark, root)
    clusters = clusters_of(_identity_sources(t)).select(
        F.concat_ws(":", "kind", "value").alias("node"), "cluster")
    req = E.open_requests(t["erasure_requests"], ("contacts", "all"))
    req_nodes = (req.select("request_id",
                            F.concat(F.lit("email:"), email_identifier("subject_email")).alias("n1"),
                            F.concat(F.lit("phone:"), phone_identifier("subject_phone")).alias("n2"))
                 .select("request_id", F.explode(F.array("n1", "n2")).alias("node"))
                 .where(F.col("node").isNotNull()))
    con_nodes = (t["property_contacts"].select(
        "contact_id",
        F.concat(F.lit("email:"), email_identifier("email")).alias("n1"),
        F.concat(F.lit("phone:"), phone_identifier("phone")).alias("n2"))
        .select("contact_id", F.explode(F.array("n1", "n2")).alias("node"))
        .where(F.col("node").isNotNull()))
    nodes = req_nodes.select(F.lit(True).alias("asks"), F.col("request_id").alias("id"), "node").unionByName(
        con_nodes.select(F.lit(False).alias("asks"), F.col("contact_id").alias("id"), "node"))
    placed = nodes.join(clusters.hint("merge"), "node").select("asks", "id", "cluster").distinct().checkpoint()
    return pairs_in_clusters(placed.where("asks").select(F.col("id").alias("request_id"), "cluster"),
                             placed.where("not asks").select(F.col("id").alias("contact_id"), "cluster"))


def erasure_request_sla(spark: SparkSession, root: str, report_date: str = "2027-01-01") -> DataFrame:
    """Follow up open requests: days each has waited at ``report_date``, and whether the
    data it covers is masked already (NULL where that can't be judged)."""
    t = common.database(spark, root)
    return E.request_followup(t["erasure_requests"], t, report_date)
