"""Erasure requests: who asked, where their identity occurs, which rows the
erasure rules reach because of them, and whether masking served them.

A request is *open* only when its status is exactly ``open`` and it covers a
table only when its scope is exactly the table's scope or ``all``. Identities
compare after trimming spaces and lower-casing (see
:func:`piiveil.functions.pii.identity`). Request tables are small next to the
data they are matched against, so the joins below let AQE broadcast them on
their measured size; when they are not, the joins shuffle on the identity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piiveil.functions.pii import identity, normalized

# Where each scope's personal data lives: (table, row id, identity column).
SCOPE_TARGETS = {
    "contacts": ("property_contacts", "contact_id", "email"),
    "reviews": ("guest_reviews", "review_id", "guest_email"),
    "logins": ("login_events", "event_id", "login_name"),
}
# Columns checked after masking, with the scopes that cover them.
CHECKED_COLUMNS = (
    ("property_contacts", "email", ("contacts", "all")),
    ("guest_reviews", "guest_email", ("reviews", "all")),
    ("login_events", "login_name", ("logins", "all")),
    ("properties", "owner_email", ("all",)),
)


def open_requests(requests: DataFrame, scopes: tuple[str, ...] | None = None) -> DataFrame:
    """Requests with status exactly 'open' (and scope exactly one of ``scopes``)."""
    cond = F.col("status") == "open"
    if scopes is not None:
        cond = cond & F.col("scope").isin(*scopes)
    return requests.where(cond)


def subjects(requests: DataFrame, keep_empty: bool = False) -> DataFrame:
    """request_id with its subject identity; requests without one dropped.

    ``keep_empty`` keeps subjects that are empty after trimming, for matching
    by plain equality of the normalised forms (as masking rules do)."""
    norm = normalized("subject_email") if keep_empty else identity("subject_email")
    return (requests.select("request_id", "scope", "received_at", norm.alias("subject"))
            .where(F.col("subject").isNotNull()))


def logins_after_request(logins: DataFrame, requests: DataFrame) -> DataFrame:
    """Every login row by a subject at or after their open logins request."""
    req = subjects(open_requests(requests, ("logins", "all")), keep_empty=True)
    lg = logins.select("event_id", "property_id", "event_time",
                       normalized("login_name").alias("subject"))
    return (lg.join(req, "subject")
            .where(F.col("event_time") >= F.col("received_at"))
            .select("request_id", "event_id", "property_id", "event_time"))


def subject_locator(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per open request: occurrences of its subject in owners, contacts,
    reviews (rows) and logins (distinct events)."""
    req = open_requests(requests).select("request_id",
                                         identity("subject_email").alias("subject"))
    wanted = req.select("subject").where(F.col("subject").isNotNull()).distinct()

    def count_rows(df: DataFrame, col: str, name: str) -> DataFrame:
        ids = df.select(identity(col).alias("subject")).join(wanted, "subject", "left_semi")
        return ids.groupBy("subject").agg(F.count("*").alias(name))

    owner = count_rows(tables["properties"], "owner_email", "n_owner")
    contacts = count_rows(tables["property_contacts"], "email", "n_contacts")
    reviews = count_rows(tables["guest_reviews"], "guest_email", "n_reviews")
    logins = (tables["login_events"].select(identity("login_name").alias("subject"), "event_id")
              .join(wanted, "subject", "left_semi").distinct()
              .groupBy("subject").agg(F.count("*").alias("n_logins")))
    out = req
    for part in (owner, contacts, reviews, logins):
        out = out.join(part, "subject", "left")
    z = F.lit(0).cast("bigint")
    return out.select("request_id", *[F.coalesce(c, z).cast("bigint").alias(c)
                                      for c in ("n_owner", "n_contacts", "n_reviews",
                                                "n_logins")])


def audit_trail(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(request_id, table_name, row_id) of every row an open request reaches
    through its scope on the unmasked tables."""
    parts = []
    for scope, (table, row_id, col) in SCOPE_TARGETS.items():
        req = subjects(open_requests(requests, (scope, "all")), keep_empty=True).select(
            "request_id", "subject")
        rows = tables[table].select(F.col(row_id).alias("row_id"),
                                    normalized(col).alias("subject"))
        parts.append(rows.join(req, "subject")
                     .select("request_id", F.lit(table).alias("table_name"), "row_id"))
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per subject identity: earliest request, count, normalised
    scopes and whether any is open (case and spaces ignored)."""
    s = F.lower(F.trim("scope"))
    return (requests.select("request_id", "received_at", identity("subject_email").alias("subject"),
                            s.alias("scope_n"), F.lower(F.trim("status")).alias("status_n"))
            .where(F.col("subject").isNotNull())
            .groupBy("subject")
            .agg(F.min_by("request_id", F.struct("received_at", "request_id"))
                 .alias("first_request_id"),
                 F.count("*").alias("n_requests"),
                 F.array_sort(F.collect_set("scope_n")).alias("scopes"),
                 F.coalesce(F.bool_or(F.col("status_n") == "open"), F.lit(False))
                 .alias("is_open")))


def _residual_hits(requests: DataFrame, masked: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, subject, n) of masked rows still holding the
    identity of an open request whose scope covers the column."""
    parts = []
    for table, col, scopes in CHECKED_COLUMNS:
        req = (subjects(open_requests(requests, scopes), keep_empty=True)
               .select("subject").distinct())
        vals = masked[table].select(normalized(col).alias("subject"))
        parts.append(vals.join(req, "subject")
                     .groupBy("subject").agg(F.count("*").alias("n"))
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                             "subject", "n"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def residual_check(requests: DataFrame, masked: dict[str, DataFrame], spark) -> DataFrame:
    """Per checked column: masked rows still holding a covered subject."""
    hits = _residual_hits(requests, masked).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_residual"))
    cols = spark.createDataFrame([(t, c) for t, c, _ in CHECKED_COLUMNS],
                                 "table_name string, column_name string")
    return (cols.join(hits, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    F.coalesce("n_residual", F.lit(0)).cast("bigint").alias("n_residual")))


def close_served(requests: DataFrame, masked: dict[str, DataFrame]) -> DataFrame:
    """The requests with status 'done' for every open request whose covered
    columns no longer hold its subject; everything else unchanged."""
    scope_cols = {
        "contacts": [("property_contacts", "email")],
        "reviews": [("guest_reviews", "guest_email")],
        "logins": [("login_events", "login_name")],
        "all": [("property_contacts", "email"), ("guest_reviews", "guest_email"),
                ("login_events", "login_name"), ("properties", "owner_email")],
    }
    cand = subjects(open_requests(requests, tuple(scope_cols)))
    wanted = cand.select("subject").distinct()
    present = []
    for table, col in {tc for v in scope_cols.values() for tc in v}:
        present.append(masked[table].select(identity(col).alias("subject"))
                       .join(wanted, "subject", "left_semi").distinct()
                       .select("subject", F.lit(f"{table}.{col}").alias("where")))
    still = reduce(lambda a, b: a.unionByName(b), present)
    pairs = [(scope, f"{t}.{c}") for scope, tcs in scope_cols.items() for t, c in tcs]
    covers = requests.sparkSession.createDataFrame(pairs, "scope string, where string")
    unserved = (cand.join(covers, "scope").join(still, ["subject", "where"])
                .select("request_id").distinct().withColumn("unserved", F.lit(True)))
    served = (cand.select("request_id").join(unserved, "request_id", "left_anti")
              .withColumn("served", F.lit(True)))
    out = requests.join(served, "request_id", "left")
    return out.select(*[F.when(F.col("served"), F.lit("done")).otherwise(F.col("status"))
                        .alias("status") if c == "status" else F.col(c)
                        for c in requests.columns])


def _presence(sources: dict[str, DataFrame], keys: tuple[str, ...]) -> DataFrame:
    """One row per (keys..., subject) with a boolean flag per source telling
    whether the identity occurs there. Built by a union of the distinct
    identities of each source and one aggregation, never by joining sources."""
    parts = [df.select(*keys, identity(c).alias("subject")).where(F.col("subject").isNotNull())
             .distinct().select(*keys, "subject", F.lit(name).alias("source"))
             for name, (df, c) in sources.items()]
    allv = reduce(lambda a, b: a.unionByName(b), parts)
    return allv.groupBy(*keys, "subject").agg(
        *[F.bool_or(F.col("source") == name).alias(name) for name in sources])


def email_overlap(spark, sources: dict[str, DataFrame]) -> DataFrame:
    """Shared identities per unordered pair of sources (names sorted), all
    pairs present, zeros included."""
    names = sorted(sources)
    flags = _presence(sources, ())
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    wide = flags.agg(*[F.count_if(F.col(f"`{a}`") & F.col(f"`{b}`")).alias(f"{a}|{b}")
                       for a, b in pairs])
    cols = [f"{a}|{b}" for a, b in pairs]
    return (wide.select([F.col(f"`{c}`") for c in cols])
            .unpivot([], [F.col(f"`{c}`") for c in cols], "pair", "n_shared")
            .select(F.split("pair", "[|]")[0].alias("source_a"),
                    F.split("pair", "[|]")[1].alias("source_b"),
                    F.col("n_shared").cast("bigint")))


def subjects_per_property(sources: dict[str, DataFrame]) -> DataFrame:
    """Per property_id occurring in any source: distinct identities per source
    and over all sources (zeros for a property whose rows hold none).

    Two aggregations: per (property, identity) flags, then per property sums;
    both combine map-side, so a hot property is pre-aggregated in every task."""
    flags = _presence(sources, ("property_id",))
    counts = flags.groupBy("property_id").agg(
        *[F.count_if(F.col(name)).cast("bigint").alias(f"n_{name}") for name in sources],
        F.count("*").cast("bigint").alias("n_all"))
    ids = reduce(lambda a, b: a.unionByName(b),
                 [df.select("property_id") for df, _ in sources.values()]).distinct()
    z = F.lit(0).cast("bigint")
    return ids.join(counts, "property_id", "left").select(
        "property_id", *[F.coalesce(f"n_{name}", z).alias(f"n_{name}") for name in sources],
        F.coalesce("n_all", z).alias("n_all"))


def request_followup(requests: DataFrame, tables: dict[str, DataFrame], report_date: str) -> DataFrame:
    """Per open request: ``days_open`` until ``report_date`` and ``is_masked``, false if a
    column that its scope covers still holds the subject. It is NULL without a subject
    and for other scopes."""
    found = open_requests(requests).select("request_id", "scope", "received_at", identity("subject_email").alias("subject"))
    wanted = found.select("subject").where("subject is not null").distinct()
    held = []
    for table, col, scopes in CHECKED_COLUMNS:
        values = tables[table].select(identity(col).alias("subject")).join(wanted, "subject", "left_semi").distinct()
        held.append(values.select("subject", F.explode(F.array(*map(F.lit, scopes))).alias("scope")))
    left = reduce(DataFrame.unionByName, held).distinct().withColumn("held", F.lit(True))
    known = F.col("subject").isNotNull() & F.col("scope").isin(*SCOPE_TARGETS, "all")
    return found.join(left, ["subject", "scope"], "left").select(
        "request_id", F.date_diff(F.lit(report_date).cast("date"), F.col("received_at").cast("date")).alias("days_open"),
        F.when(known, F.col("held").isNull()).alias("is_masked"))
