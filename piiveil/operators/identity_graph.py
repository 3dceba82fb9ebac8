"""Person clusters: e-mail addresses and telephone numbers that stand on one
row are linked, and connected identifiers form one person's cluster.

The clusters are the connected components of these links. They are found on numbers
of rows instead of the identifiers: each row is linked with the first row that holds
the same identifier, so only shared identifiers give links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piiveil.functions.pii import email_identifier, phone_identifier
from piiveil.operators.components import connected_components
from piiveil.session import checkpoint_dir


def identifier_pairs(sources: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Per source row its e-mail and phone identifiers as ``email:<v>`` and
    ``phone:<v>`` node names (NULL when absent)."""
    parts = []
    for df, email_col, phone_col in sources:
        e, p = email_identifier(email_col), phone_identifier(phone_col)
        parts.append(df.select(
            F.when(e.isNotNull(), F.concat(F.lit("email:"), e)).alias("a"),
            F.when(p.isNotNull(), F.concat(F.lit("phone:"), p)).alias("b")))
    return reduce(lambda x, y: x.unionByName(y), parts)


def identity_clusters(sources: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """One row per identifier: kind, normalised value and cluster (the
    smallest member written as kind:value)."""
    checkpoint_dir(sources[0][0].sparkSession)
    pairs = identifier_pairs(sources).distinct().withColumn("row", F.monotonically_increasing_id()).checkpoint()
    held = pairs.select("row", F.explode(F.array("a", "b")).alias("node")).where(F.col("node").isNotNull())
    firsts = held.groupBy("node").agg(F.min("row").alias("first"))
    links = held.join(firsts.hint("merge"), "node").where("row != first").select("row", "first")
    joined = connected_components(links, "row", "first").withColumnRenamed("node", "first")
    groups = firsts.join(joined.hint("merge"), "first", "left").select(
        "node", F.coalesce("component", "first").alias("group"))
    names = groups.groupBy("group").agg(F.min("node").alias("cluster"))
    return groups.join(names.hint("merge"), "group").select(
        F.split("node", ":", 2)[0].alias("kind"), F.split("node", ":", 2)[1].alias("value"), "cluster")


def pairs_in_clusters(members: DataFrame, others: DataFrame) -> DataFrame:
    """Each pair of a member and another one that have a cluster in common, once.

    Both tables hold an id and its ``cluster``, without repeated rows. There can be far
    more pairs than members. A pair can only come twice if its member lies in several
    clusters (NULL is one member), so only such pairs are compared with each other."""
    a, b = ([c for c in t.columns if c != "cluster"][0] for t in (members, others))
    several = members.groupBy(F.col(a).alias("_key")).agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where(
        "low != high").select("_key", F.lit(True).alias("_several"))
    marked = members.join(several, F.col(a).eqNullSafe(F.col("_key")), "left").fillna(False, "_several")
    pairs = others.join(marked.hint("merge"), "cluster")
    return pairs.where("not _several").select(a, b).unionByName(pairs.where("_several").select(a, b).distinct())
