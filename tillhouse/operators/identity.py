"""Customer identity clusters: records of one person linked by email or phone.

Records are linked when their normalised emails are equal, or their cleaned
phones are equal and present; links are transitive. Instead of pairing every
two records that share a value (quadratic in a popular value), each record is
linked to the smallest record with that value. Clusters are the connected
components of these links, found in few rounds however long the chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import normalize_phone_text, strip_edges
from tillhouse.operators.components import connected_components


def _label(id_col: str) -> F.Column:
    # Order by numeric value, then by text, so '10' sorts after '9'.
    return F.struct(F.col(id_col).try_cast("decimal(38,0)").alias("n"), F.col(id_col).alias("t"))


def identity_edges(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, value node) links from emails and phones."""
    email = F.lower(strip_edges("email"))
    phone = normalize_phone_text(F.col("phone"))
    by_email = customers.select("customer_id", F.concat(F.lit("e:"), email).alias("node")).where(email.isNotNull())
    by_phone = customers.select("customer_id", F.concat(F.lit("p:"), phone).alias("node")).where(phone.isNotNull())
    return by_email.unionByName(by_phone).where(F.col("customer_id").isNotNull()).distinct()


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per distinct customer id: its cluster (smallest id) and cluster size."""
    ids = customers.where(F.col("customer_id").isNotNull()).select(_label("customer_id").alias("record")).distinct()
    shared = identity_edges(customers).select("node", _label("customer_id").alias("record"))
    lowest = shared.groupBy("node").agg(F.min("record").alias("low"))
    links = shared.join(lowest, "node").select("record", "low")
    found = connected_components(links, "record", "low").select(F.col("node").alias("record"), "component")
    labels = ids.join(found, "record", "left").select("record", F.coalesce("component", "record").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("record.t").alias("customer_id"), F.col("label.t").alias("cluster_id"), "cluster_size"
    )
