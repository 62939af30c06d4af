"""Identity resolution for accounts that share contact details."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.contacts import PLACEHOLDER_EMAIL
from orderhouse.functions.money import cents_to_dollars
from orderhouse.operators.components import connected_components
from orderhouse.operators.joins import lookup_join
from orderhouse.reports.lifetime_value import compute_buyer_totals
from orderhouse.scratch import ScratchDir, Materializer, materialize

_SALTS_PER_PARTITION = 8


def find_linked_accounts(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Link accounts transitively by email or phone and return each one's group ID, size and value."""
    with ScratchDir(dimension.sparkSession) as scratch:
        components = connected_components(
            build_contact_edges(dimension, scratch.store), scratch.store
        )
        accounts = materialize(
            dimension.join(components, F.col("node") == F.col("customer_id"), "left")
            .join(compute_buyer_totals(fact), "customer_id", "left")
            .withColumn("component", F.coalesce("component", "customer_id"))
            .select("customer_id", "component", "value_cents")
        )
    groups = accounts.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        cents_to_dollars(F.sum("value_cents")).alias("group_value_usd"),
    )
    return lookup_join(accounts, groups, ["component"]).drop("component", "value_cents")


def build_contact_edges(
    dimension: DataFrame, store: Materializer = materialize
) -> DataFrame:
    """Build graph edges connecting accounts with the same email or phone.

    A value shared by n accounts yields O(n) edges rather than O(n^2) for all pairs. Accounts are
    salted across tasks: each links to the minimum ID in its salt bucket, and those link to the
    overall minimum ID for the value. This avoids skew however common a value is.
    """
    contacts = (
        dimension.withColumn("email", F.nullif("email", F.lit(PLACEHOLDER_EMAIL)))
        .unpivot("customer_id", ["email", "phone"], "kind", "value")
        .filter(F.col("value") != "")
    )
    num_partitions = int(
        dimension.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt = F.pmod(F.xxhash64("a"), F.lit(num_partitions * _SALTS_PER_PARTITION))
    bucket_min_id = F.min("a").over(Window.partitionBy("kind", "value", salt))
    bucket_edges = store(
        contacts.withColumnRenamed("customer_id", "a").withColumn("b", bucket_min_id)
    )
    contact_min_id = F.min("a").over(Window.partitionBy("kind", "value"))
    cross_bucket_edges = bucket_edges.filter("a = b").withColumn("b", contact_min_id)
    return bucket_edges.union(cross_bucket_edges).filter("a <> b").select("a", "b")
