"""Give sales with a mistyped buyer reference back to their client.

References are compared without outer white space and the case of A to Z. Purchases
are summed per reference first, so a reference with very many lines is one row here.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import sql_name, sql_strip
from estatelens.operators import cleaning, quality


def reference_key(name: str) -> Column:
    """What two spellings of a client id have in common; null if nothing is left."""
    plain = F.expr(sql_strip(sql_name(name)))
    return F.nullif(F.translate(plain, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def recovered_references(partials: DataFrame, raw_clients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Purchases of references that belong to exactly one client, and those that stay orphans.

    ``partials`` are rollup sums by ``client_id``, the reference. The first table also
    has ``owner``, the client's own id.
    """
    orphans = quality.orphan_sales(partials, raw_clients).withColumn("key", reference_key("client_id"))
    clients = cleaning.first_row_per_client(raw_clients.select("client_id", "row_order")).where("client_id is not null")
    owners = clients.groupBy(reference_key("client_id").alias("key")).agg(F.min("client_id").alias("owner"), F.count("*").alias("n"))
    found = orphans.join(owners.where("n = 1").drop("n"), "key", "left").drop("key")
    return found.where("owner is not null"), found.where("owner is null").drop("owner")


def recovered_rollup(partials: DataFrame, recovered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The purchases of all references with recovered ones under their owner, and the gains of each owner."""
    moved = recovered.withColumn("client_id", F.col("owner")).drop("owner")
    kept = partials.join(recovered.select("client_id"), "client_id", "left_anti")
    rollup = cleaning.finish_rollup(cleaning.merge_partials(kept.unionByName(moved)))
    gains = recovered.groupBy(F.col("owner").alias("client_id")).agg(
        F.count("*").alias("recovered_refs"), F.sum("listings").alias("recovered_properties")
    )
    return rollup, gains
