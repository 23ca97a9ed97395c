"""Cross-device identities: connected components of visitors and customers.

Every valid event with a customer joins its browser ``visitor_id`` and its
``customer_id``. An identity is a connected component of that graph, named by
its smallest customer id. A shared kiosk joins very many customers; the
components operator keeps such a node's links spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.components import connected_components
from vitrine.sources.scratch import Scratch


def identity_edges(events: DataFrame) -> DataFrame:
    """Distinct ``(visitor_id, customer_id)`` pairs seen together. Repeated
    deliveries of an event give the same pair, so they need not be removed."""
    return events.where(F.col("customer_id").isNotNull()).select("visitor_id", "customer_id").distinct()


def visitor_identity_map(events: DataFrame) -> DataFrame:
    """One row per visitor with at least one customer: its identity (the
    component's smallest customer id) and the component's distinct visitor
    and customer counts."""
    scratch = Scratch(events.sparkSession)
    visitor, customer = F.concat(F.lit("v"), "visitor_id"), F.concat(F.lit("c"), F.col("customer_id").cast("string"))
    links = identity_edges(events).select(visitor.alias("a"), customer.alias("b"))
    nodes = connected_components(links, scratch)
    is_visitor = F.col("node").startswith("v")
    identities = scratch.table(
        nodes.groupBy("component").agg(
            F.min(F.when(~is_visitor, F.substring("node", 2, 20)).cast("bigint")).alias("identity_id"),
            F.count(F.when(is_visitor, 1)).alias("n_visitors"),
            F.count(F.when(~is_visitor, 1)).alias("n_customers"),
        )
    )
    return nodes.where(is_visitor).join(identities, "component").select(
        F.expr("substring(node, 2)").alias("visitor_id"), "identity_id", "n_visitors", "n_customers"
    )
