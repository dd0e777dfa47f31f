"""Graph analytics on customers and the wallets they place orders with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    lower,
    substr,
)

from cartloom.distributed.distances import find_nearest_sources
from cartloom.distributed.graphs import connected_components
from cartloom.distributed.joins import skew_join
from cartloom.operators.lifecycle import check_command_log
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop
from cartloom.terms import DELIVER

# Node id prefixes that distinguish wallets from emails in the same graph.
_WALLET, _EMAIL = "w", "e"


def get_customer_wallet_pairs(shop: Shop) -> DataFrame:
    """Return the distinct, lower-cased (email, wallet) pairs from orders and their escrows."""
    orders = shop.shop_orders.join(shop.escrows, "order_id")
    return orders.select(
        lower("email").alias("email"), lower("customer_address").alias("wallet")
    ).distinct()


def customer_wallet_clusters(shop: Shop) -> DataFrame:
    """Cluster customers connected through shared wallets, labelling each cluster with its smallest email."""
    pairs = checkpoint(get_customer_wallet_pairs(shop))
    # Linking each of a wallet's users to the one with the smallest email connects them all with one edge per user.
    first_users = pairs.groupBy("wallet").agg(F.min("email").alias("b"))
    components = connected_components(
        skew_join(pairs, first_users, "wallet").select(col("email").alias("a"), "b")
    )
    clusters = skew_join(
        components, components.groupBy("component").count(), "component"
    )
    return (
        shop.shop_orders.select(lower("email").alias("email"))
        .distinct()
        .join(clusters.withColumnRenamed("node", "email"), "email", "left")
        .select(
            "email",
            coalesce("component", "email").alias("cluster"),
            coalesce("count", lit(1)).alias("cluster_size"),
        )
    )


def find_suspect_wallets(shop: Shop, min_orders: int = 5) -> DataFrame:
    """Return wallets that tried to confirm delivery of at least ``min_orders`` orders belonging to other customers."""
    attempts = check_command_log(
        shop.replace(order_commands=shop.order_commands.where(col("action") == DELIVER))
    )
    return (
        attempts.where(
            col("error").isNull() & col("actor").isNotNull() & ~col("is_customer")
        )
        .groupBy(col("actor").alias("wallet"))
        .agg(count_distinct("order_id").alias("n_orders"))
        .where(col("n_orders") >= min_orders)
    )


def suspect_wallet_reach(shop: Shop, min_orders: int = 5) -> DataFrame:
    """Return (wallet, hops, suspect) for every wallet reachable from a suspect through multi-wallet customers.

    The graph is bipartite, so a customer with many wallets doesn't need an edge for each pair of them.
    """

    def to_node_id(prefix: str, column: str) -> Column:
        return concat(lit(prefix), column)

    def to_address(column: str) -> Column:
        return substr(column, lit(len(_WALLET) + 1))

    pairs = checkpoint(get_customer_wallet_pairs(shop))
    multi_wallet = skew_join(
        pairs,
        pairs.groupBy("email").count().where(col("count") > 1),
        "email",
        "left_semi",
    )
    edges = multi_wallet.select(
        to_node_id(_WALLET, "wallet").alias("a"), to_node_id(_EMAIL, "email").alias("b")
    )
    suspects = find_suspect_wallets(shop, min_orders).select(
        to_node_id(_WALLET, "wallet").alias("node")
    )
    return (
        find_nearest_sources(edges, suspects)
        .where(col("node").startswith(_WALLET))
        .select(
            to_address("node").alias("wallet"),
            (col("distance") / 2).cast("int").alias("hops"),
            to_address("source").alias("suspect"),
        )
    )
