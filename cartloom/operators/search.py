"""Browse and search the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    sort_array,
    struct,
)

from cartloom.functions.wildcards import name_matches
from cartloom.sources.shop import Shop


def category_links(shop: Shop) -> DataFrame:
    """Return the distinct (product_id, category_id) pairs whose product and category both exist."""
    return (
        shop.product_categories.join(shop.categories, "category_id", "left_semi")
        .join(shop.products, "product_id", "left_semi")
        .select("product_id", "category_id")
        .distinct()
    )


def category_id_lists(shop: Shop) -> DataFrame:
    """Return every product with the sorted ``category_ids`` of its existing categories, or an empty array if none."""
    ids_by_product = (
        shop.product_categories.join(shop.categories, "category_id", "left_semi")
        .groupBy("product_id")
        .agg(sort_array(collect_set("category_id")).alias("category_ids"))
    )
    return shop.products.join(ids_by_product, "product_id", "left").withColumn(
        "category_ids", coalesce("category_ids", array())
    )


def product_category_lists(shop: Shop) -> DataFrame:
    """Return (product_id, name, price, categories) for every product. ``categories`` is empty if it has none."""
    names_by_product = (
        _join_category_names(shop)
        .groupBy("product_id")
        .agg(_category_names().alias("categories"))
    )
    return shop.products.join(names_by_product, "product_id", "left").withColumn(
        "categories", coalesce("categories", array())
    )


def search_products(
    shop: Shop, name: str | None = None, category: str | None = None
) -> DataFrame:
    """Return matching products in a matching category, each with all of its categories, including non-matching ones."""
    return (
        _join_category_names(shop)
        .join(_filter_by_name(shop.products, name), "product_id")
        .groupBy("product_id", "name", "price")
        .agg(
            _category_names().alias("categories"),
            bool_or(name_matches(col("category_name"), category)).alias("is_hit"),
        )
        .where("is_hit")
        .drop("is_hit")
    )


def search_categories(
    shop: Shop, name: str | None = None, category: str | None = None
) -> DataFrame:
    """Return (category_id, name, n_products) for matching categories that contain a matching product."""
    return (
        shop.product_categories.join(
            _filter_by_name(shop.categories, category), "category_id"
        )
        .join(_filter_by_name(shop.products, name), "product_id", "left_semi")
        .groupBy("category_id", "name")
        .agg(count_distinct("product_id").alias("n_products"))
    )


def search_document(
    shop: Shop, name: str | None = None, category: str | None = None
) -> DataFrame:
    """Return the customer-facing search response as exactly one (categories, products) row.

    The row must fit in one task. For broad searches, use the distributed ``search_products`` and ``search_categories``.
    """
    hit = struct("categories", col("product_id").alias("id"), "name", "price")
    product_hits = search_products(shop, name, category).select(
        struct("product_id", hit.alias("hit")).alias("keyed_hit")
    )
    category_names = search_categories(shop, name, category).select("name")
    return product_hits.unionByName(category_names, allowMissingColumns=True).agg(
        sort_array(collect_list("name")).alias("categories"),
        sort_array(collect_list("keyed_hit")).getField("hit").alias("products"),
    )


def _filter_by_name(df: DataFrame, search_term: str | None) -> DataFrame:
    return df.where(name_matches(col("name"), search_term))


def _join_category_names(shop: Shop) -> DataFrame:
    return shop.product_categories.join(
        shop.categories.withColumnRenamed("name", "category_name"), "category_id"
    )


def _category_names() -> Column:
    """Collect sorted category names, deduplicated by id. A name shared by several ids appears once per id."""
    return sort_array(collect_set(struct("category_name", "category_id"))).getField(
        "category_name"
    )
