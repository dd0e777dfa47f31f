"""Audit the stored tables for integrity constraints that a database would enforce but file storage does not."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnull,
    length,
    lit,
    lower,
    when,
)

from cartloom.distributed.hot_keys import SALT_COLUMN, HotKeys, estimate_partition_count
from cartloom.distributed.joins import skew_join, union_all
from cartloom.functions.rules import row_key
from cartloom.schemas import PRIMARY_KEYS, STORED_TABLES, TEXT
from cartloom.sources.shop import Shop
from cartloom.terms import MAX_TEXT_LENGTH, ROLES

# Case-insensitive unique columns and foreign key parent tables, keyed by table name and then by rule name.
_UNIQUE_COLUMNS = {
    "products": {"duplicate_name": "name"},
    "accounts": {"duplicate_email": "email"},
}
_FOREIGN_KEYS = {
    "product_categories": {
        "missing_product": "products",
        "missing_category": "categories",
    },
    "order_items": {"missing_product": "products", "missing_order": "shop_orders"},
    "escrows": {"missing_order": "shop_orders"},
}


def constraint_violations(shop: Shop) -> DataFrame:
    """Return the distinct constraint violations as (table_name, rule, row_key). Valid tables produce no rows.

    The rules are ``null_value``, ``too_long``, ``duplicate_key``, ``duplicate_name``, ``duplicate_email``, and
    ``missing_product``, ``missing_category``, ``missing_order`` or ``missing_role`` for foreign key violations.
    """
    return union_all(
        violations.select(
            lit(table_name).alias("table_name"),
            rule.alias("rule"),
            row_key(PRIMARY_KEYS[table_name]).alias("row_key"),
        )
        for table_name in STORED_TABLES
        for rule, violations in _find_violations(shop, table_name)
    ).distinct()


def _find_violations(shop: Shop, table_name: str) -> Iterator[tuple[Column, DataFrame]]:
    df = shop[table_name]
    num_partitions = estimate_partition_count(df)
    row_rules = _row_rules(table_name)
    violated_rules = array_compact(
        array(*[when(is_violated, rule) for rule, is_violated in row_rules.items()])
    )
    yield explode(violated_rules), df.where(reduce(or_, row_rules.values()))

    yield lit("duplicate_key"), _find_duplicates(
        df, num_partitions, *PRIMARY_KEYS[table_name]
    )
    for rule, column in _UNIQUE_COLUMNS.get(table_name, {}).items():
        lowercased = df.withColumn(column, lower(column))
        yield lit(rule), skew_join(
            lowercased,
            _find_duplicates(lowercased, num_partitions, column),
            column,
            "left_semi",
        )
    for rule, parent_table in _FOREIGN_KEYS.get(table_name, {}).items():
        yield lit(rule), _find_orphans(shop, table_name, parent_table, num_partitions)


def _row_rules(table_name: str) -> dict[str, Column]:
    """Return the violation condition for each row-level rule. All of them can be checked in a single scan."""
    schema = STORED_TABLES[table_name]
    too_long = [
        length(field.name) > MAX_TEXT_LENGTH
        for field in schema
        if field.dataType == TEXT
    ]
    rules = {
        "null_value": reduce(or_, map(isnull, schema.names)),
        "too_long": reduce(or_, too_long, lit(False)),
    }
    if table_name == "accounts":
        rules["missing_role"] = col("role_id").isNull() | ~col("role_id").isin(*ROLES)
    return rules


def _find_duplicates(df: DataFrame, num_partitions: int, *columns: str) -> DataFrame:
    """Find duplicate values. Shuffle first: nearly all are unique, so partial aggregation would buffer whole files."""
    return (
        df.repartition(num_partitions, *columns)
        .groupBy(*columns)
        .count()
        .where(col("count") > 1)
    )


def _find_orphans(
    shop: Shop, table_name: str, parent_table: str, num_partitions: int
) -> DataFrame:
    """Return rows whose foreign key is missing from the parent table. Hot keys are salted to avoid skew."""
    hot_keys = HotKeys(shop[table_name], *PRIMARY_KEYS[parent_table])
    join_keys = [*PRIMARY_KEYS[parent_table], SALT_COLUMN]
    parent_keys = hot_keys.replicate(
        shop[parent_table].select(PRIMARY_KEYS[parent_table])
    )
    salted = hot_keys.scatter(shop[table_name], *PRIMARY_KEYS[table_name])
    return salted.repartition(num_partitions, *join_keys).join(
        parent_keys.repartition(num_partitions, *join_keys), join_keys, "left_anti"
    )
