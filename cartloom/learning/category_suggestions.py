"""Suggest a category for a product based only on its name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    explode,
    lit,
    lower,
    min_by,
    size,
    split,
    struct,
    when,
)

from cartloom.distributed.joins import skew_join
from cartloom.learning.models import Model
from cartloom.operators.search import category_id_lists
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop

# Added to every name, so names with only unseen tokens fall back to the most frequent category.
_CATCH_ALL_TOKEN = ""
_PRIOR_PRODUCTS = 2


def fit(shop: Shop, holdout_modulus: int) -> Model:
    """Fit a decision list (Yarowsky, 1994) mapping each token to its most frequent category and a reliability score.

    Products whose id is a multiple of ``holdout_modulus`` are held out for evaluation.
    """
    train_df = category_id_lists(shop).where(
        ~_is_held_out(holdout_modulus) & (size("category_ids") > 0)
    )
    tokens = checkpoint(
        train_df.select(_explode_name_tokens().alias("word"), "category_ids")
    )
    top_categories = (
        tokens.select("word", explode("category_ids").alias("category_id"))
        .groupBy("word", "category_id")
        .count()
        .groupBy("word")
        .agg(
            min_by("category_id", struct(-col("count"), "category_id")).alias(
                "category_id"
            ),
            F.max("count").alias("n_agreeing"),
        )
    )
    rules = top_categories.join(tokens.groupBy("word").count(), "word").select(
        "word",
        "category_id",
        (col("n_agreeing") / (col("count") + _PRIOR_PRODUCTS)).alias("reliability"),
    )
    return Model(table=rules)


def score(model: Model, shop: Shop, holdout_modulus: int) -> DataFrame:
    """Predict a category for each uncategorised or held-out product from its most reliable token.

    Returns (product_id, is_uncategorised, category_id).
    """
    tokens = (
        category_id_lists(shop)
        .withColumn("is_uncategorised", size("category_ids") == 0)
        .where(col("is_uncategorised") | _is_held_out(holdout_modulus))
        .select("product_id", "is_uncategorised", _explode_name_tokens().alias("word"))
    )
    sort_key = when(
        col("reliability").isNotNull(), struct(-col("reliability"), "category_id")
    )
    return (
        skew_join(tokens, model.table, "word", "left")
        .groupBy("product_id", "is_uncategorised")
        .agg(min_by("category_id", sort_key).alias("category_id"))
    )


def _is_held_out(modulus: int) -> Column:
    return col("product_id") % modulus == 0


def _explode_name_tokens() -> Column:
    return explode(
        array_union(
            split(lower("name"), r"[^\p{L}\p{M}\p{N}-]+"), lit([_CATCH_ALL_TOKEN])
        )
    )
