"""Search analytics: result counts, conversion rates and spelling suggestions for zero-result searches."""

from __future__ import annotations

from datetime import timedelta
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from cartloom.distributed.joins import skew_join, tiled_join, union_all
from cartloom.distributed.text_joins import edit_distance_join, wildcard_join
from cartloom.functions.dates import period_index, seconds_between
from cartloom.functions.rules import zero_if_null, sum_where
from cartloom.functions.wildcards import normalise_term
from cartloom.operators.intake import accepted_entries, decided_log
from cartloom.operators.search import category_id_lists
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop

# Caps on the ids attached to a term pair and collected per group, independent of the number of categories.
_MAX_CARRIED_IDS = 128
_IDS_PER_BLOCK = 1024


def search_log_results(shop: Shop) -> DataFrame:
    """Return the product count, category count and first matching product for each logged search.

    Each distinct term is matched once. Products with the same category set match the same category terms, so name
    term hits are pre-aggregated per category set before being joined to the category terms they were searched with.
    """
    term_cols = ["name_term", "category_term"]
    count_cols = ["n_products", "n_categories"]
    searches = checkpoint(
        shop.search_requests.select(
            "seq", *[normalise_term(name).alias(name) for name in term_cols]
        ).distinct()
    )
    term_pairs = checkpoint(searches.select(*term_cols).distinct())
    catalog = checkpoint(category_id_lists(shop).where(size("category_ids") > 0))

    category_matches = _match_terms(
        term_pairs.select("category_term").distinct(), shop.categories
    )
    category_matches = checkpoint(
        category_matches.select("category_term", "category_id").dropna().distinct()
    )
    set_members = (
        catalog.select("category_ids")
        .distinct()
        .withColumn("category_id", explode("category_ids"))
    )
    category_hits = (
        skew_join(set_members, category_matches, "category_id")
        .groupBy("category_term", "category_ids")
        .agg(collect_list("category_id").alias("fitting_ids"))
    )
    name_hits = _count_hits_per_category_set(
        term_pairs.select("name_term").distinct(), catalog
    )
    simple_terms = _find_simple_category_terms(category_matches, shop.categories)
    results = (
        _join_common_category_sets(
            term_pairs, checkpoint(name_hits), checkpoint(category_hits), simple_terms
        )
        .select(
            *term_cols,
            "n_products",
            "first_product_id",
            posexplode("fitting_ids").alias("place", "category_id"),
        )
        # Aggregate in blocks of ids; a distinct count would shuffle both terms once per category.
        .groupBy(*term_cols, floor(col("category_id") / _IDS_PER_BLOCK))
        .agg(
            sum_where(col("place") == 0, "n_products").alias("n_products"),
            size(collect_set("category_id")).alias("n_categories"),
            F.min("first_product_id").alias("first_product_id"),
        )
        .groupBy(*term_cols)
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            F.min("first_product_id").alias("first_product_id"),
        )
    )
    return skew_join(searches, results, term_cols, "left").select(
        "seq",
        *[zero_if_null(name).alias(name) for name in count_cols],
        "first_product_id",
    )


def _match_terms(terms: DataFrame, candidates: DataFrame) -> DataFrame:
    texts = candidates.withColumn("text", lower("name")).drop("name")
    return wildcard_join(terms.toDF("term"), texts).withColumnRenamed(
        "term", terms.columns[0]
    )


def _count_hits_per_category_set(
    name_terms: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return (name_term, category_ids, n_products, first_product_id) for the products matching each term.

    A wildcard-only term just requires a minimum name length, so it is resolved from product counts per name length
    instead of being joined to individual products.
    """
    is_wildcard_only = col("name_term").rlike(r"\A[%_]*+\z")
    products = catalog.select(
        "name", "category_ids", col("product_id").alias("first_product_id")
    )
    products = products.withColumn("n_products", lit(1))
    aggregates = F.sum("n_products").alias("n_products"), F.min(
        "first_product_id"
    ).alias("first_product_id")

    wildcards = name_terms.where(is_wildcard_only).withColumn(
        "shortest", length(translate("name_term", "%", ""))
    )
    capped_length = least(
        length(lower("name")), wildcards.agg(zero_if_null(F.max("shortest"))).scalar()
    )
    per_length = (
        products.withColumn("reached", capped_length)
        .groupBy("category_ids", "reached")
        .agg(*aggregates)
        .withColumn("shortest", explode(sequence(lit(0), "reached")))
        .groupBy("category_ids", "shortest")
        .agg(*aggregates)
    )
    hits = union_all(
        [
            skew_join(per_length, wildcards, "shortest"),
            _match_terms(name_terms.where(~is_wildcard_only), products),
        ]
    )
    return hits.groupBy("name_term", "category_ids").agg(*aggregates)


def _find_simple_category_terms(
    category_matches: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return (category_term, only_ids) for terms matching only a few categories, or all of them (null ``only_ids``)."""
    match_counts = category_matches.groupBy("category_term").count()
    is_selective = col("count") <= _MAX_CARRIED_IDS
    selective_terms = (
        skew_join(
            category_matches,
            match_counts.where(is_selective),
            "category_term",
            "left_semi",
        )
        .groupBy("category_term")
        .agg(collect_list("category_id").alias("only_ids"))
    )
    matches_all = col("count") == categories.agg(count_distinct("category_id")).scalar()
    return union_all(
        [selective_terms, match_counts.where(~is_selective & matches_all).drop("count")]
    )


def _join_common_category_sets(
    term_pairs: DataFrame,
    name_hits: DataFrame,
    category_hits: DataFrame,
    simple_terms: DataFrame,
) -> DataFrame:
    """Join each searched term pair to both terms' hits on the category sets they have in common.

    Each pair is expanded to the sets of its more selective term, and the other term is only probed. This keeps a term
    that matches everything, such as the empty term, from fanning out for every term it was searched with. The
    ``simple_terms`` skip the probe, which would shuffle all expanded rows: their matching ids are derived from the set.
    """
    hits = {"name_term": name_hits, "category_term": category_hits}
    set_counts = {
        term: df.groupBy(term).agg(count("*").alias(f"{term}_sets"))
        for term, df in hits.items()
    }
    flagged = set_counts["category_term"].join(
        simple_terms.withColumn("is_simple", lit(True)), "category_term", "left"
    )
    pairs = skew_join(
        skew_join(term_pairs, set_counts["name_term"], "name_term"),
        flagged,
        "category_term",
    )
    small_side = when(
        col("name_term_sets") <= col("category_term_sets"), "name_term"
    ).otherwise("category_term")
    needs_probe = col("is_simple").isNull() | (small_side == "category_term")
    pairs = checkpoint(
        pairs.select(
            *hits, "only_ids", small_side.alias("narrower"), needs_probe.alias("probes")
        )
    )
    expanded = {
        term: tiled_join(pairs.where(col("narrower") == term), df, term)
        for term, df in hits.items()
    }
    probed = [
        skew_join(
            expanded[term].where("probes"),
            hits[other_term],
            [other_term, "category_ids"],
        )
        for term, other_term in permutations(hits)
    ]
    matching_ids = coalesce(array_intersect("only_ids", "category_ids"), "category_ids")
    return union_all(
        [
            *probed,
            expanded["name_term"]
            .where(~col("probes"))
            .withColumn("fitting_ids", matching_ids),
        ]
    )


def get_searches_with_name_term(search_requests: DataFrame, *columns: str) -> DataFrame:
    """Return distinct (seq, term, *columns) rows for searches with a non-empty name term, lower-casing the term."""
    terms = search_requests.select("seq", lower("name_term").alias("term"), *columns)
    return terms.where(col("term") != "").distinct()


def search_conversion(
    shop: Shop, within: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Return, per term, the share of searches after which the customer orders a matching product in the time window.

    Both stored orders and accepted order requests count, and a search converts at most once.

    Time is bucketed into periods of length ``within``, so a search can only convert in its own period or the next.
    Checking the first and last matching purchase per period is enough, so searches are never joined to single orders.
    """
    join_keys = ["email", "period"]
    searches = checkpoint(
        get_searches_with_name_term(shop.search_requests, "ts", "email").withColumn(
            "email", lower("email")
        )
    )
    event_period = period_index("ts", within)
    probes = searches.withColumn(
        "period", explode(array(event_period, event_period + 1))
    )

    def filter_to_probes(orders: DataFrame) -> DataFrame:
        bucketed_orders = orders.withColumns(
            {"email": lower("email"), "period": event_period}
        )
        return skew_join(
            bucketed_orders,
            probes.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )

    stored = filter_to_probes(
        shop.shop_orders.withColumnRenamed("created_at", "ts")
    ).join(shop.order_items, "order_id")
    requested = filter_to_probes(accepted_entries(decided_log(shop)))
    purchases = (
        union_all(
            df.select(*join_keys, "ts", "product_id") for df in (stored, requested)
        )
        .groupBy(*join_keys, "product_id")
        .agg(F.min("ts").alias("first_at"), F.max("ts").alias("last_at"))
    )
    texts = skew_join(
        purchases,
        shop.products.select("product_id", lower("name").alias("text")),
        "product_id",
    )
    matching_purchases = (
        wildcard_join(probes.select(*join_keys, "term").distinct(), texts, on=join_keys)
        .groupBy(*join_keys, "term")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    )
    conversions = (
        skew_join(probes, matching_purchases, [*join_keys, "term"])
        .where(
            (col("last_at") >= col("ts"))
            & (seconds_between("ts", "first_at") <= within.total_seconds())
        )
        .groupBy("term")
        .agg(count_distinct("seq").alias("n_converted"))
    )
    return (
        _count_searches_per_term(searches)
        .join(conversions, "term", "left")
        .withColumn("n_converted", zero_if_null("n_converted"))
        .withColumn("conversion", col("n_converted") / col("n_searches"))
    )


def search_spelling_suggestions(shop: Shop) -> DataFrame:
    """Suggest the closest catalog word within edit distance 2, if any, for one-word terms that match no product name.

    Ties are broken by highest product count, then alphabetically.
    """
    one_word_searches = get_searches_with_name_term(shop.search_requests).where(
        col("term").rlike(r"\A[a-z]{4,}\z")
    )
    terms = checkpoint(_count_searches_per_term(one_word_searches))
    name = lower("name")
    # An alphabetic term can only occur within an alphabetic token, and there are far fewer distinct tokens than names.
    tokens = shop.products.select(
        explode(regexp_extract_all(name, lit("[a-z]{4,}"), 0)).alias("text")
    )
    matched_terms = (
        wildcard_join(terms.select("term"), tokens.distinct()).select("term").distinct()
    )
    unmatched_terms = checkpoint(terms.join(matched_terms, "term", "left_anti"))
    vocabulary = checkpoint(
        shop.products.select(explode(array_distinct(split(name, " "))).alias("word"))
        .where(col("word").rlike(r"\A[a-z]+\z"))
        .groupBy("word")
        .count()
    )
    suggestions = (
        skew_join(edit_distance_join(unmatched_terms, vocabulary), vocabulary, "word")
        .groupBy("term")
        .agg(F.min(struct("distance", -col("count"), "word")).alias("best"))
    )
    return unmatched_terms.join(suggestions, "term", "left").select(
        "term", "n_searches", col("best.word").alias("suggestion"), "best.distance"
    )


def _count_searches_per_term(searches: DataFrame) -> DataFrame:
    return searches.groupBy("term").agg(count("*").alias("n_searches"))
