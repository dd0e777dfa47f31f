"""Streaming catalog import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.distributed.key_sets import KeySet
from cartloom.operators import catalog
from cartloom.plans import steps
from cartloom.sources.shop import Source, open_shop
from cartloom.sources.store import Commit, Store
from cartloom.sources.uploads import uploads_from_log
from cartloom.streaming.feeds import Feeds


def stream_catalog_uploads(
    spark: SparkSession, source: Source, feeds: Feeds, target: str | None = None
) -> DataFrame:
    """Import uploads as they arrive, validating each against the catalog as updated by earlier uploads.

    An imported product can be ordered immediately, so it is never retracted. The feed should therefore deliver uploads
    in id order; an out-of-order upload is validated on arrival. The target stores the sorted product names and the
    next available ids, so a micro-batch scans neither products nor product-category links.
    """
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)
    if "product_names" not in store:
        snapshot = shop.updated_by(store)
        with store.commit() as initial_commit:
            initial_commit.append(
                "product_names",
                catalog.name_keys(snapshot.products).orderBy("name_key"),
            )
            initial_commit.notes["free_ids"] = catalog.free_ids(
                snapshot.products, snapshot.product_categories
            )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        current_shop = shop.updated_by(store)
        uploads = steps.pending_uploads(uploads_from_log(batch), store)
        existing_names = store.read(
            "product_names", KeySet(catalog.uploaded_names(uploads))
        )
        decisions = catalog.decide_uploads(uploads, existing_names)
        product_id, link_id = commit.notes["free_ids"]
        additions = catalog.catalog_additions(
            decisions.accepted_lines, current_shop, [product_id, link_id]
        )
        steps.add_to_catalog(decisions, additions, current_shop, commit)
        commit.append(
            "product_names",
            catalog.name_keys(additions.products),
            lookup_by=["name_key"],
        )
        commit.notes["free_ids"] = [
            product_id + additions.products.count(),
            link_id + additions.links.count(),
        ]

    feeds.follow(
        "catalog_uploads", feeds.read(spark, "catalog_uploads"), store, process_batch
    )
    return catalog.imported_products(
        store.read("product_origins"), shop.updated_by(store)
    ).select("upload_id", "line_no", "product_id", "name", "price", "categories")
