"""Per-order state, persisted across micro-batches and restarts.

Commands apply in ``seq`` order however late they arrive, and open orders never expire, so a watermark cannot evict an
order's state. The target therefore stores the few commands that determine each order's progress. A micro-batch loads
them for the affected orders and replays them with the batch operators, which also handle skew from hot order keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartloom.distributed.key_sets import KeySet
from cartloom.operators import lifecycle
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop
from cartloom.sources.store import Commit

CANDIDATES_TABLE = "contenders"


@dataclass(frozen=True)
class TrackedBatch:
    """A micro-batch's ``checked`` commands, the keys of the affected ``orders``, and their current ``progress``."""

    checked: DataFrame
    orders: KeySet
    progress: DataFrame


def track_orders(
    batch: DataFrame, shop: Shop, commit: Commit, extra_ids: DataFrame | None = None
) -> TrackedBatch:
    """Replay the orders in a decoded batch or in ``extra_ids``, and persist the commands that may still affect them."""
    batch_ids = batch.select("order_id")
    order_keys = KeySet(
        batch_ids if extra_ids is None else batch_ids.unionByName(extra_ids)
    )
    filtered_shop = shop.replace(
        shop_orders=order_keys.pick(shop.shop_orders),
        escrows=order_keys.pick(shop.escrows),
    )
    checked = checkpoint(lifecycle.check_commands(batch, filtered_shop))
    progress = checkpoint(
        lifecycle.order_progress(
            commit.store.with_earlier(checked, CANDIDATES_TABLE, order_keys)
        )
    )
    commit.append(
        CANDIDATES_TABLE,
        lifecycle.get_candidate_commands(checked, progress),
        lookup_by=["order_id"],
    )
    return TrackedBatch(checked, order_keys, progress)
