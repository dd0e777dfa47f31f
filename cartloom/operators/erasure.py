"""Erase the personal data of deleted accounts without changing sales figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower

from cartloom.distributed.joins import skew_join
from cartloom.distributed.ordering import get_next_id
from cartloom.operators import accounts
from cartloom.sources.scratch import checkpoint, materialize_to_parquet
from cartloom.sources.shop import Shop
from cartloom.terms import DELETE

ERASED = "erased"


def without_deleted_users(shop: Shop) -> dict[str, DataFrame]:
    """Apply the account requests and return the five tables that contain emails, with deleted users erased.

    An email is erased if its account was deleted and no remaining account uses it. Its sign-ups, deletions and
    searches are dropped. Its orders and order requests are masked. Passwords are dropped and logs are deduplicated.
    """
    checked_requests = accounts.check_requests(shop.account_requests)
    decisions = checkpoint(
        accounts.decide_requests(
            checked_requests, shop.accounts, get_next_id("user_id", shop.accounts)
        )
    )
    remaining_accounts = checkpoint(accounts.accounts_after(decisions, shop.accounts))
    deleted_emails = (
        decisions.where((col("action") == DELETE) & col("error").isNull())
        .select("email_key")
        .distinct()
    )
    emails_to_erase = deleted_emails.join(
        accounts.holders(remaining_accounts), "email_key", "left_anti"
    )
    placeholders = materialize_to_parquet(
        emails_to_erase.withColumn("placeholder", lit(ERASED))
    )

    def join_placeholders(df: DataFrame, how: str) -> DataFrame:
        return skew_join(
            df.withColumn("email_key", lower("email")), placeholders, "email_key", how
        )

    def drop_erased_users(df: DataFrame) -> DataFrame:
        return join_placeholders(df, "left_anti").select(df.columns)

    def mask_emails(df: DataFrame) -> DataFrame:
        return (
            join_placeholders(df, "left")
            .withColumn("email", coalesce("placeholder", "email"))
            .select(df.columns)
        )

    return {
        "accounts": remaining_accounts,
        "account_requests": drop_erased_users(
            shop.account_requests.drop("password").distinct()
        ),
        "search_requests": drop_erased_users(shop.search_requests.distinct()),
        "shop_orders": mask_emails(shop.shop_orders),
        "order_requests": mask_emails(shop.order_requests.distinct()),
    }
