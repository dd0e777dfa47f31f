"""Jobs that maintain the accounts table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartloom.distributed.joins import union_all
from cartloom.operators import accounts, erasure
from cartloom.plans import steps, tables
from cartloom.schemas import STORED_TABLES
from cartloom.sources.shop import Source, open_shop
from cartloom.sources.store import Store
from cartloom.terms import DELETE, SIGN_UP_ROLES


def account_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """List every account with its role."""
    return accounts.account_profiles(open_shop(spark, source).accounts)


def registration_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each sign-up's fields, email and password against the stored accounts without applying it."""
    shop = open_shop(spark, source)
    return accounts.registration_checks(shop.account_requests, shop.accounts)


def register_accounts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply only the sign-ups (the first valid one per email), publish the accounts, and return the new accounts."""
    store = _apply_account_requests(
        spark, source, target, col("action").isin(*SIGN_UP_ROLES)
    )
    sign_ups = store.read("accepted_account_requests").select("user_id", "seq")
    return sign_ups.join(store.read("accounts"), "user_id")


def delete_accounts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply only the deletions, publish the remaining accounts, and return each deletion's outcome."""
    is_deletion = col("action") == DELETE
    return _read_verdicts(
        _apply_account_requests(spark, source, target, is_deletion), is_deletion
    )


def apply_account_requests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply sign-ups and deletions in arrival order, publish the accounts, and return each request's outcome.

    A deleted account's email can register again under a new id. ``user_id`` is the account added or removed. Rejected
    requests are written to ``rejected_account_requests``. Passwords are never written.
    """
    return _read_verdicts(
        _apply_account_requests(spark, source, target, lit(True)), lit(True)
    )


def erase_deleted_users(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Erase deleted users from accounts, orders and logs containing emails, publish those tables, and list their rows.

    Orders are retained with the email masked as 'erased', so the sales reports don't change. The job needs a dedicated
    target, because records written by other jobs would still identify those users.
    """
    store = Store(spark, target)
    if store.tables and not store.notes.get("is_erased"):
        raise ValueError(
            f"{store.folder} holds other jobs' tables; erase_deleted_users needs its own target"
        )
    redacted_tables = erasure.without_deleted_users(
        open_shop(spark, source, verify=True)
    )
    with store.commit() as commit:
        commit.notes["is_erased"] = True
        for name, df in redacted_tables.items():
            commit.replace(
                name, tables.as_published(name, df) if name in STORED_TABLES else df
            )
    return tables.listing(store, list(redacted_tables), "email")


def _apply_account_requests(
    spark: SparkSession, source: Source, target: str | None, is_wanted: Column
) -> Store:
    shop = open_shop(spark, source, verify=True)
    store = Store(spark, target)
    with store.commit() as commit:
        steps.apply_account_requests(
            shop.account_requests.where(is_wanted), shop, commit
        )
    return store


def _read_verdicts(store: Store, is_wanted: Column) -> DataFrame:
    table_names = ("accepted_account_requests", "rejected_account_requests")
    return union_all(store.read(name, where=is_wanted) for name in table_names).select(
        "seq", "user_id", "error"
    )
