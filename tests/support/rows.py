"""Row builders for small test datasets. All people, wallets and passwords in the tests are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartloom.schemas import SCHEMAS

START = datetime(2024, 9, 1, tzinfo=UTC)
ZERO_ADDRESS = "0x" + "0" * 40
# Dummy password, used only in tests.
PASSWORD = "Made-up-password-1"


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def wallet(wallet_id: int) -> str:
    return f"0xabc{wallet_id:037x}"


def product(product_id: int, name: str | None = None, price: str = "1.00") -> tuple:
    return (product_id, name or f"Thing {product_id}", Decimal(price))


def order(
    order_id: int,
    status: str = "CREATED",
    email: str = "ann@shop.test",
    total: str = "1.00",
    when: datetime = START,
) -> tuple:
    return (order_id, when, Decimal(total), status, email)


def item(
    order_id: int, product_id: int, quantity: int = 1, price: str = "1.00"
) -> tuple:
    return (order_id, product_id, Decimal(price), quantity)


def escrow(
    order_id: int,
    state: str = "Created",
    customer: int = 1,
    courier: str = ZERO_ADDRESS,
    amount: int = 100,
) -> tuple:
    return (order_id, state, wallet(customer), courier, Decimal(amount))


def log_row(seq: int, *values: object, when: datetime | None = None) -> tuple:
    """Build a log row with both timestamps set to ``when``, which defaults to ``seq`` seconds after ``START``."""
    when = when or at(seconds=seq)
    return (seq, when, when, *values)


def order_body(*entries: tuple[object, object], address: object = wallet(1)) -> str:
    requests = [
        {"id": product_id, "quantity": quantity} for product_id, quantity in entries
    ]
    return json.dumps({"requests": requests, "address": address})


def command(
    seq: int,
    action: str,
    order_id: object,
    party: int | str = 1,
    balance: int | None = None,
    **log_kwargs: datetime,
) -> tuple:
    """Build a command row with the required role. ``party`` is the courier for a pick-up and the caller otherwise."""
    address = wallet(party) if isinstance(party, int) else party
    if action == "pick_up":
        return log_row(
            seq,
            action,
            ["courier"],
            json.dumps({"id": order_id, "address": address}),
            None,
            None,
            None,
            **log_kwargs,
        )
    return log_row(
        seq,
        action,
        ["customer"],
        json.dumps({"id": order_id}),
        address,
        balance,
        None,
        **log_kwargs,
    )


def sign_up(
    seq: int,
    email: str | None,
    password: str | None = PASSWORD,
    forename: str | None = "Ann",
) -> tuple:
    return log_row(seq, "register_customer", email, forename, "Lee", password)


def deletion(seq: int, email: str | None) -> tuple:
    return log_row(seq, "delete", email, None, None, None)


def make_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, StructType.fromDDL(schema_ddl)))


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_feed_batches(
    feeds_root: Path, log_name: str, *batches: Sequence[tuple]
) -> None:
    """Append one Parquet file per batch to a log's feed, with increasing mtimes so they are read in order."""
    feed_dir = feeds_root / log_name
    feed_dir.mkdir(parents=True, exist_ok=True)
    for batch_index, rows in enumerate(batches, len(list(feed_dir.iterdir()))):
        path = feed_dir / f"{batch_index}.parquet"
        pq.write_table(make_arrow_table(rows, SCHEMAS[log_name]), path)
        os.utime(path, (START.timestamp() + batch_index,) * 2)
