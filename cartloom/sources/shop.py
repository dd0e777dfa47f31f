"""Source-independent access to the shop's stored tables and request logs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from cartloom.schemas import SCHEMAS, STORED_TABLES
from cartloom.session import configure_session
from cartloom.sources.database import Database
from cartloom.sources.store import Store

# A directory with one ``<table>.parquet`` per table, a job's output directory, or a database.
Source = str | Database


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong data type."""


class Shop:
    """Lazily loaded tables, accessed by name as ``shop.products`` or ``shop["products"]``."""

    def __init__(self, loader: Callable[[str], DataFrame]) -> None:
        self._load = cache(loader)

    @classmethod
    def of(cls, **tables: DataFrame) -> Shop:
        """Create a shop from existing DataFrames."""
        return cls(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self._load(name)

    def open(self, *names: str) -> None:
        """Open tables eagerly so that a job fails fast if one is missing or invalid."""
        for name in names:
            self._load(name)

    def replace(self, **tables: DataFrame) -> Shop:
        """Return a new shop with the given tables overridden."""
        return Shop(lambda name: tables[name] if name in tables else self[name])

    def updated_by(self, store: Store) -> Shop:
        """Return a new shop that reads stored tables from ``store`` if present, falling back to this shop."""
        return Shop(
            lambda name: (
                store.read(name)
                if name in STORED_TABLES and name in store
                else self[name]
            )
        )


def open_shop(spark: SparkSession, source: Source, verify: bool = False) -> Shop:
    """Open a source with the declared schemas.

    Spark reads missing Parquet columns as nulls. Jobs that publish output pass ``verify`` to fail on a schema
    mismatch instead, at the cost of reading one Parquet footer per table.
    """
    configure_session(spark)
    if isinstance(source, Database):
        return Shop(partial(source.read, spark))
    return Shop(partial(_read_parquet, spark, source, verify)).updated_by(
        Store(spark, source)
    )


def _read_parquet(
    spark: SparkSession, folder: str, verify: bool, name: str
) -> DataFrame:
    path = f"{folder}/{name}.parquet"
    if verify:
        actual_types = dict(spark.read.parquet(path).dtypes)
        mismatches = [
            f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'missing')}"
            for column in SCHEMAS[name]
            if actual_types.get(column.name) != column.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatch(f"{path}: {'; '.join(mismatches)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
