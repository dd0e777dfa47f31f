"""Parallel JDBC reads and writes for the shop's tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from cartloom.schemas import PRIMARY_KEYS, SCHEMAS

_SPLIT_FAN_OUT = 16


@dataclass(frozen=True)
class Database:
    """A JDBC source and sink with caller-supplied connection settings.

    ``properties`` holds JDBC options such as the user and password. If the database uses different table or column
    names, ``relations`` maps a logical table name to its physical name or, for reads, to an aliased subquery.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    rows_per_task: int = 1_000_000
    max_connections: int = 16

    @classmethod
    def from_file(cls, path: str) -> Database:
        """Load this class's fields from a JSON file, which keeps the password off the command line."""
        return cls(**json.loads(Path(path).read_text()))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed. A task retried after committing inserts duplicates."""
        options = {
            "numPartitions": str(self.max_connections),
            "batchsize": "10000",
            **self.properties,
        }
        df.write.jdbc(
            self.url, self.relations.get(name, name), mode="append", properties=options
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a full table in key ranges of at most ``rows_per_task`` rows and cast it to its declared schema."""
        relation = self.relations.get(name, name)
        predicates = self.key_ranges(spark, relation, PRIMARY_KEYS[name])
        df = spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=dict(self.properties)
        )
        typed_df = df.select(
            [
                col(column.name).cast(column.dataType).alias(column.name)
                for column in SCHEMAS[name]
            ]
        )
        return typed_df.coalesce(self.max_connections)

    def key_ranges(
        self, spark: SparkSession, relation: str, keys: Sequence[str]
    ) -> list[str]:
        """Return key range predicates that split a table into partitions of at most ``rows_per_task`` rows."""
        return self._key_ranges(
            spark, relation, [self.quote(column) for column in keys], ["1=1"]
        )

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements sequentially on the database, each in its own transaction."""
        java = spark.sparkContext._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        ) as connection:
            for sql in statements:
                with closing(connection.createStatement()) as jdbc_statement:
                    jdbc_statement.execute(sql)

    def quote(self, column: str) -> str:
        quote_char = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return f"{quote_char}{column}{quote_char}"

    def _key_ranges(
        self,
        spark: SparkSession,
        relation: str,
        keys: Sequence[str],
        predicates: Sequence[str],
    ) -> list[str]:
        """Recursively split partition predicates until each matches at most ``rows_per_task`` rows, where possible.

        Ids are unevenly distributed, so equal-width ranges could produce heavily skewed partitions. Oversized ranges
        are split again, and a single hot key is split on the next key column.
        """
        key, *remaining_keys = keys
        ranges = []
        for predicate, (_, row_count, min_key, max_key) in zip(
            predicates, self._measure(spark, relation, key, predicates), strict=True
        ):
            if row_count <= self.rows_per_task or (
                min_key == max_key and not remaining_keys
            ):
                ranges.append(predicate)
            elif min_key == max_key:
                ranges += self._key_ranges(spark, relation, remaining_keys, [predicate])
            else:
                num_ranges = min(
                    _SPLIT_FAN_OUT, 2 * int(row_count) // self.rows_per_task
                )
                subranges = [
                    f"{predicate} AND {key_range}"
                    for key_range in _build_range_predicates(
                        key, int(min_key), int(max_key), num_ranges
                    )
                ]
                ranges += self._key_ranges(spark, relation, keys, subranges)
        return ranges

    def _measure(
        self, spark: SparkSession, relation: str, key: str, predicates: Sequence[str]
    ) -> list[Row]:
        """Query the database for the row count and min/max key matching each predicate."""
        query = " UNION ALL ".join(
            f"SELECT {index} AS place, COUNT(*) AS n_rows, MIN({key}) AS low_key, MAX({key}) AS high_key "
            f"FROM {relation} WHERE {predicate}"
            for index, predicate in enumerate(predicates)
        )
        return sorted(
            spark.read.jdbc(
                self.url, f"({query}) measured", properties=dict(self.properties)
            ).collect()
        )


def _build_range_predicates(
    key: str, min_key: int, max_key: int, num_ranges: int
) -> list[str]:
    """Build predicates that split ``min_key..max_key`` evenly. The first and last are unbounded to cover all rows."""
    bounds = sorted(
        {
            min_key + 1 + (max_key - min_key) * step // num_ranges
            for step in range(1, num_ranges)
        }
    )
    inner_ranges = [
        f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(bounds)
    ]
    return [
        f"({key} < {bounds[0]} OR {key} IS NULL)",
        *inner_ranges,
        f"{key} >= {bounds[-1]}",
    ]
