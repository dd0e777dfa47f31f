"""A versioned table store with atomic multi-table commits.

Plain Parquet and JSON have no transactions, so a job writes its output to new subfolders and then adds one small
manifest that lists the subfolders of each table. Readers use the latest manifest. They see all of a run's output
or none of it, earlier versions stay intact, and nothing is ever overwritten or deleted::

    target/_versions/0000000002.json
    target/products/0000000001-5f1c09ab/part-*.parquet
    target/products/0000000002-77e0d3c4/part-*.parquet

A target supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from cartloom.distributed.joins import skew_join, union_all
from cartloom.distributed.key_sets import KeySet, covering_ranges
from cartloom.sources.folders import Folder
from cartloom.sources.scratch import checkpoint, create_scratch_folder

# Compact this many folders with equal commit counts into one, so a long-running stream keeps few folders.
MERGE_FAN_IN = 16

_VERSIONS_DIR = "_versions"
_PARQUET_CODEC = "spark.sql.parquet.compression.codec"
_PART_NAME_PATTERN = re.compile(r"[0-9]{10}-[0-9a-f]{8}")
_COMMIT_NO_COLUMN = "_commit_no"
_TOMBSTONE_COLUMN = "_removed"

logger = logging.getLogger(__name__)


@dataclass
class Table:
    """A table's manifest entry. ``parts`` maps each data folder to the number of commits it contains."""

    schema: dict[str, Any]
    parts: dict[str, int]
    file_format: str = "parquet"
    key: list[str] = field(default_factory=list)


class Store:
    """The latest snapshot of a target folder. Uses a scratch folder if none is given."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        manifest_dir: str = _VERSIONS_DIR,
    ) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else create_scratch_folder(spark, "target")
        )
        self.version = 0
        self.tables: dict[str, Table] = {}
        self.notes: dict[str, Any] = {}
        self._manifests = Folder(spark, f"{self.folder}/{manifest_dir}")
        manifest_files = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        if manifest_files:
            manifest = json.loads(self._manifests.read_text(manifest_files[-1]))
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            self.tables = {
                name: Table(**entry) for name, entry in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return a table's data folders, for tools that read the files directly."""
        return [f"{self.folder}/{part}" for part in self.tables[name].parts]

    def superseded_paths(self) -> list[str]:
        """Return data folders not referenced by this version or its unpublished draft, for a retention policy."""
        tables = [*self.tables.values(), *self.draft().tables.values()]
        referenced_parts = {
            tuple(part.split("/")[:2]) for table in tables for part in table.parts
        }
        return [
            f"{self.folder}/{name}/{part}"
            for name in self.tables
            for part in Folder(self.spark, f"{self.folder}/{name}").names()
            if _PART_NAME_PATTERN.fullmatch(part)
            and (name, part) not in referenced_parts
        ]

    def read(
        self, name: str, keys: KeySet | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read a table's current rows, optionally filtered by ``keys`` and the ``where`` predicate.

        For an upserted table, both filters must use columns that never change for a key, because they are
        applied before deduplicating to the latest row per key.
        """
        table = self.tables[name]
        parts = list(table.parts)

        def scan(selected_parts: list[str]) -> DataFrame:
            df = self._scan(replace(table, parts=dict.fromkeys(selected_parts, 1)))
            df = df if where is None else df.where(where)
            return df if keys is None else keys.pick(df)

        if not table.key:
            return scan(parts)
        if len(parts) == 1:
            latest = scan(parts)
        elif keys is not None:
            latest = _get_latest_records(scan(parts), table.key)
        else:
            # The oldest folder has unique keys and is usually most of the table, so anti-join it without aggregating.
            changes = scan(parts[1:])
            latest = (
                scan(parts[:1])
                .join(changes, table.key, "left_anti")
                .select(changes.columns)
            )
            latest = latest.union(_get_latest_records(changes, table.key))
        return latest.where(~col(_TOMBSTONE_COLUMN)).drop(
            _COMMIT_NO_COLUMN, _TOMBSTONE_COLUMN
        )

    def unseen(self, df: DataFrame, key: str, *table_names: str) -> DataFrame:
        """Anti-join ``df`` against the given tables on ``key``, skipping files outside its key ranges."""
        existing_tables = [name for name in table_names if name in self]
        if not existing_tables:
            return df
        in_range = covering_ranges(df, key)
        existing_keys = union_all(
            self.read(name, where=in_range).select(key) for name in existing_tables
        )
        return skew_join(df, existing_keys, key, "left_anti")

    def with_earlier(
        self,
        df: DataFrame,
        name: str,
        keys: KeySet | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Union ``df`` with a table's stored rows, filtered as in ``read``, if the table exists."""
        return (
            df.unionByName(self.read(name, keys, where).select(df.columns))
            if name in self
            else df
        )

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage writes and publish them atomically as a new version. If anything fails, nothing is published."""
        commit = Commit(self)
        yield commit
        self._publish({**self.tables, **commit.write_all()}, commit.notes)

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace one table and read back the published result."""
        with self.commit() as commit:
            commit.replace(name, df, file_format)
        return self.read(name)

    def draft(self) -> Store:
        """Open a staging branch of this version. Its commits are hidden from readers and survive restarts."""
        draft = Store(self.spark, self.folder, f"_drafts/{self.version:010d}")
        if draft.version == 0:
            draft.version, draft.tables = self.version, dict(self.tables)
        return draft

    def adopt(self, draft: Store) -> None:
        """Atomically publish the tables committed to a draft."""
        self._publish(draft.tables, self.notes)

    def _scan(self, table: Table) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.parts:
            return empty_dataframe(self.spark, schema)
        paths = [f"{self.folder}/{part}" for part in table.parts]
        return self.spark.read.schema(schema).format(table.file_format).load(paths)

    def _publish(self, tables: dict[str, Table], notes: dict[str, Any]) -> None:
        version = self.version + 1
        entries = {name: asdict(table) for name, table in tables.items()}
        manifest = json.dumps(
            {"version": version, "notes": notes, "tables": entries}, indent=1
        )
        self._manifests.create_text(f"{version:010d}.json", manifest)
        self.version, self.tables, self.notes = version, tables, notes
        logger.info("Committed version %d to %s", version, self._manifests.path)


class Commit:
    """Staged writes for a store's next version, at most one per table. ``notes`` is metadata published with them."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.notes = copy.deepcopy(store.notes)
        self._writes: dict[str, Callable[[], Table]] = {}

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        self._plan(name, partial(self._write, name, df, file_format))

    def replace_keyed(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Replace a table with a keyed table that later commits can upsert into."""
        base_df = df.withColumns(
            {_TOMBSTONE_COLUMN: lit(False), _COMMIT_NO_COLUMN: lit(0).cast("bigint")}
        )
        self._plan(name, lambda: replace(self._write(name, base_df), key=list(key)))

    def append(self, name: str, df: DataFrame, lookup_by: Sequence[str] = ()) -> None:
        """Append rows. Compaction sorts them by ``lookup_by`` so that lookups can skip most files."""
        self._plan(name, partial(self._extend, name, df, [], lookup_by))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        retract: DataFrame | None = None,
    ) -> None:
        """Upsert rows by key, writing only the changes. Keys in ``retract`` are deleted unless also in ``df``."""
        changes = df.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if retract is not None:
            deletes = retract.select(*key).distinct().join(df, list(key), "left_anti")
            changes = changes.unionByName(
                deletes.withColumn(_TOMBSTONE_COLUMN, lit(True)),
                allowMissingColumns=True,
            )
        commit_no = (
            sum(self.store.tables[name].parts.values()) if name in self.store else 0
        )
        changes = changes.withColumn(_COMMIT_NO_COLUMN, lit(commit_no).cast("bigint"))
        self._plan(name, partial(self._extend, name, changes, list(key), key))

    def add(self, name: str, deltas: DataFrame, key: Sequence[str]) -> None:
        """Add deltas to the running totals per key, writing only the affected keys."""
        if name in self.store:
            deltas = checkpoint(deltas)
            deltas = self.store.with_earlier(deltas, name, KeySet(deltas.select(*key)))
        sums = [F.sum(column).alias(column) for column in deltas.drop(*key).columns]
        self.upsert(name, deltas.groupBy(*key).agg(*sums), key)

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, only: str | None = None
    ) -> None:
        """Write ``df`` partitioned by ``column``, replacing the whole table or just the partition given by ``only``."""
        self._plan(name, partial(self._write_partitions, name, df, column, only))

    def write_all(self) -> dict[str, Table]:
        """Run the staged writes concurrently and return the new manifest entries."""
        inherit_job_group = inheritable_thread_target(self.store.spark)
        with ThreadPoolExecutor(max(1, len(self._writes))) as pool:
            futures = {
                name: pool.submit(inherit_job_group(write))
                for name, write in self._writes.items()
            }
        return {name: future.result() for name, future in futures.items()}

    def _plan(self, name: str, write: Callable[[], Table]) -> None:
        if name in self._writes:
            raise ValueError(f"{name} is written twice in one commit")
        self._writes[name] = write

    def _new_part(self, name: str) -> str:
        return f"{name}/{self.store.version + 1:010d}-{uuid4().hex[:8]}"

    def _write(
        self, name: str, df: DataFrame, file_format: str = "parquet", commits: int = 1
    ) -> Table:
        part = self._new_part(name)
        writer = df.write.format(file_format)
        if file_format == "parquet":
            # Spark's default codec compresses wallet addresses and ids poorly. A session setting takes precedence.
            writer = writer.option(
                "compression", self.store.spark.conf.get(_PARQUET_CODEC, "zstd")
            )
        writer.save(f"{self.store.folder}/{part}")
        return Table(df.schema.jsonValue(), {part: commits}, file_format)

    def _extend(
        self, name: str, df: DataFrame, key: list[str], sort_columns: Sequence[str]
    ) -> Table:
        old_table = self.store.tables.get(name, Table(df.schema.jsonValue(), {}))
        retained_parts = list(old_table.parts.items())
        parts_to_compact = []
        commits = 1
        while [n_commits for _, n_commits in retained_parts[1 - MERGE_FAN_IN :]] == [
            commits
        ] * (MERGE_FAN_IN - 1):
            parts_to_compact += retained_parts[1 - MERGE_FAN_IN :]
            del retained_parts[1 - MERGE_FAN_IN :]
            commits *= MERGE_FAN_IN
        # The union also validates the columns against the table's schema.
        df = self.store._scan(
            Table(old_table.schema, dict(parts_to_compact))
        ).unionByName(df)
        if sort_columns and parts_to_compact:
            df = (_get_latest_records(df, key) if key else df).orderBy(*sort_columns)
        new_table = self._write(name, df, commits=commits)
        return Table(
            new_table.schema, {**dict(retained_parts), **new_table.parts}, key=key
        )

    def _write_partitions(
        self, name: str, df: DataFrame, column: str, only: str | None
    ) -> Table:
        # Different commits share no base path for partition discovery, so keep the column in the data files too.
        partition_col = f"by_{column}"
        part = self._new_part(name)
        path = f"{self.store.folder}/{part}"
        rebalanced = df.withColumn(partition_col, col(column)).hint(
            "rebalance", partition_col
        )
        rebalanced.write.partitionBy(partition_col).parquet(path)
        new_dirs = [
            child
            for child in Folder(self.store.spark, path).names()
            if child.startswith(partition_col)
        ]
        old_parts = (
            self.store.tables[name].parts
            if only is not None and name in self.store
            else {}
        )
        retained_parts = [
            old_part
            for old_part in old_parts
            if not old_part.endswith(f"/{partition_col}={only}")
        ]
        return Table(
            df.schema.jsonValue(),
            dict.fromkeys(
                retained_parts + [f"{part}/{child}" for child in new_dirs], 1
            ),
        )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            [lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
        .limit(0)
    )


def _get_latest_records(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    values = struct(*[name for name in changes.columns if name not in key])
    latest = changes.groupBy(*key).agg(max_by(values, _COMMIT_NO_COLUMN).alias("_row"))
    return latest.select(*key, "_row.*").select(changes.columns)
