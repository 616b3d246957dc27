"""Idempotent appends and upserts on plain Parquet, for streaming and incremental jobs."""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.sources.location import Location

_BATCH_COLUMN = "_batch"
_DELETED_COLUMN = "_deleted"


class _Part(NamedTuple):
    """A folder of Parquet files containing the changes from batches `first` through `last`."""

    first: int
    last: int
    name: str


def _list_parts(folder: Location) -> list[_Part]:
    matches = (
        re.fullmatch(r"batches_(-?\d+)_(-?\d+)_\w+", name) for name in folder.names()
    )
    return [_Part(int(match[1]), int(match[2]), match[0]) for match in matches if match]


class BatchTable:
    """A single-writer table updated in numbered batches, each committed atomically and exactly once.

    Each batch writes only its own rows to a new part folder, then adds a commit marker to `_commits`.
    Readers see only committed parts, so an interrupted batch is invisible until it is retried.
    If the table has a `key`, reads return the latest row per key. Key columns must not be null.

    Small parts are compacted when the part count exceeds `max_parts`. Parts written by this instance are
    deleted once unused for `retained_batches` batches; parts from earlier runs are left in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        max_parts: int = 24,
        retained_batches: int = 100,
    ):
        self.spark = spark
        self.key = list(key)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._root = Location(spark, path)
        self._commits = self._root / "_commits"
        self._max_parts = max_parts
        self._retained_batches = retained_batches
        self._own_parts: set[_Part] = set()

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there are no commits."""
        return max((part.last for part in _list_parts(self._commits)), default=None)

    def next_batch(self) -> int:
        """Return the next batch ID, for writers that do not assign their own."""
        last_batch_id = self.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        recent: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot immediately preceding batch ID `before`.

        `matching` contains some or all key columns and filters the result to those values. `recent` is an
        optional predicate that lets this lookup skip older files; every version of the matching rows must satisfy it.
        """
        parts = self._current(before)
        if matching is None:
            return self._visible(self._combine(parts))
        scanned_df = (
            self._scan(parts) if recent is None else self._scan(parts).filter(recent)
        )
        matched_df = scanned_df.join(matching, matching.columns, "left_semi")
        return self._visible(
            self._latest(matched_df) if self.key and len(parts) > 1 else matched_df
        )

    def read_batch(self, batch_id: int, with_deleted: bool = False) -> DataFrame:
        """Read the rows appended or upserted by a single recent batch."""
        df = self._scan(
            [
                part
                for part in _list_parts(self._commits)
                if part.first == part.last == batch_id
            ]
        )
        return df.select(*self.schema.names) if with_deleted else self._visible(df)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append rows to a table that has no key."""
        self.upsert(df, batch_id)

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: Column | None = None
    ) -> None:
        """Upsert `df`, which must have one row per key. Delete the keys for which `deleted` is true."""
        self._apply(df, batch_id, batch_id, deleted)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the entire table with `df`."""
        first_batch_id = min(
            (part.first for part in _list_parts(self._commits)), default=batch_id
        )
        self._apply(df, first_batch_id, batch_id)

    def unused_folders(self) -> list[str]:
        """List folders not needed by new readers or a replay of the last batch. Assumes no active writer."""
        last_batch_id = self.last_batch()
        needed = {*self._current(), *self._current(before=last_batch_id)}
        unused = [
            part
            for part in _list_parts(self._root)
            if part not in needed and part.last != last_batch_id
        ]
        return [f"{self._root.path}/{part.name}" for part in unused]

    def _apply(
        self,
        df: DataFrame,
        first_batch_id: int,
        batch_id: int,
        deleted: Column | None = None,
    ) -> None:
        last_batch_id = self.last_batch()
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self._root.path} already holds batch {last_batch_id}, so it cannot take batch {batch_id}. "
                "Was its checkpoint lost or replaced?"
            )
        if batch_id == last_batch_id:
            # A stateful stream commits its state only when its output is consumed, even on replay.
            df.write.format("noop").mode("append").save()
            return
        batch_col = F.lit(batch_id).cast("long").alias(_BATCH_COLUMN)
        deleted_col = (F.lit(False) if deleted is None else deleted).alias(
            _DELETED_COLUMN
        )
        self._write(
            df.select(*self.schema.names, batch_col, deleted_col),
            first_batch_id,
            batch_id,
        )
        self._merge_small_parts()
        self._remove_unused_parts()

    def _write(self, df: DataFrame, first_batch_id: int, last_batch_id: int) -> None:
        """Write and commit a part in a unique folder, so tasks from a failed attempt cannot add files to a retry."""
        part = _Part(
            first_batch_id,
            last_batch_id,
            f"batches_{first_batch_id}_{last_batch_id}_{uuid.uuid4().hex[:12]}",
        )
        df.write.parquet((self._root / part.name).path)
        (self._commits / part.name).touch()
        self._own_parts.add(part)

    def _merge_small_parts(self) -> None:
        """Compact the newest parts. Older parts are rarely rewritten: only once newer ones add up to their size."""
        parts = self._current()
        if len(parts) <= self._max_parts:
            return
        sizes = [(self._root / part.name).size() for part in parts]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        compacted_df = self._combine(parts[start:]).hint("rebalance")
        self._write(compacted_df, parts[start].first, parts[-1].last)

    def _remove_unused_parts(self) -> None:
        batch_ids = sorted({part.last for part in self._own_parts})
        if len(batch_ids) <= self._retained_batches:
            return
        cutoff = batch_ids[-self._retained_batches]
        retained_parts = self._current(before=cutoff)
        for part in [
            part
            for part in self._own_parts
            if part.last < cutoff and part not in retained_parts
        ]:
            (self._commits / part.name).remove()
            (self._root / part.name).remove()
            self._own_parts.remove(part)

    def _current(self, before: int | None = None) -> list[_Part]:
        """Return the smallest set of committed parts that covers all batches, oldest first."""
        selected_parts: list[_Part] = []
        for part in sorted(
            _list_parts(self._commits), key=lambda part: (-part.last, part.first)
        ):
            if before is None or part.last < before:
                selected_parts.append(part)
                before = part.first
        return selected_parts[::-1]

    def _combine(self, parts: list[_Part]) -> DataFrame:
        """Return the latest row per key. The oldest part is large, so it is only filtered with an anti join."""
        if not self.key or len(parts) < 2:
            return self._scan(parts)
        base_df = self._scan(parts[:1])
        changes_df = self._scan(parts[1:])
        return base_df.join(changes_df, self.key, "left_anti").unionByName(
            self._latest(changes_df)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc(_BATCH_COLUMN))
        )
        return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")

    def _scan(self, parts: list[_Part]) -> DataFrame:
        file_schema = (
            StructType(list(self.schema))
            .add(_BATCH_COLUMN, "long")
            .add(_DELETED_COLUMN, "boolean")
        )
        if not parts:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], file_schema).limit(0)
        return self.spark.read.schema(file_schema).parquet(
            *(f"{self._root.path}/{part.name}" for part in parts)
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(_DELETED_COLUMN)).select(*self.schema.names)
