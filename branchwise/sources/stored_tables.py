"""A merge-on-read Parquet table that supports incremental updates without full rewrites."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from branchwise.operators.joins import join_skewed
from branchwise.operators.key_ranges import build_key_range_predicate
from branchwise.operators.ordering import sort_for_output
from branchwise.storage import Folder, Journal, create_empty_df

_METADATA_SCHEMA = "_removed boolean, _step long, _place long"


class _Part(NamedTuple):
    """A subfolder of changes from ``steps`` commits; may supersede older rows if ``replaces``."""

    name: str
    steps: int
    replaces: bool


class StoredTable:
    """A table of rows grouped by ``keys`` and updated in numbered commits, called steps.

    Each step writes only the changed keys to a new part, and readers resolve each key from the
    latest part containing it. Repeating the latest step is a no-op, so micro-batch replays are
    idempotent. Every ``fold_at`` parts covering the same number of steps are compacted into one,
    which keeps the part count low and write amplification logarithmic.

    Each part is globally sorted by the first key, or by its hash for non-integral types. Reads
    that specify the keys they need can therefore skip most of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        fold_at: int = 10,
    ) -> None:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._spark = spark
        self._folder = Folder(spark, path)
        self._journal = Journal(self._folder)
        self._stored = StructType([*fields, *StructType.fromDDL(_METADATA_SCHEMA)])
        self._fold_at = fold_at

    @property
    def last_step(self) -> int:
        """The latest committed step number, or -1 for a new table."""
        return self._journal.latest.get("step", -1)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned by key range.

        With ``near``, the result is a superset of the rows whose first key occurs in ``near``.
        """
        return _drop_tombstones_and_metadata(self._newest(self._parts, near))

    def read_previous(self, near: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but return the snapshot from before the latest step."""
        return _drop_tombstones_and_metadata(self._newest(self._parts[:-1], near))

    def append(self, step: int, df: DataFrame) -> DataFrame:
        """Append ``df``, whose keys must be new, and return the committed rows."""
        return self._commit(step, df, replaces=False)

    def append_new(self, step: int, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key, insert the rows with new keys, and return those rows."""
        existing_keys = self.read(near=df).select(*self.keys)
        new_rows = join_skewed(
            df.dropDuplicates(self.keys), existing_keys, self.keys, "left_anti"
        )
        return self.append(step, new_rows)

    def replace(
        self, step: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows for its keys, and return the committed rows.

        Existing rows for the keys in ``cleared`` are deleted even if ``df`` has no replacements.
        """
        if cleared is not None and self._parts:
            tombstones = cleared.select(*self.keys, F.lit(True).alias("_removed"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        return self._commit(step, df, replaces=True)

    def superseded_paths(self) -> list[str]:
        """Return the paths of unreferenced parts, for a retention policy to delete between runs."""
        active_parts = {part.name for part in self._parts}
        all_parts = {
            name for name in self._folder.names() if name.startswith("changes-")
        }
        return [self._folder / name for name in sorted(all_parts - active_parts)]

    @property
    def _parts(self) -> list[_Part]:
        return [_Part(**part) for part in self._journal.latest.get("parts", [])]

    def _commit(self, step: int, df: DataFrame, replaces: bool) -> DataFrame:
        if step < self.last_step:
            raise ValueError(
                f"{self._folder.path} is at step {self.last_step}, past step {step}"
            )
        if step > self.last_step:
            name = self._write(df.withColumn("_step", F.lit(step)))
            parts = [*self._fold(self._parts), _Part(name, 1, replaces)]
            self._journal.record(
                {"step": step, "parts": [part._asdict() for part in parts]}
            )
        return _drop_tombstones_and_metadata(self._load(self._parts[-1:]))

    def _fold(self, parts: list[_Part]) -> list[_Part]:
        older = parts[: -self._fold_at]
        recent = parts[-self._fold_at :]
        if len(recent) < self._fold_at or recent[0].steps != recent[-1].steps:
            return parts
        compacted = _Part(
            name=self._write(self._newest(recent)),
            steps=sum(part.steps for part in recent),
            replaces=any(part.replaces for part in recent),
        )
        return self._fold([*older, compacted])

    def _newest(self, parts: list[_Part], near: DataFrame | None = None) -> DataFrame:
        """Return each key's rows and tombstones from the latest of ``parts`` containing the key."""
        key_filter = F.lit(True)
        if parts and near is not None:
            key_filter = build_key_range_predicate(
                near.select(self._place().alias("_place")), "_place"
            )
        df = self._load(parts).filter(key_filter)
        upsert_parts = [part for part in parts[1:] if part.replaces]
        if not upsert_parts:
            return df
        changes = self._load(upsert_parts).filter(key_filter)
        latest_steps = changes.groupBy(*self.keys).agg(F.max("_step").alias("_latest"))
        is_current = F.col("_latest").isNull() | (F.col("_step") >= F.col("_latest"))
        return (
            join_skewed(df, latest_steps, self.keys, "left")
            .filter(is_current)
            .drop("_latest")
        )

    def _write(self, df: DataFrame) -> str:
        name = f"changes-{uuid.uuid4().hex}"
        with_sort_key = df.withColumn("_place", self._place()).to(self._stored)
        sort_for_output(with_sort_key, ["_place"]).write.parquet(self._folder / name)
        return name

    def _place(self) -> Column:
        key = self._stored[self.keys[0]]
        value = F.col(key.name).cast(key.dataType)
        return (
            value.cast("long")
            if isinstance(key.dataType, IntegralType)
            else F.xxhash64(value)
        )

    def _load(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return create_empty_df(self._spark, self._stored)
        paths = [self._folder / part.name for part in parts]
        return self._spark.read.schema(self._stored).parquet(*paths)


def _drop_tombstones_and_metadata(df: DataFrame) -> DataFrame:
    return df.filter(F.col("_removed").isNull()).drop("_removed", "_step", "_place")
