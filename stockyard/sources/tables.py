"""Access to the trading tables by name.

A ``Tables`` object hands out one DataFrame per table. Tables are read lazily from
``<folder>/<name>.parquet`` the first time they are asked for, so a job touches only the
files it needs, and the Parquet scan keeps Catalyst's column pruning and filter pushdown.
Tests can instead pass ready-made DataFrames, which is how edge cases are exercised
without any files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Named DataFrames over one folder of Parquet tables."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"table {name!r} was not supplied and no folder is set")
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy where some tables are replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)


def as_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept either a folder of Parquet tables or a ready ``Tables`` object."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)
