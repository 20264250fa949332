"""Helpers shared by the jobs: loading a data folder's tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from mfgflow.sources.tables import SMALL_TASKS, durable, read_table


class Tables:
    """Lazy access to the tables of one data folder, each read under its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str | Mapping[str, list[str]]):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def put(self, name: str, table: DataFrame) -> None:
        """Use another table of that name from now on, such as one without later rows."""
        self._cache[name] = table

    def once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """A result that several steps of a job share, made and saved when first asked for."""
        if name not in self._cache:
            self._cache[name] = durable(make(), SMALL_TASKS)
        return self._cache[name]

    def many(self, *names: str) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}
