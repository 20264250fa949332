"""Deleting rows of any table with everything that depends on them.

Two kinds of foreign keys decide what goes. Over cascading keys a row takes its dependents
along; over restricting keys a row that stays keeps its parent. Which rows stay depends on what
else goes, so tables are decided in the order of their keys: a parent after the tables whose
rows can keep it. The keys have no cycles, so one pass over the tables is enough, and every row
that can go does, in whatever order it was asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfgflow.sources.schema import CASCADING_KEYS, PARTNER_RESTRICTING_KEYS, RESTRICTING_KEYS
from mfgflow.sources.tables import durable


class Deletion:
    """What goes if the ``requested`` ids (one column, ``id``) of some tables are deleted."""

    def __init__(self, tables: dict[str, DataFrame], requested: dict[str, DataFrame]) -> None:
        self.tables, self.requested = tables, requested
        self._verdicts: dict[str, DataFrame | None] = {}

    def verdicts(self, table: str) -> DataFrame | None:
        """Per id requested or taken along: ``blocked_by``, the tables whose staying rows need it.

        None if nothing of this table can go. Ids that the table doesn't have are left out.
        """
        if table not in self._verdicts:
            self._verdicts[table] = self._decide(table) if "id" in self.tables[table].columns else None
        return self._verdicts[table]

    def deleted(self, table: str) -> DataFrame | None:
        verdicts = self.verdicts(table)
        return None if verdicts is None else verdicts.where(F.size("blocked_by") == 0).select("id")

    def staying(self, table: str) -> DataFrame:
        """The table without the rows that go."""
        rows = self._without_parents(table)
        gone = self.deleted(table)
        return rows if gone is None else rows.join(gone, "id", "left_anti")

    def dependents(self, table: str) -> DataFrame:
        """Per id, how many rows go with it directly."""
        counts = [self.tables[child].groupBy(F.col(column).alias("id")).agg(F.count("*").alias("n"))
                  for child, column, parent in CASCADING_KEYS if parent == table]
        none = self.tables[table].select("id", F.lit(0).alias("n")).limit(0)
        return reduce(DataFrame.unionByName, counts, none).groupBy("id").agg(F.sum("n").alias("n_dependents"))

    def _parents_gone(self, table: str) -> list[tuple[str, DataFrame]]:
        gone = [(column, self.deleted(parent)) for child, column, parent in CASCADING_KEYS if child == table]
        return [(column, ids.withColumnRenamed("id", column)) for column, ids in gone if ids is not None]

    def _without_parents(self, table: str) -> DataFrame:
        return reduce(lambda rows, gone: rows.join(gone[1], gone[0], "left_anti"), self._parents_gone(table), self.tables[table])

    def _decide(self, table: str) -> DataFrame | None:
        rows = self.tables[table]
        ids = [rows.join(gone, column, "left_semi").select("id") for column, gone in self._parents_gone(table)]
        if table in self.requested:
            ids.append(rows.join(self.requested[table].select("id"), "id", "left_semi").select("id"))
        if not ids:
            return None
        ids = durable(reduce(DataFrame.union, ids).distinct())
        # Values are counted once before they meet the ids: a third of all rows may need one parent.
        needed = [self.staying(child).groupBy(F.col(column).alias("id")).agg(F.lit(child).alias("child"))
                  for child, column, parent in RESTRICTING_KEYS + PARTNER_RESTRICTING_KEYS if parent == table]
        if not needed:
            return ids.withColumn("blocked_by", F.array().cast("array<string>"))
        blocked = reduce(DataFrame.union, needed).groupBy("id").agg(F.sort_array(F.collect_set("child")).alias("blocked_by"))
        return durable(ids.join(blocked, "id", "left").select(
            "id", F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by")))
