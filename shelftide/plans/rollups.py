"""Monthly rollups of the price history, refreshed incrementally by recomputing only the changed months.

A store tracks the version that last modified each month partition. A rollup records its source version in the
same commit as its rows, so a refresh depends only on persisted state. Changed months are fully recomputed
rather than updated with deltas, because a correction or a delete can remove the minimum price.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, trunc, when

from shelftide.functions.dates import day_of
from shelftide.operators.rows import union_all
from shelftide.operators.series import TIME_ORDER
from shelftide.schemas import SERIES_KEY, STORE_TABLES
from shelftide.sources.layout import MonthlyDateRanges, may_contain_months
from shelftide.sources.scratch import materialize, scratch_scope
from shelftide.sources.store import Store, Write
from shelftide.sources.tables import TableProvider


@dataclass(frozen=True)
class RollupRefresh:
    """All rows of a refreshed rollup, with the writes and commit metadata needed to persist them."""

    rows: DataFrame
    writes: list[Write]
    notes: Mapping[str, Any]


@dataclass(frozen=True)
class Rollup:
    """A monthly aggregate table. `summarize` must compute each month from that month's observations only."""

    table: str
    summarize: Callable[[DataFrame], DataFrame]

    def prepare(self, source: TableProvider, output: Store) -> RollupRefresh:
        """Recompute the changed months in one scan. A data folder is unversioned, so it always needs a full refresh."""
        snapshot = (
            dict(root=source.root, version=source.version)
            if isinstance(source, Store)
            else None
        )
        months = self._changed_months(source, snapshot, output.note(self.table))
        if months is None:
            rows = materialize(self.summarize(source.read("price_history")))
            return RollupRefresh(
                rows, [Write("replace", self.table, rows)], {self.table: snapshot}
            )
        unchanged = output.read(
            self.table, lambda folder: not may_contain_months(folder, months)
        )
        if not months:
            return RollupRefresh(unchanged, [], {})
        rows = materialize(
            self.summarize(
                source.read_dates("price_history", MonthlyDateRanges.whole(months))
            )
        )
        return RollupRefresh(
            unchanged.unionByName(rows),
            [output.replace_months(self.table, months, rows)],
            {self.table: snapshot},
        )

    def refresh(self, source: TableProvider, output: Store) -> DataFrame:
        """Refresh the stored rollup in one commit and return it. Skip the commit if it is already up to date."""
        with scratch_scope():
            refresh = self.prepare(source, output)
            if refresh.writes:
                output.commit(*refresh.writes, notes=refresh.notes)
        return output.read(self.table)

    @staticmethod
    def _changed_months(
        source: TableProvider, current: dict | None, earlier: dict | None
    ) -> list[str] | None:
        if (
            current
            and earlier
            and current["root"] == earlier["root"]
            and current["version"] >= earlier["version"]
        ):
            return source.changed_months("price_history", since=earlier["version"])
        return None


def _month_start() -> Column:
    return trunc(day_of("scraped_at"), "month").alias("month_start")


def monthly_figures(prices: DataFrame) -> DataFrame:
    """Compute count, sum, min, max and closing price per series and month. Undated rows group under a null month."""
    return prices.groupBy(*SERIES_KEY, _month_start()).agg(
        count("*").alias("observation_count"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
        max_by("price", struct(*TIME_ORDER)).alias("closing_price"),
    )


def price_levels(prices: DataFrame) -> DataFrame:
    """Return the latest observation and `observation_count` per series, month, price and stock status."""
    levels = prices.groupBy(*SERIES_KEY, _month_start(), "price", "in_stock")
    levels = levels.agg(
        count("*").alias("observation_count"), F.max(struct(*TIME_ORDER)).alias("last")
    )
    return levels.select("*", "last.*").drop("last")


MONTHLY_PRICES = Rollup("monthly_prices", monthly_figures)
PRICE_LEVELS = Rollup("price_levels", price_levels)


def diff_rollups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of `monthly_prices` and return each group's new metrics and `change` type."""
    table = STORE_TABLES[MONTHLY_PRICES.table]
    metrics = struct(*(name for name in table.columns if name not in table.key))
    combined = union_all(
        [
            before.select(*table.key, metrics.alias("old")),
            after.select(*table.key, metrics.alias("new")),
        ]
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
        .otherwise("changed")
    )
    paired = combined.groupBy(*table.key).agg(
        F.max(old).alias("old"), F.max(new).alias("new")
    )
    return paired.select(*table.key, "new.*", change_type.alias("change")).fillna(
        {"observation_count": 0}
    )
