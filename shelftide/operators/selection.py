"""Compute exact `ntile` boundaries for each group without sorting the whole group.

A histogram counts prices in bins of equal relative width, so its size does not grow with the row count. Its
exact counts identify the bin that contains each boundary and the number of rows before that bin, so only the
rows in those few bins need to be ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_list,
    collect_set,
    expr,
    row_number,
    size,
    struct,
    when,
)

from shelftide.operators.ordered import segment_rows, with_row_number
from shelftide.sources.scratch import materialize

# Each bin is 0.2% wide, so fewer than 24,000 bins cover every storable price.
PRICE_BIN = "CAST(signum(price) * log1p(abs(CAST(price AS double)) * 100) * 512 AS int)"


def price_bin() -> Column:
    """Return the histogram bin index, which is monotonically non-decreasing in `price`."""
    return expr(PRICE_BIN).alias("bin")


def compute_tile_boundaries(
    rows: DataFrame,
    histogram: DataFrame,
    group: str,
    tiebreakers: Sequence[str],
    tiles: int,
) -> DataFrame:
    """Return the `starts` of all tiles but the first for each `section` (a struct of the group column).

    Each start is a struct of `price` and `tiebreakers`, which must define a total order. As with `ntile`,
    remainder rows go to the first tiles, and empty tiles have no start. `histogram` holds the row `count`
    by group and `price_bin`, which may be split into any number of partial counts.
    """
    section = struct(group).alias("section")
    order_by = ["price", *tiebreakers]
    boundary_bins = materialize(
        _find_boundary_bins(histogram.select(section, "bin", "count"), tiles)
    )
    bin_ids, max_bin_rows, max_group_rows = boundary_bins.agg(
        collect_set("bin"), F.max("count"), F.max("size")
    ).first()
    # A literal IN list lets Spark filter out nearly all rows right after the scan, before any join.
    candidates = rows.filter(
        f"{PRICE_BIN} IN ({', '.join(map(str, bin_ids or [0]))})"
    ).select(section, price_bin(), *order_by)
    bin_rows = candidates.join(
        boundary_bins.select("section", "bin", "ranks"), ["section", "bin"]
    )
    if bin_ids and max_bin_rows > 2 * segment_rows(rows.sparkSession, max_group_rows):
        ranked = with_row_number(
            materialize(bin_rows), "rank", order_by, ["section", "bin"]
        )
    else:
        ranked = bin_rows.withColumn(
            "rank",
            row_number().over(Window.partitionBy("section", "bin").orderBy(*order_by)),
        )
    tile_starts = ranked.filter(array_contains("ranks", col("rank"))).groupBy("section")
    return materialize(tile_starts.agg(collect_list(struct(*order_by)).alias("starts")))


def _find_boundary_bins(histogram: DataFrame, tiles: int) -> DataFrame:
    """Return the bins that contain tile boundaries, with the `ranks` of those boundaries within each bin."""
    running_window = Window.partitionBy("section").orderBy("bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bin_counts = histogram.groupBy("section", "bin").agg(F.sum("count").alias("count"))
    preceding_count = F.sum("count").over(running_window) - col("count")
    group_size = F.sum("count").over(full_window)
    ranks = (
        expr(f"{n} * (size DIV {tiles}) + least({n}, size % {tiles}) - before + 1")
        for n in range(1, tiles)
    )
    ranks_in_bin = array_compact(
        array(*(when(rank.between(1, col("count")), rank) for rank in ranks))
    )
    return (
        bin_counts.withColumns({"before": preceding_count, "size": group_size})
        .withColumn("ranks", ranks_in_bin)
        .filter(size("ranks") > 0)
    )
