"""Running sums over a long ordered sequence without sorting it in one task.

A window ``partitionBy(group).orderBy(...)`` sorts each group in a single
task; a group holding a third of all rows would stall the job there.
:func:`sums_before` computes the same exclusive running sums in three levels,
each a window over pieces of bounded size:

1. rows are numbered inside small *cells* (a window per cell),
2. cell totals are summed inside coarse *blocks* of consecutive cells,
3. block totals are summed inside the group (one row per block).

A row's result is its block's offset plus its cell's offset plus its own
offset in the cell.  The caller chooses the cells and blocks as columns that
follow the order: every row of an earlier block, and of an earlier cell of
the same block, must come earlier in the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

# NULL block and cell values are replaced by the smallest long, so they sort first.
NULL_FIRST = -(2**63)


def _before(partition: list, order: list) -> Window:
    return Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _key(col: Column) -> Column:
    return F.coalesce(col.cast("bigint"), F.lit(NULL_FIRST))


def sums_before(df: DataFrame, values: list[str], group: list[str], block: Column,
                cell: list[Column], row_order: list[str], suffix: str = "_before") -> DataFrame:
    """Add ``v + suffix`` for each column v: the sum of v over earlier rows of its group.

    The order within a group is (block, *cell, *row_order); ``block`` and the
    ``cell`` columns are integer columns computed from the row, and NULLs
    sort first, as in an ascending window.  ``group`` columns are never NULL.
    """
    return running(df, values, group, block, cell, row_order, how="sum", suffix=suffix)


def running(df: DataFrame, values: list[str], group: list[str], block: Column, cell: list[Column],
            row_order: list[str], how: str = "sum", inclusive: bool = False,
            suffix: str = "_before") -> DataFrame:
    """Add ``v + suffix`` for each column v: the running ``how`` ('sum' or 'max') of v.

    The running value covers the earlier rows of the group, and the row itself
    when ``inclusive``; an empty sum is 0, an empty max NULL.  Order, blocks
    and cells are as in :func:`sums_before`.

    ``df`` is read once: cell totals come out of the same window pass that
    numbers the rows, and the final join is on that pass's partitioning, so
    only the (small) per-cell table is shuffled again.
    """
    agg = {"sum": F.sum, "max": F.max}[how]

    def empty(col: Column) -> Column:
        return F.coalesce(col, F.lit(0)) if how == "sum" else col

    block_col = "_prefix_block"
    cell_cols = [f"_prefix_cell{i}" for i in range(len(cell))]
    keyed = df.withColumn(block_col, _key(block))
    for name, col in zip(cell_cols, cell):
        keyed = keyed.withColumn(name, _key(col))
    cell_key = [*group, block_col, *cell_cols]
    block_key = [*group, block_col]

    cell_order = Window.partitionBy(*cell_key).orderBy(*row_order)
    in_cell = cell_order.rowsBetween(Window.unboundedPreceding, -1 if not inclusive else 0)
    whole_cell = cell_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = keyed.withColumn("_prefix_first", F.row_number().over(cell_order) == 1)
    for v in values:
        rows = rows.withColumn(f"_row_{v}", empty(agg(v).over(in_cell))).withColumn(
            f"_cell_total_{v}", agg(v).over(whole_cell)
        )

    cells = rows.filter("_prefix_first").select(*cell_key, *[f"_cell_total_{v}" for v in values])
    in_block = _before(block_key, cell_cols)
    for v in values:
        cells = cells.withColumn(f"_cell_{v}", empty(agg(f"_cell_total_{v}").over(in_block)))

    blocks = cells.groupBy(*block_key).agg(*[agg(f"_cell_total_{v}").alias(f"_block_total_{v}") for v in values])
    in_group = _before(group, [block_col])
    for v in values:
        blocks = blocks.withColumn(f"_block_{v}", empty(agg(f"_block_total_{v}").over(in_group)))

    offsets = cells.select(*cell_key, *[f"_cell_{v}" for v in values]).join(
        blocks.select(*block_key, *[f"_block_{v}" for v in values]), block_key
    )
    out = rows.join(offsets, cell_key)
    for v in values:
        parts = [F.col(f"_row_{v}"), F.col(f"_cell_{v}"), F.col(f"_block_{v}")]
        out = out.withColumn(f"{v}{suffix}", parts[0] + parts[1] + parts[2] if how == "sum" else F.greatest(*parts))
    temp = [block_col, *cell_cols, "_prefix_first"] + [
        f"_{kind}_{v}" for v in values for kind in ("row", "cell_total", "cell", "block")
    ]
    return out.drop(*temp)


def ranked(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: each row's place, from 1, in its group by ``order``, which must leave no ties.

    Rows are dealt in ranges of (group, order), so a large group is ranked by
    many tasks, and each range continues where the one before it ended.  The
    ranges are written down first: a task that runs again sees the same ones.
    """
    ranges = materialize(df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(_before(group, ["_range"])), F.lit(0))
    within = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order))
    return (
        ranges.withColumn(name, within).join(sizes.withColumn("_earlier", before), [*group, "_range"])
        .withColumn(name, F.col(name) + F.col("_earlier")).drop("_range", "_size", "_earlier")
    )
