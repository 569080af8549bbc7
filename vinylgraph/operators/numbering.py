"""Dense row numbers in file order and graph node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered in ranges of 2**14 consecutive positions; one range is
# sorted by one task. A position may stand for many rows (a release for all
# its tracks), and later steps often run in the same tasks, so ranges are small.
DEFAULT_RANGE_BITS = 14


def number_rows(
    df: DataFrame,
    order_col: str,
    out_col: str,
    range_bits: int = DEFAULT_RANGE_BITS,
    then_by: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``out_col`` = 0, 1, 2, ... in ascending ``order_col`` order.

    ``order_col`` must be non-negative (a line or record position) and,
    together with the ``then_by`` columns, unique. The rows are cut into ranges of ``2**range_bits`` positions;
    each range is numbered by one task and shifted by the number of rows in
    all earlier ranges. The table of range sizes holds one row per non-empty
    range, so it stays small however large the input is, and no global sort
    or single-task numbering is needed.
    """
    bucket = F.shiftright(F.col(order_col), range_bits)
    tagged = df.withColumn("_range", bucket)
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_range").orderBy(order_col, *then_by)
    return (
        tagged.join(offsets, "_range")
        .withColumn(out_col, F.col("_offset") + F.row_number().over(within) - 1)
        .drop("_range", "_offset")
    )


def assign_node_ids(
    labelled: list[tuple[str, DataFrame]], id_col: str = "source_id"
) -> list[DataFrame]:
    """Give every row of each table a graph node id unique across labels.

    ``node_id = source id + offset``. The first table has offset 0; each
    later table's offset is the largest node id so far (0 when there is
    none), plus one when that table holds source id 0, so that its id 0
    cannot collide with the previous maximum. An empty table passes the
    offset on. Ids are sparse, not dense.

    The offset is one scalar aggregate per label; returning it to the
    driver moves a single number, not data.
    """
    out: list[DataFrame] = []
    running_max: int | None = None
    for i, (label, table) in enumerate(labelled):
        stats = table.agg(
            F.max(id_col).alias("hi"), F.bool_or(F.col(id_col) == 0).alias("has_zero")
        ).first()
        if i == 0:
            offset = 0
        else:
            offset = (running_max if running_max is not None else 0) + (
                1 if stats["has_zero"] else 0
            )
        out.append(
            table.withColumn("node_id", F.col(id_col) + F.lit(offset).cast("bigint"))
            .withColumn("label", F.lit(label))
        )
        if stats["hi"] is not None:
            label_max = stats["hi"] + offset
            running_max = label_max if running_max is None else max(running_max, label_max)
    return out
