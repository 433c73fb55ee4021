"""Gap-free global numbering of a DataFrame under a sort order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows are
range-partitioned and sorted by the order instead, so each task holds one contiguous slice; each
row gets its index within its slice, and a running total of slice sizes (one small row per
partition) is broadcast back as the offset of each slice. The sorted slices are checkpointed to
the shared checkpoint folder first: this fixes the range boundaries and the row order, so the
slice sizes and the in-slice indexes always come from the same physical layout, even when an
executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galley.session import checkpoint_root

_PART = "__slice"
_ROW = "__slice_row"


def global_row_number(df: DataFrame, order: list[Column], name: str = "pos",
                      cast: str = "bigint") -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key) for the numbering to be stable.
    """
    checkpoint_root(df.sparkSession)
    sorted_slices = (df.repartitionByRange(*order)
                     .sortWithinPartitions(*order)
                     .withColumn(_PART, F.spark_partition_id())
                     .withColumn(_ROW, F.monotonically_increasing_id()))
    frozen = sorted_slices.checkpoint(eager=True)
    sizes = frozen.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the broadcast side is bounded by the partition count.
    offsets = sizes.select(_PART, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__off"))
    in_slice = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return (frozen.join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col("__off") + in_slice + 1).cast(cast))
            .drop(_PART, _ROW, "__off"))
