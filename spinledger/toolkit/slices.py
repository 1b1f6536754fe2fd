"""Range-partition a table by one column, writing each slice to its own folder."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spinledger.toolkit.folders import Folder
from spinledger.toolkit.ordered import BLOCK, with_quantile_blocks
from spinledger.toolkit.scratch import scratch_folder

SliceWriter = Callable[[DataFrame, Folder, Sequence[str]], None]


def write_parquet(rows: DataFrame, folder: Folder, subfolders: Sequence[str]) -> None:
    """Write `rows` as Parquet, partitioned by the `subfolders` columns."""
    rows.write.partitionBy(*subfolders).parquet(folder.path)


def iter_ordered_slices(
    rows: DataFrame,
    order_col: str | Column,
    num_slices: int,
    writer: SliceWriter = write_parquet,
) -> Iterator[Folder]:
    """Yield up to `num_slices` folders with similar row counts, by ascending numeric `order_col`.

    All slices are written in one pass without a shuffle and are deleted when iteration ends.
    """
    scratch = scratch_folder(rows.sparkSession, "slices")
    folder = scratch / "slices"
    keyed_df = rows.withColumn(
        "slice_order", col(order_col) if isinstance(order_col, str) else order_col
    )
    try:
        writer(
            with_quantile_blocks(keyed_df, "slice_order", num_slices).drop(
                "slice_order"
            ),
            folder,
            [BLOCK],
        )
        for name in sorted(
            folder.names(), key=lambda name: int(name.partition("=")[2])
        ):
            yield folder / name
    finally:
        scratch.discard()
