"""A hash index of a table's IDs, used to find the new IDs in a small batch without a full scan."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstore.sources.folders import create_isolated_writer
from coldstore.sources.warehouse import Table, Warehouse

# Each ID hashes to one of 2 ** 16 slots, and the slot's high bits determine its partition.
_SLOT_BITS = 16
_PARTITION_BITS = 4

# Parquet skips pages using min/max slot statistics, so small pages reduce the I/O per lookup.
_IDS_PER_PAGE = 256

# Maximum number of slot ranges in a lookup predicate.
_MAX_RANGES = 128


class IdIndex:
    """A single-column index, partitioned and sorted by the column's hash.

    It is updated incrementally from the table's files before each lookup, so it stays accurate
    regardless of which job appended the rows. At worst, an interrupted update duplicates some IDs.
    """

    def __init__(self, warehouse: Warehouse, table: Table, column: str):
        self._table, self._column = table, column
        index_dir = warehouse.location / f"_indexes/{table.definition.name}.{column}"
        self._ids = index_dir / "ids"
        self._covered = index_dir / "covered"
        self._ids.make_folder()
        manifests = (
            (entry / "files.txt").read_text() for entry in self._covered.children()
        )
        self._files = {name for manifest in manifests for name in manifest.split()}

    def near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the indexed IDs in `df`, with few false positives if it is small."""
        self._catch_up()
        slots = sorted(self._slotted(df).agg(F.collect_set("slot")).first()[0]) or [-1]
        partitions = {slot >> (_SLOT_BITS - _PARTITION_BITS) for slot in slots}
        schema = self._slotted(self._table.read()).schema
        index_df = self._table.spark.read.schema(schema).parquet(str(self._ids))
        return index_df.filter(F.col("folder").isin(partitions)).filter(
            _build_range_predicate(_compute_covering_ranges(slots))
        )

    def _catch_up(self) -> None:
        if new_files := self._table.file_names() - self._files:
            ids = self._slotted(self._table.read_files(new_files))
            sorted_ids = ids.hint("rebalance", "folder").sortWithinPartitions(
                "folder", "slot"
            )
            writer = create_isolated_writer(sorted_ids).option(
                "parquet.page.row.count.limit", _IDS_PER_PAGE
            )
            writer.parquet(str(self._ids), mode="append", partitionBy="folder")
            (self._covered.new_subfolder() / "files.txt").write_text(
                "\n".join(new_files)
            )
            self._files |= new_files

    def _slotted(self, df: DataFrame) -> DataFrame:
        slot = F.pmod(F.hash(self._column), F.lit(1 << _SLOT_BITS))
        partition = F.shiftright(slot, _SLOT_BITS - _PARTITION_BITS)
        return df.select(self._column, slot.alias("slot"), partition.alias("folder"))


def _compute_covering_ranges(slots: list[int]) -> list[tuple[int, int]]:
    """Return inclusive ranges that cover all the sorted slots, split at the largest gaps."""
    largest_gaps = sorted(pairwise(slots), key=lambda gap: gap[0] - gap[1])[
        : _MAX_RANGES - 1
    ]
    bounds = [
        slots[0],
        *(bound for gap in sorted(largest_gaps) for bound in gap),
        slots[-1],
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def _build_range_predicate(ranges: list[tuple[int, int]]) -> str:
    """Build a SQL predicate that tests by binary search whether `slot` is in the sorted ranges."""
    if len(ranges) == 1:
        return "slot >= {} AND slot <= {}".format(*ranges[0])
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    pivot = upper[0][0]
    return f"(slot < {pivot} AND {_build_range_predicate(lower)} OR slot >= {pivot} AND {_build_range_predicate(upper)})"
