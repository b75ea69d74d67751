"""DataFrame size checks used to choose join and write strategies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

MEGABYTE = 1024 * 1024

# Maximum in-memory size of a broadcast table.
BROADCAST_LIMIT_BYTES = 128 * MEGABYTE

# A broadcast is first built on the driver heap, where it takes several times the size of its rows.
_MAX_HEAP_FRACTION = 1 / 32

# The optimizer reports compressed sizes, so only trust estimates well below the broadcast limit.
_SMALL_TABLE_BYTES = 4 * MEGABYTE


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job.

    It tends to overestimate after filters and aggregations.
    """
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(rows: DataFrame) -> int:
    """Scan `rows` to measure their in-memory size. Nested columns are not supported."""
    fields = rows.schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in fields):
        raise TypeError(f"cannot measure nested columns: {rows.schema.simpleString()}")
    var_length_cols = [
        field.name
        for field in fields
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in var_length_cols),
        F.lit(8 * (len(fields) + 1)),
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and `rows` is small enough to broadcast."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    driver_heap_bytes = (
        rows.sparkSession._jvm.java.lang.Runtime.getRuntime().maxMemory()
    )
    limit_bytes = min(BROADCAST_LIMIT_BYTES, driver_heap_bytes * _MAX_HEAP_FRACTION)
    return (
        estimate_size_bytes(rows) <= _SMALL_TABLE_BYTES
        or measure_size_bytes(rows) <= limit_bytes
    )
