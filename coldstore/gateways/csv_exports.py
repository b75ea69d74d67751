"""Import the CSV files that gateways export from their local databases.

The files have no quoting, and Spark's CSV reader is too lenient for them: it would accept `NaN`,
exponents and padded numbers. Lines are therefore read as text and validated against the patterns
below.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions.validation import first_failed_check
from coldstore.sources.definitions import Field, TableDefinition
from coldstore.sources.feeds import EXPORT_LINES, UPLOADS
from coldstore.sources.inputs import InputTables
from coldstore.sources.quarantine import (
    define_quarantine_table,
    split_valid_and_rejected,
)
from coldstore.sources.tables import READINGS, STORE_KEY
from coldstore.sources.warehouse import Warehouse

# CSV fields in file order, using the warehouse column names.
LINE_FIELDS = (
    *READINGS.pick(STORE_KEY, "timestamp_utc"),
    *READINGS.pick("energy_consumption_kwh", "power_consumption_kw", "power_factor"),
    *UPLOADS.pick("ventilator_state", "condenser_state"),
    *READINGS.pick("defrost_cycle_active", "temp_cabinet", "compressor_status"),
)

# Regex for each field type. Numeric and boolean fields may be empty.
FIELD_PATTERNS = {
    "string": r"[^,]+",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "double": r"(-?\d+(\.\d+)?)?",
    "boolean": r"[01]?",
}

_LINE_HASH = Field(
    "line_hash", "string", "SHA-256 of the line, to load it once", required=True
)

IMPORTED_READINGS = TableDefinition(
    name="gateway_readings",
    description="Readings imported from the gateways' CSV exports",
    labels={"layer": "bronze"},
    partition_by="timestamp_utc",
    cluster_by=(STORE_KEY, "timestamp_utc"),
    fields=(*LINE_FIELDS, _LINE_HASH),
)
REJECTED_LINES = define_quarantine_table(EXPORT_LINES)


def read_export_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Recursively read files as text lines. `line_id` is a hash of the file path and line text."""
    file_path = F.col("_metadata.file_path")
    return spark.read.text(export_dir, recursiveFileLookup=True).select(
        F.xxhash64(file_path, "value").alias("line_id"),
        file_path.alias("file_name"),
        F.col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines and return (typed rows, rejected lines).

    Valid lines are deduplicated, keeping the highest `line_id`. Headers and empty lines are skipped.
    """
    text = F.col("line_text")
    parts = F.split(text, ",")
    parsed_cols = {
        field.name: F.get(parts, index).try_cast(field.type)
        for index, field in enumerate(LINE_FIELDS)
    }
    line_pattern = ",".join(FIELD_PATTERNS[field.type] for field in LINE_FIELDS)
    rejection_reason = first_failed_check(
        {
            "bad_format": text.rlike(rf"\A{line_pattern}\z"),
            "impossible_time": parsed_cols["timestamp_utc"].isNotNull(),
        }
    )
    valid_df, rejected_df = split_valid_and_rejected(
        lines.filter((text != "") & ~text.startswith(f"{STORE_KEY},")), rejection_reason
    )
    deduped_df = valid_df.groupBy(text).agg(F.max("line_id").alias("line_id"))
    return (
        deduped_df.withColumns({**parsed_cols, "line_hash": F.sha2(text, 256)}).drop(
            text
        ),
        rejected_df,
    )


def import_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Insert valid lines that have not been imported yet and quarantine invalid ones."""
    parsed_df, rejected_df = parse_lines(lines)
    warehouse.table(REJECTED_LINES).insert_new(rejected_df, ["file_name", "line_id"])
    warehouse.table(IMPORTED_READINGS).insert_new(parsed_df, ["line_hash"])


def gateway_csv_import(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import gateway CSV lines as typed readings and return the stored readings."""
    warehouse = Warehouse(spark, warehouse_dir)
    import_lines(warehouse, InputTables(spark, data_dir).read(EXPORT_LINES))
    return (
        warehouse.table(IMPORTED_READINGS)
        .read()
        .select([field.name for field in LINE_FIELDS])
    )
