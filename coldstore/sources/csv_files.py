"""Read and write CSV exports that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldstore.operators.cumulative import with_running_total
from coldstore.sources.folders import Location

# RFC 4180 quoting, with no trimming. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads "" as null unless `nullValue` is set to another string. Empty fields stay null.
_NULL_SENTINEL = "\0null\0"


def write_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write `df` as CSV to the subdirectory `name` and read it back.

    Overwrites a previous export of the same name, but never a directory created by anything else.
    """
    output_root = Location(df.sparkSession, output_dir)
    export_dir = output_root / name
    marker = output_root / f"_exports/{name}"
    if export_dir.exists() and not marker.exists():
        raise FileExistsError(f"{export_dir} exists and is not an earlier export")
    marker.touch()
    df.write.options(**_CSV_OPTIONS).csv(str(export_dir), mode="overwrite")
    return read_csv(df.sparkSession, str(export_dir), df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on any row that does not match the schema."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST")


def with_position(export_df: DataFrame) -> DataFrame:
    """Add a 1-based `position` column to a freshly read export, ordered by part file and row."""
    # Multiline CSV files are not splittable, so a single task numbers each file's rows in order.
    with_row_ids = export_df.withColumns(
        {
            "_file": F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast(
                "long"
            ),
            "_line": F.monotonically_increasing_id(),
            "_one": F.lit(1),
        }
    )
    numbered = with_running_total(
        with_row_ids, [], "_line", F.col("_file"), "_one", "position"
    )
    return numbered.select(*export_df.columns, "position")
