"""Explode buffered gateway messages into individual controller records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions.validation import first_null_column
from coldstore.sources.definitions import Field, TableDefinition
from coldstore.sources.feeds import CONTROLLER_RECORD, GATEWAY_MESSAGES
from coldstore.sources.inputs import InputTables
from coldstore.sources.quarantine import (
    define_quarantine_table,
    log_rejection_counts,
    split_valid_and_rejected,
)
from coldstore.sources.tables import STORE_KEY
from coldstore.sources.warehouse import Warehouse

RECORD_KEY = ["message_id", "record_index"]

CONTROLLER_RECORDS = TableDefinition(
    name="controller_records",
    description="The controller's records, one row each",
    labels={"layer": "bronze"},
    partition_by="timestamp_utc",
    cluster_by=(STORE_KEY, "timestamp_utc"),
    fields=(
        *GATEWAY_MESSAGES.pick("message_id"),
        Field("record_index", "int", "Its place in the message, from 0", required=True),
        *GATEWAY_MESSAGES.pick(STORE_KEY, "gateway_id", "sent_at"),
        *CONTROLLER_RECORD,
    ),
)
REJECTED_RECORDS = define_quarantine_table(CONTROLLER_RECORDS)


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate messages and explode them into (valid, rejected) records.

    A record is rejected if it is null or has no timestamp.
    """
    records = (
        messages.dropDuplicates(["message_id"])
        .select("*", F.posexplode("readings").alias("record_index", "record"))
        .select("*", "record.*")
    )
    valid_df, rejected_df = split_valid_and_rejected(
        records, first_null_column(["record", "timestamp_utc"])
    )
    return valid_df.select(CONTROLLER_RECORDS.columns), rejected_df.select(
        REJECTED_RECORDS.columns
    )


def ingest_records(warehouse: Warehouse, messages: DataFrame) -> None:
    """Insert new controller records from the messages and quarantine invalid ones."""
    valid_df, rejected_df = split_messages(messages)
    quarantine = warehouse.table(REJECTED_RECORDS)
    quarantine.insert_new(rejected_df, RECORD_KEY)
    log_rejection_counts(quarantine)
    warehouse.table(CONTROLLER_RECORDS).insert_new(valid_df, RECORD_KEY)


def gateway_buffer_split(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest buffered messages as one row per record and return the stored records."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest_records(warehouse, InputTables(spark, data_dir).read(GATEWAY_MESSAGES))
    records = warehouse.table(CONTROLLER_RECORDS).read()
    return records.select(CONTROLLER_RECORDS.columns).drop("gateway_id")
