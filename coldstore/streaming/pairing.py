"""Join controller records with energy meter frames from the same minute.

Without a watermark, a stream-stream join would keep both feeds in the state store indefinitely.
Instead, each feed is persisted to its own table, and each micro-batch looks up matches only for
the minutes and gateways it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldstore.functions.clock import minute_number, minute_start
from coldstore.gateways.buffers import CONTROLLER_RECORDS, RECORD_KEY, split_messages
from coldstore.gateways.meter_frames import METER_READINGS, decode_frames
from coldstore.operators.joins import join_lookup, tiled_join
from coldstore.operators.reuse import working_copy
from coldstore.sources.definitions import Field, TableDefinition
from coldstore.sources.feeds import GATEWAY_MESSAGES, METER_FRAMES
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import READINGS, STORE_KEY, STORE_ID_FIELD
from coldstore.sources.warehouse import Table, Warehouse
from coldstore.streaming.runner import AVAILABLE_NOW, TriggerConfig, start

COMBINED_READINGS = TableDefinition(
    name="combined_readings",
    description="Controller records with the power that the same gateway metered in their minute",
    labels={"layer": "silver"},
    partition_by="minute",
    cluster_by=(STORE_KEY, "minute"),
    fields=(
        *CONTROLLER_RECORDS.pick(*RECORD_KEY),
        *METER_READINGS.pick("frame_id"),
        STORE_ID_FIELD,
        Field(
            "minute", "timestamp_ntz", "Start of the clock minute, UTC", required=True
        ),
        *READINGS.pick("temp_cabinet", "compressor_status", "power_consumption_kw"),
    ),
)

_JOIN_KEYS = [STORE_KEY, "gateway_id", "minute"]


def join_records_with_frames(records_df: DataFrame, frames_df: DataFrame) -> DataFrame:
    """Join each record to every frame with the same store, gateway and minute.

    A stuck clock can put any number of rows in one minute, so skewed keys are split across tasks.
    """
    required_columns = {*_JOIN_KEYS, *COMBINED_READINGS.columns}
    keyed_dfs = _with_minute(records_df, "timestamp_utc"), _with_minute(
        frames_df, "polled_at"
    )
    projected_dfs = (
        df.select([name for name in df.columns if name in required_columns])
        for df in keyed_dfs
    )
    return tiled_join(*projected_dfs, _JOIN_KEYS).select(COMBINED_READINGS.columns)


def start_pairing(
    messages_df: DataFrame,
    frames_df: DataFrame,
    warehouse: Warehouse,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Persist both feeds and their joined rows, regardless of arrival order or lateness.

    Invalid records and frames are skipped here; the batch decoders quarantine them.
    """
    records_table, frames_table, combined_table = (
        warehouse.table(definition)
        for definition in (CONTROLLER_RECORDS, METER_READINGS, COMBINED_READINGS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_message = F.isnotnull("message_id")
        records_df, _ = split_messages(
            batch_df.filter(is_message).select(GATEWAY_MESSAGES.columns)
        )
        decoded_df, _ = decode_frames(
            batch_df.filter(~is_message).select(METER_FRAMES.columns)
        )
        with working_copy(records_df) as records_df, working_copy(
            decoded_df
        ) as decoded_df:
            records_table.insert_new(records_df, RECORD_KEY)
            frames_table.insert_new(decoded_df, ["frame_id"])
            keyed_dfs = (
                _with_minute(records_df, "timestamp_utc"),
                _with_minute(decoded_df, "polled_at"),
            )
            affected_keys_df = DataFrame.union(
                *(df.select(_JOIN_KEYS) for df in keyed_dfs)
            ).distinct()
            with working_copy(affected_keys_df) as keys_df:
                matching_dfs = (
                    _read_matching_minutes(table, keys_df)
                    for table in (records_table, frames_table)
                )
                combined_table.insert_new(
                    join_records_with_frames(*matching_dfs), [*RECORD_KEY, "frame_id"]
                )

    # Read both feeds in a single query, since concurrent queries could race and miss a match.
    union_df = messages_df.unionByName(frames_df, allowMissingColumns=True)
    return start(COMBINED_READINGS.name, union_df, process_batch, warehouse, pace)


def _with_minute(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("minute", minute_start(minute_number(time_col)))


def _read_matching_minutes(table: Table, keys_df: DataFrame) -> DataFrame:
    existing_df = _with_minute(
        table.read_near(keys_df, "minute"), table.definition.partition_by
    )
    return join_lookup(existing_df, keys_df, _JOIN_KEYS, "left_semi")


def stream_controller_meter_join(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join the controller and meter streams and return the combined readings."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    messages_df = inputs.stream(GATEWAY_MESSAGES, pace.files_per_batch)
    frames_df = inputs.stream(METER_FRAMES, pace.files_per_batch)
    start_pairing(messages_df, frames_df, warehouse, pace).awaitTermination()
    return warehouse.table(COMBINED_READINGS).read().select(COMBINED_READINGS.columns)
