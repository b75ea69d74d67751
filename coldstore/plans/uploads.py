"""Enrich raw uploads and append them to the bronze table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.defaults import RUN_TIME
from coldstore.energy.consumption import accumulate_energy
from coldstore.functions.clock import timestamp_literal
from coldstore.functions.electrical import (
    PHASE_CURRENTS,
    clipped_power,
    current_per_phase,
)
from coldstore.functions.measures import ALARM_TYPES, alarm_rules
from coldstore.functions.validation import first_null_column
from coldstore.operators.joins import join_lookup, filter_new_rows
from coldstore.operators.readings import with_target_temp
from coldstore.operators.reuse import materialize_large
from coldstore.plans.deployment import get_or_create_bronze
from coldstore.plans.staging import failed_retention_check
from coldstore.sources.definitions import Field
from coldstore.sources.feeds import UPLOADS
from coldstore.sources.inputs import InputTables
from coldstore.sources.quarantine import (
    define_quarantine_table,
    log_rejection_counts,
    split_valid_and_rejected,
)
from coldstore.sources.tables import READINGS, STORE_KEY
from coldstore.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_UPLOADS = define_quarantine_table(
    UPLOADS, *READINGS.pick("ingestion_timestamp")
)

_OUTPUT_COLUMNS = (
    "measurement_id",
    STORE_KEY,
    "timestamp_utc",
    "power_consumption_kw",
    "energy_consumption_kwh",
    *PHASE_CURRENTS,
    *(f"alarm_{alarm}" for alarm in ALARM_TYPES),
    "ingestion_timestamp",
    "source_system",
    "ventilator_state",
    "condenser_state",
)


def enrich_uploads(
    uploads: DataFrame, stores: DataFrame, load_time: datetime
) -> DataFrame:
    """Add derived columns: cumulative energy, phase currents, alarm flags and ingestion time.

    Cumulative energy resets with each load and is computed from the raw power values, before
    negative power is clipped to zero.
    """
    join_keys = [STORE_KEY, "timestamp_utc"]
    cumulative_energy = accumulate_energy(
        uploads, F.sum("power_consumption_kw")
    ).select(*join_keys, F.col("cumulative_kwh").alias("energy_consumption_kwh"))
    derived_columns = {
        "power_consumption_kw": clipped_power(),
        **dict.fromkeys(PHASE_CURRENTS, current_per_phase(clipped_power())),
        **{f"alarm_{alarm}": rule for alarm, rule in alarm_rules().items()},
        "ingestion_timestamp": timestamp_literal(load_time),
        "source_system": F.coalesce(
            "source_system", F.expr(READINGS.default("source_system"))
        ),
    }
    with_energy = join_lookup(uploads, materialize_large(cumulative_energy), join_keys)
    return (
        with_target_temp(with_energy, stores, "left")
        .withColumns(derived_columns)
        .drop("target_operation_temp")
    )


def append_uploads(
    warehouse: Warehouse, uploads: DataFrame, stores: DataFrame, load_time: datetime
) -> DataFrame:
    """Enrich uploads, append them to bronze with schema evolution, and return the appended rows.

    Rows are not deduplicated, either within the batch or against earlier loads. `load_time`
    identifies the load, so a retry with the same value is idempotent and appends only the missing
    rows. Bronze reads are limited to the newly written files and, on retry, the affected days.
    """
    quarantine = warehouse.table(REJECTED_UPLOADS)
    bronze = warehouse.table(READINGS)
    rejection_reason = F.coalesce(
        first_null_column(READINGS.required), failed_retention_check(bronze)
    )
    valid, rejected = split_valid_and_rejected(uploads, rejection_reason)
    rejected = rejected.withColumn("ingestion_timestamp", timestamp_literal(load_time))
    to_append = enrich_uploads(valid, stores, load_time)
    if bronze.is_retry(f"{load_time:%Y%m%dT%H%M%S%f}"):
        is_current_load = F.col("ingestion_timestamp") == timestamp_literal(load_time)
        to_append = filter_new_rows(
            to_append,
            bronze.read_around(valid).filter(is_current_load),
            READINGS.required,
        )
        already_quarantined = quarantine.read().filter(is_current_load)
        rejected = rejected.select(REJECTED_UPLOADS.columns).exceptAll(
            already_quarantined
        )

    quarantine.append(rejected)
    log_rejection_counts(quarantine)
    bronze.add_columns(_infer_fields(uploads))
    to_append = materialize_large(to_append)
    appended = bronze.append_and_read_back(to_append)
    if (actual_count := appended.count()) != (expected_count := to_append.count()):
        raise RuntimeError(
            f"{bronze.name} gained {actual_count} rows, not {expected_count}"
        )
    log.info("appended %d rows to %s", actual_count, bronze.name)
    return appended


def _infer_fields(uploads: DataFrame) -> list[Field]:
    declared_fields = {column.name: column for column in UPLOADS.fields}
    return [
        declared_fields.get(name) or Field(name, dtype, "Added by a sender")
        for name, dtype in uploads.dtypes
    ]


def sensor_append_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Enrich the raw uploads, append them to bronze, and read the appended rows back."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    get_or_create_bronze(warehouse, inputs)
    return append_uploads(
        warehouse, inputs.read(UPLOADS), inputs.stores, run_time
    ).select(*_OUTPUT_COLUMNS)
