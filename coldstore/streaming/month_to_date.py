"""Incrementally updated month-to-date headline KPIs for each active store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coldstore.kpis.monthly import aggregate_store_months
from coldstore.sources.definitions import Field, TableDefinition
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import KPIS, READINGS, STORE_KEY
from coldstore.sources.warehouse import Warehouse
from coldstore.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_upserts

MONTH_TO_DATE = TableDefinition(
    name="kpi_month_to_date",
    description="The headline KPIs of each active store and month, as of the latest batch",
    labels={"layer": "gold", "data_type": "kpi"},
    partition_by="report_month",
    cluster_by=(STORE_KEY,),
    fields=(
        *KPIS.pick(STORE_KEY, "report_month", "total_energy_kwh", "energy_per_sqm"),
        *KPIS.pick("avg_power_kw", "peak_power_kw", "compressor_runtime_hours"),
        *KPIS.pick("temp_deviation_hours", "alarm_count"),
        Field(
            "last_reading_at",
            "timestamp_ntz",
            "Time of the month's newest reading, UTC",
        ),
    ),
)


def start_month_to_date(
    readings_df: DataFrame,
    stores_df: DataFrame,
    warehouse: Warehouse,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Run the batch KPI aggregation on a stream and upsert the store-months that change."""
    table = warehouse.table(MONTH_TO_DATE)
    kpis_df = aggregate_store_months(readings_df, stores_df).select(
        MONTH_TO_DATE.columns
    )
    return start_upserts(kpis_df, table, [STORE_KEY, "report_month"], warehouse, pace)


def stream_month_to_date_kpis(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream readings into the month-to-date KPI table and return its contents."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    readings_df = inputs.stream(READINGS, pace.files_per_batch)
    start_month_to_date(readings_df, inputs.stores, warehouse, pace).awaitTermination()
    return warehouse.table(MONTH_TO_DATE).read().select(MONTH_TO_DATE.columns)
