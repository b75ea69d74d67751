"""Head office benchmark leaderboard, built from the KPI messages that stores publish."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldstore.functions.clock import month_of
from coldstore.functions.validation import first_null_column
from coldstore.operators.cumulative import with_rank
from coldstore.operators.picking import last_per_key
from coldstore.sources.definitions import TableDefinition
from coldstore.sources.feeds import STORE_REPORTS
from coldstore.sources.inputs import InputTables
from coldstore.sources.quarantine import (
    define_quarantine_table,
    split_valid_and_rejected,
)
from coldstore.sources.tables import KPIS, STORE_KEY
from coldstore.sources.warehouse import Warehouse
from coldstore.streaming.runner import AVAILABLE_NOW, TriggerConfig, start

_REPORTED_KPI_COLUMNS = (STORE_KEY, "report_month", "energy_per_sqm")

REPORTED_KPIS = TableDefinition(
    name="stated_kpis",
    description="Each store's latest statement of its energy per square metre for a month",
    labels={"layer": "gold", "data_type": "kpi"},
    partition_by="report_month",
    cluster_by=(STORE_KEY,),
    fields=(
        *KPIS.pick(*_REPORTED_KPI_COLUMNS),
        *STORE_REPORTS.pick("report_id", "published_at"),
    ),
)
REJECTED_REPORTS = define_quarantine_table(STORE_REPORTS)


def parse_reports(reports_df: DataFrame) -> DataFrame:
    """Add store, month and KPI columns from the JSON payload, null if missing or mistyped.

    `from_json` would coerce "12" to a number and 12 to a string, so payloads are parsed as variants
    to preserve their types. The variant parser ignores text after the first value, so each payload
    is parsed inside both an array and an object: no trailing text can validly close both.
    """

    def parse_wrapped_payload(prefix: str, suffix: str) -> Column:
        return F.try_parse_json(F.concat(F.lit(prefix), "payload", F.lit(suffix)))

    def extract_field(name: str, variant_types: str, target_type: str) -> Column:
        value = F.try_variant_get("envelope", f"$.message.{name}", "variant")
        has_expected_type = F.schema_of_variant(value).rlike(f"^({variant_types})")
        return F.when(has_expected_type, value.try_cast(target_type))

    envelope = F.when(
        parse_wrapped_payload("[", "]").isNotNull(),
        parse_wrapped_payload('{"message":', "}"),
    )
    raw_date = extract_field("report_date", "STRING", "string")
    iso_date = F.regexp_extract(raw_date, r"\A(?!0000)\d{4}-\d\d-\d\d\z", 0)
    parsed_columns = {
        STORE_KEY: F.nullif(extract_field(STORE_KEY, "STRING", "string"), F.lit("")),
        "report_month": month_of(iso_date.try_cast("date")),
        "energy_per_sqm": extract_field(
            "kpi_energy_per_sqm_monthly", "BIGINT|DECIMAL|DOUBLE", "double"
        ),
    }
    return (
        reports_df.withColumn("envelope", envelope)
        .withColumns(parsed_columns)
        .drop("envelope")
    )


def start_benchmark_board(
    reports_df: DataFrame, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Quarantine invalid reports and upsert the latest valid report per store and month."""
    table = warehouse.table(REPORTED_KPIS)
    quarantine = warehouse.table(REJECTED_REPORTS)

    def get_latest_reports(df: DataFrame) -> DataFrame:
        return last_per_key(
            df, [STORE_KEY, "report_month"], ["published_at", "report_id"]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_valid_and_rejected(
            batch_df, first_null_column(_REPORTED_KPI_COLUMNS)
        )
        quarantine.insert_new(rejected_df, ["report_id"])
        latest_df = get_latest_reports(valid_df.select(REPORTED_KPIS.columns))
        table.merge(
            latest_df,
            lambda existing_df, new_df: get_latest_reports(
                existing_df.unionByName(new_df)
            ),
        )

    return start(
        REPORTED_KPIS.name, parse_reports(reports_df), process_batch, warehouse, pace
    )


def rank_reported_kpis(kpis_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Rank the reported KPIs within each month and add each store's cabinet type."""
    return (
        with_rank(
            kpis_df,
            "energy_per_sqm",
            "month_rank",
            ["report_month"],
            spread_by=STORE_KEY,
        )
        .join(stores_df, STORE_KEY, "left")
        .select(
            STORE_KEY,
            "report_month",
            "report_id",
            "energy_per_sqm",
            "cabinet_type",
            "month_rank",
        )
    )


def stream_benchmark_board(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream store KPI messages into the shared table and return the leaderboard."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    reports_df = inputs.stream(STORE_REPORTS, pace.files_per_batch)
    start_benchmark_board(reports_df, warehouse, pace).awaitTermination()
    return rank_reported_kpis(warehouse.table(REPORTED_KPIS).read(), inputs.stores)
