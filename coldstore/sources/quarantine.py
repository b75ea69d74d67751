"""Quarantine incoming rows that fail validation, so that none are silently dropped."""

import logging

from pyspark.sql import Column, DataFrame

from coldstore.sources.definitions import Field, TableDefinition, strip_constraints
from coldstore.sources.warehouse import Table

log = logging.getLogger(__name__)

REJECTION_REASON = "rejection_reason"


def define_quarantine_table(
    table: TableDefinition, *extra_fields: Field
) -> TableDefinition:
    """Define a table that stores the full rejected rows of `table` with a rejection reason."""
    reason_field = Field(
        REJECTION_REASON, "string", "The first check that it failed", required=True
    )
    return TableDefinition(
        name=f"{table.name}_rejected",
        description=f"Rows of {table.name} that failed a check",
        labels={"layer": "quarantine"},
        fields=(*strip_constraints(table.fields), *extra_fields, reason_field),
    )


def split_valid_and_rejected(
    df: DataFrame, failed_check: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and rejected rows, with a non-null `failed_check` as the reason."""
    rejected_df = df.withColumn(REJECTION_REASON, failed_check).dropna(
        subset=REJECTION_REASON
    )
    return df.filter(failed_check.isNull()), rejected_df


def log_rejection_counts(quarantine: Table) -> None:
    """Log the number of quarantined rows per rejection reason."""
    counts = quarantine.read().groupBy(REJECTION_REASON).count().collect()
    if counts:
        log.warning("%s holds rejected rows: %s", quarantine.name, dict(sorted(counts)))
