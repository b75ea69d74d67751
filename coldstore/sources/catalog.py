"""Keep a table's Spark catalog entry in sync with its storage directory.

The directory is the source of truth. Without a metastore the catalog is lost when the session
ends, and even with one a job can fail between committing files and registering their partitions.
"""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldstore.sources.definitions import (
    DAY_PARTITION,
    Field,
    TableDefinition,
    quote_identifier,
    sql_text,
)
from coldstore.sources.folders import Location

log = logging.getLogger(__name__)


class CatalogTable:
    """An external Parquet table. Schema and retention changes are stored as sidecar metadata."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        root: Location,
        definition: TableDefinition,
    ):
        self.spark = spark
        self.definition = definition
        self.name = f"{quote_identifier(database)}.{quote_identifier(definition.name)}"
        self.location = root / definition.name
        self._notes = root / f"_notes/{definition.name}"

    def open(self) -> None:
        """Create the table if it does not exist, and sync changes made by other sessions."""
        location_existed = self.location.exists()
        self.location.make_folder()
        self.spark.sql(self._create_statement())
        if location_existed:
            for migration_dir in (self._notes / "added_columns").children():
                if fields_json := (migration_dir / "fields.json").read_text():
                    self._alter_columns(
                        [Field(**attrs) for attrs in json.loads(fields_json)]
                    )
            self._refresh()

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.spark.table(self.name)

    def partitions(self) -> list[date]:
        """Return the table's partition dates (days or months), oldest first."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return self._dates(row.partition for row in partition_rows)

    def add_columns(self, fields: Sequence[Field]) -> None:
        """Add any of `fields` missing from the table schema. Existing rows read them as null."""
        if missing := self._missing(fields):
            metadata_file = (
                self._notes / "added_columns"
            ).new_subfolder() / "fields.json"
            metadata_file.write_text(json.dumps([asdict(field) for field in missing]))
            self._alter_columns(missing)

    def first_kept(self) -> date:
        """Return the retention cutoff: the earliest date that has not expired."""
        return max(
            map(date.fromisoformat, (self._notes / "kept_from").names()),
            default=date.min,
        )

    def drop_partitions_before(self, cutoff: date) -> list[date]:
        """Permanently drop partitions before `cutoff` from the table and return their dates.

        Only directories written by the current run are deleted. The library never deletes data it
        did not create, so those from earlier runs are logged and left to the storage lifecycle
        policy. Jobs no longer read from or write to them.
        """
        expired = [day for day in self.partitions() if day < cutoff]
        (self._notes / f"kept_from/{cutoff}").touch()
        self._refresh()
        expired_in_storage = [
            day for day in self._dates(self.location.names()) if day < cutoff
        ]
        partition_dirs = [
            f"{self.definition.partition_column}={day}" for day in expired_in_storage
        ]
        if remaining := [
            name for name in partition_dirs if not self.location.erase_own(name)
        ]:
            log.warning(
                "expired folders of earlier runs remain in %s: %s",
                self.location,
                remaining,
            )
        return expired

    def _refresh(self) -> None:
        """Sync catalog partitions with the unexpired partition directories in storage."""
        if self.definition.partition_column:
            cutoff = self.first_kept()
            expected = {
                day for day in self._dates(self.location.names()) if day >= cutoff
            }
            registered = set(self.partitions())
            if to_add := expected - registered:
                self._alter(f"ADD IF NOT EXISTS {' '.join(self._specs(to_add))}")
            if to_drop := registered - expected:
                self._alter(f"DROP IF EXISTS {', '.join(self._specs(to_drop))}")
        self.spark.catalog.refreshTable(self.name)

    def _create_statement(self) -> str:
        definition = self.definition
        fields = list(definition.fields)
        if definition.partition_column == DAY_PARTITION:
            fields.append(
                Field(DAY_PARTITION, "date", f"UTC day of {definition.partition_by}")
            )
        properties = ", ".join(
            f"{sql_text(key)} = {sql_text(value)}"
            for key, value in definition.labels.items()
        )
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(field.ddl for field in fields)})",
            "USING parquet",
            (
                f"PARTITIONED BY ({definition.partition_column})"
                if definition.partition_by
                else ""
            ),
            f"LOCATION {sql_text(str(self.location))}",
            f"COMMENT {sql_text(definition.description)}",
            f"TBLPROPERTIES ({properties})" if properties else "",
        ]
        return " ".join(clauses)

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _alter_columns(self, fields: Sequence[Field]) -> None:
        if missing := self._missing(fields):
            self._alter(f"ADD COLUMNS ({', '.join(field.ddl for field in missing)})")

    def _missing(self, fields: Sequence[Field]) -> list[Field]:
        existing_columns = self.read().columns
        return [field for field in fields if field.name not in existing_columns]

    def _dates(self, names: Iterable[str]) -> list[date]:
        prefix = f"{self.definition.partition_column}="
        values = (
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        return sorted(map(date.fromisoformat, values))

    def _specs(self, days: Iterable[date]) -> list[str]:
        return [
            f"PARTITION ({self.definition.partition_column} = '{day}')" for day in days
        ]
