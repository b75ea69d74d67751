"""Declarative table definitions: columns, constraints and storage layout."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

# Derived column used only to partition a table by day.
DAY_PARTITION = "partition_day"


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is a SQL expression."""

    name: str
    type: str
    description: str
    required: bool = False
    default: str | None = None

    @property
    def ddl(self) -> str:
        """The column's DDL for a CREATE TABLE statement."""
        not_null = " NOT NULL" if self.required else ""
        default = f" DEFAULT {self.default}" if self.default else ""
        comment = sql_text(self.description)
        return f"{quote_identifier(self.name)} {self.type}{not_null}{default} COMMENT {comment}"


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, metadata and storage layout.

    `partition_by` names a date column, or a timestamp column whose UTC day partitions the table.
    `cluster_by` is the sort order within each partition.
    """

    name: str
    description: str
    fields: tuple[Field, ...]
    labels: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns."""
        return [column.name for column in self.fields]

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [column.name for column in self.fields if column.required]

    @property
    def schema(self) -> str:
        """The schema as a DDL string, for reading files without schema inference."""
        return ", ".join(
            f"{quote_identifier(column.name)} {column.type}" for column in self.fields
        )

    @property
    def partition_column(self) -> str | None:
        """The name of the physical date partition column, or None if unpartitioned."""
        if self.partition_by is None:
            return None
        (source_field,) = self.pick(self.partition_by)
        return source_field.name if source_field.type == "date" else DAY_PARTITION

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields, for reuse in another table definition."""
        fields_by_name = {column.name: column for column in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def default(self, name: str) -> str:
        """Return a column's default as a SQL expression, or NULL if it has none."""
        return {column.name: column.default for column in self.fields}.get(
            name
        ) or "NULL"


def strip_constraints(fields: Iterable[Field]) -> tuple[Field, ...]:
    """Return the fields without NOT NULL or DEFAULT constraints, for raw and rejected rows."""
    return tuple(replace(column, required=False, default=None) for column in fields)


def sql_text(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Escape and quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
