"""Named views that expose reports to SQL users and dashboards."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from coldstore.sources.definitions import quote_identifier, sql_text
from coldstore.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class View:
    """A report defined in Spark SQL so a catalog can store it, with `{table}` placeholders."""

    name: str
    description: str
    query: str

    def over(self, **tables: DataFrame) -> DataFrame:
        """Run the query with the given DataFrames bound to its table placeholders."""
        spark = next(iter(tables.values())).sparkSession
        return spark.sql(self.query, **tables)

    def create_in(self, warehouse: Warehouse, **tables: Table) -> DataFrame:
        """Create or replace the view in the warehouse database, visible to all sessions."""
        query = self.query.format(
            **{placeholder: table.name for placeholder, table in tables.items()}
        )
        name = self.name_in(warehouse)
        comment = sql_text(self.description)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {comment} AS {query}"
        )
        return warehouse.spark.table(name)

    def name_in(self, warehouse: Warehouse) -> str:
        """Return the quoted, database-qualified view name."""
        return f"{quote_identifier(warehouse.database)}.{quote_identifier(self.name)}"


def create_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a session-scoped temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
