"""Event history stored as a Spark catalog table, for SQL-only sessions."""

from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callmeter.schema import HISTORY_SCHEMA
from callmeter.session import settings
from callmeter.sources.history_table import (
    PARTITION_SCHEMA,
    to_history_rows,
    with_partition_columns,
)
from callmeter.sources.store import WRITE_SETTINGS

_WRITER_PROPERTY = "callmeter.writer"


class CatalogHistory:
    """A history table partitioned by date and agent bucket, managed through the Spark catalog."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def declare(self, location: str | None = None) -> Self:
        """Create the table if it does not exist. `location` defaults to the catalog's warehouse."""
        if not self.spark.catalog.tableExists(self.name):
            empty_df = self.spark.range(0).to(
                StructType([*HISTORY_SCHEMA, *PARTITION_SCHEMA])
            )
            options = {"path": str(location)} if location else {}
            empty_df.write.saveAsTable(
                self.name, "parquet", "ignore", PARTITION_SCHEMA.names, **options
            )
        return self

    def add_columns(self, new_columns: StructType) -> None:
        """Add nullable columns without rewriting data files. They are null for existing rows."""
        self._sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_columns.toNullable().toDDL()})"
        )

    @property
    def writer(self) -> str | None:
        """The table property identifying the stream that writes to this table."""
        return dict(self._sql("SHOW TBLPROPERTIES IDENTIFIER(:name)").collect()).get(
            _WRITER_PROPERTY
        )

    @writer.setter
    def writer(self, writer_id: str) -> None:
        statement = f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ('{_WRITER_PROPERTY}' = :note)"
        self._sql(statement, note=writer_id)

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up rows written by other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def next_load(self) -> int:
        """Return the next `batch_id`, or 0 if the table is empty."""
        return self.read().agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]

    def append_load(self, events: DataFrame, batch_id: int) -> None:
        """Append events as one batch, with `committed_at` set to the current time."""
        self.bulk_load(to_history_rows(events, batch_id, datetime.now(UTC)))

    def bulk_load(self, history: DataFrame) -> Self:
        """Append rows that already have batch metadata, filling missing columns with null."""
        output_df = with_partition_columns(history).to(
            self.spark.table(self.name).schema
        )
        with settings(output_df.sparkSession, WRITE_SETTINGS):
            output_df.hint("rebalance", *PARTITION_SCHEMA.names).write.insertInto(
                self.name
            )
        self.spark.catalog.refreshTable(self.name)
        return self

    def _sql(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, {"name": self.name, **params})
