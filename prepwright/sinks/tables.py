"""Sinks for named SQL tables in the Spark catalog or a JDBC database."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from prepwright.sources.files import qualify_path

SAMPLE_ROWS = 5
# Limit write parallelism: a database accepts far fewer connections than a cluster has tasks.
JDBC_WRITE_OPTIONS = {"numPartitions": "32", "batchsize": "10000"}


class Warehouse(ABC):
    """Interface for creating and loading tables."""

    @abstractmethod
    def replace(self, name: str, frame: DataFrame) -> DataFrame:
        """Overwrite the table with ``frame`` and return its new contents."""

    @abstractmethod
    def append(self, name: str, frame: DataFrame) -> DataFrame:
        """Append rows to an existing table, matching columns by name, and return the table."""

    @abstractmethod
    def sample(
        self, name: str, *order_by: str, num_rows: int = SAMPLE_ROWS
    ) -> DataFrame:
        """Return the first rows of the table, sorted by key for a deterministic preview."""

    def create_empty(self, name: str, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like``, replacing any existing table."""
        self.replace(name, like.limit(0))


def open_warehouse(spark: SparkSession, location: str | None = None) -> Warehouse:
    """Return a JDBC warehouse for a JDBC URL, otherwise a catalog warehouse at ``location``."""
    is_jdbc_url = (location or "").startswith("jdbc:")
    return (
        JdbcWarehouse(spark, location)
        if is_jdbc_url
        else CatalogWarehouse(spark, location)
    )


@dataclass(frozen=True)
class CatalogWarehouse(Warehouse):
    """Catalog tables stored as Parquet in ``folder/<name>``, or with Spark's defaults if unset."""

    spark: SparkSession
    folder: str | None

    def replace(self, name: str, frame: DataFrame) -> DataFrame:
        writer = frame.write.mode("overwrite")
        if self.folder:
            # Spark would resolve a relative path against its own warehouse directory.
            path = qualify_path(self.spark, f"{self.folder}/{name}")
            writer = writer.format("parquet").option("path", path)
        writer.saveAsTable(name)
        return self.spark.table(name)

    def append(self, name: str, frame: DataFrame) -> DataFrame:
        frame.to(self.spark.table(name).schema).write.insertInto(name)
        return self.spark.table(name)

    def sample(
        self, name: str, *order_by: str, num_rows: int = SAMPLE_ROWS
    ) -> DataFrame:
        return self.spark.table(name).orderBy(*order_by).limit(num_rows)


@dataclass(frozen=True)
class JdbcWarehouse(Warehouse):
    """Tables in PostgreSQL or MySQL. The JDBC driver JAR must be on Spark's classpath."""

    spark: SparkSession
    url: str = field(repr=False)

    def replace(self, name: str, frame: DataFrame) -> DataFrame:
        frame.write.jdbc(self.url, name, "overwrite", JDBC_WRITE_OPTIONS)
        # Return the input to avoid reading the same rows back over a single connection.
        return frame

    def append(self, name: str, frame: DataFrame) -> DataFrame:
        frame.write.jdbc(self.url, name, "append", JDBC_WRITE_OPTIONS)
        return self.spark.read.jdbc(self.url, name)

    def sample(
        self, name: str, *order_by: str, num_rows: int = SAMPLE_ROWS
    ) -> DataFrame:
        subquery = f"(SELECT * FROM {name} ORDER BY {', '.join(order_by)} LIMIT {num_rows}) AS first_rows"
        return self.spark.read.jdbc(self.url, subquery)
