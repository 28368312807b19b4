"""Spark catalog tables that SQL users and other engines can query by name.

Each table is partitioned by load and written with dynamic partition overwrite. A load therefore becomes
visible atomically, and a retried micro-batch overwrites its own partition without reading any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.schemas import SCORE_TABLE, TEXT, build_schema
from riskloom.sources.files import SharedPath
from riskloom.sources.loads import Batch

# Payments originate from the archive or a topic, and each origin has its own `seq` numbering.
CATALOG_SCORES = build_schema(build_schema(origin=TEXT), SCORE_TABLE)
FROM_ARCHIVE, FROM_TOPIC = "archive", "topic"

# Partition column identifying the micro-batch or job that wrote a row.
LOAD_ID = "load_id"

# Database for external tables identified by path.
FOLDER_DATABASE = "riskloom_folders"

# Snappy Parquet for each provider; Iceberg also keeps full column statistics for file skipping.
TABLE_OPTIONS = {
    "parquet": {"compression": "snappy", "partitionOverwriteMode": "dynamic"},
    "iceberg": {
        "format-version": "2",
        "write.format.default": "parquet",
        "write.parquet.compression-codec": "snappy",
        "write.metadata.metrics.default": "full",
    },
}

_IDENTITY_PROPERTY = "riskloom.identity"


class TableReplacedError(RuntimeError):
    """Raised when a table is dropped and recreated while a job is writing to it."""


class BucketSpec(NamedTuple):
    key: Sequence[str]
    count: int


def build_iceberg_rest_config(
    catalog: str, uri: str, warehouse: str, s3_endpoint: str | None = None
) -> dict[str, str]:
    """Build the Spark session config for an Iceberg REST catalog. Credentials come from the environment."""
    prefix = f"spark.sql.catalog.{catalog}"
    config = {
        prefix: "org.apache.iceberg.spark.SparkCatalog",
        f"{prefix}.type": "rest",
        f"{prefix}.uri": uri,
        f"{prefix}.warehouse": warehouse,
    }
    if s3_endpoint:
        config[f"{prefix}.io-impl"] = "org.apache.iceberg.aws.s3.S3FileIO"
        config[f"{prefix}.s3.endpoint"] = s3_endpoint
        config[f"{prefix}.s3.path-style-access"] = "true"
    return config


class CatalogTable:
    """A table named ``[catalog.][database.]table`` and partitioned by load ID."""

    def __init__(self, spark: SparkSession, name: str, provider: str = "parquet"):
        self.spark = spark
        self.name = name
        self.provider = provider
        self._identity: str | None = None

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType = CATALOG_SCORES,
        bucket_spec: BucketSpec | None = None,
    ) -> CatalogTable:
        """Open or create an external table at ``path``, recovering partitions lost by an in-memory catalog."""
        table_dir = SharedPath(spark, path)
        dir_existed = table_dir.exists()
        table_dir.make_folder()
        table_id = uuid.uuid5(
            uuid.NAMESPACE_URL,
            f"{table_dir.uri()} {schema.simpleString()} {bucket_spec}",
        ).hex
        table = cls(spark, f"{FOLDER_DATABASE}.table_{table_id}")
        table_existed = spark.catalog.tableExists(table.name)
        if not table_existed:
            table._create_database(None)
            table._declare(schema, unquote(table_dir.uri()), table_id, bucket_spec)
        if dir_existed or table_existed:
            table.find_loads()
        return table

    def create(
        self,
        schema: StructType = CATALOG_SCORES,
        location: str | None = None,
        database_location: str | None = None,
        replace: bool = False,
    ) -> CatalogTable:
        """Create the database and the table (``schema`` plus ``LOAD_ID``) if they do not exist.

        An existing table keeps its rows unless ``replace`` is set, so restarts do not lose data.
        """
        self._create_database(database_location)
        if replace:
            self._run("DROP TABLE IF EXISTS IDENTIFIER(:name)")
            self._identity = None
            self.__dict__.pop("_columns", None)
        if location:
            SharedPath(self.spark, location).make_folder()
        self._declare(schema, location, uuid.uuid4().hex)
        return self

    def replace(self, schema: StructType, warehouse: str | None = None) -> CatalogTable:
        """Drop and recreate the table. With ``warehouse``, use a new directory there and keep the old files."""
        warehouse = warehouse and unquote(SharedPath(self.spark, warehouse).uri())
        location = warehouse and f"{warehouse}/{self.name}-{uuid.uuid4().hex}"
        return self.create(schema, location, warehouse, replace=True)

    def identity(self) -> str:
        """Return the unique table ID, raising if the table was recreated since this instance first read it."""
        table_id = self.note(_IDENTITY_PROPERTY)
        if table_id is None:
            raise ValueError(
                f"{self.name} is not partitioned by load; make it anew, as a backfill does"
            )
        if self._identity not in (None, table_id):
            raise TableReplacedError(f"{self.name} was made anew; start the job again")
        self._identity = table_id
        return table_id

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows. A retried micro-batch overwrites the output of its previous attempt."""
        self.write_load(df, batch.load_id if batch else uuid.uuid4().hex)

    def write_load(self, df: DataFrame, load_id: str) -> None:
        """Create or overwrite a load partition. An empty DataFrame is a no-op."""
        self.identity()
        load_df = self.own_columns(df).withColumn(LOAD_ID, F.lit(load_id))
        if self.provider == "parquet":
            load_df.write.insertInto(self.name, overwrite=True)
        else:
            load_df.writeTo(self.name).overwritePartitions()
        # Streams write in a separate session, so this session's cached file listing may be stale.
        self.spark.catalog.refreshTable(self.name)

    def clear_load(self, load_id: str) -> None:
        """Truncate a load partition."""
        self.identity()
        empty_query = f"SELECT {', '.join(['NULL'] * len(self._columns))} WHERE false"
        self._run(
            f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({LOAD_ID} = :load) {empty_query}",
            load=load_id,
        )

    def own_columns(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df``, excluding ``LOAD_ID``."""
        return df.selectExpr(*_quote_identifiers(self._columns))

    def loads(self) -> list[str]:
        """List a Parquet table's load IDs using only catalog metadata."""
        partitions = self._run("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        return [
            unquote(partition.removeprefix(f"{LOAD_ID}="))
            for (partition,) in partitions
        ]

    def folder(self, load_id: str | None = None) -> SharedPath:
        """Look up the location of a Parquet table or one of its load partitions in the catalog."""
        partition_spec = "" if load_id is None else f" PARTITION ({LOAD_ID} = :load)"
        details = self._run(
            f"DESCRIBE TABLE EXTENDED IDENTIFIER(:name){partition_spec}", load=load_id
        ).collect()
        return SharedPath(
            self.spark, next(value for name, value, _ in details if name == "Location")
        )

    def relocate_load(self, load_id: str, location: SharedPath) -> None:
        """Point a load partition at ``location`` for subsequent queries. The old files are not deleted."""
        self.identity()
        statement = f"ALTER TABLE IDENTIFIER(:name) PARTITION ({LOAD_ID} = :load) SET LOCATION :folder"
        self._run(statement, load=load_id, folder=str(location))

    def find_loads(self) -> None:
        """Sync the catalog with partition directories added or deleted by other applications."""
        self._run("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS")

    def read(self, **options: str | int) -> DataFrame:
        """Refresh and read the table. Options such as ``versionAsOf`` apply if the provider supports them."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.read.options(**options).table(self.name)

    def note(self, key: str) -> str | None:
        """Return a table property, or ``None`` if it is not set."""
        return dict(self._run("SHOW TBLPROPERTIES IDENTIFIER(:name)").collect()).get(
            key
        )

    def set_note(self, key: str, value: str) -> None:
        self._run(
            "ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES (:key = :value)",
            key=key,
            value=value,
        )

    @cached_property
    def _columns(self) -> list[str]:
        return [name for name in self.read().columns if name != LOAD_ID]

    def _declare(
        self,
        schema: StructType,
        location: str | None,
        table_id: str,
        bucket_spec: BucketSpec | None = None,
    ) -> None:
        options = ", ".join(
            f"'{key}' = '{value}'"
            for key, value in TABLE_OPTIONS[self.provider].items()
        )
        key = bucket_spec and ", ".join(_quote_identifiers(bucket_spec.key))
        clauses = (
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toNullable().toDDL()}, {LOAD_ID} STRING)",
            f"USING {self.provider} OPTIONS ({options}) PARTITIONED BY ({LOAD_ID})",
            bucket_spec
            and f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {bucket_spec.count} BUCKETS",
            location and "LOCATION :location",
            f"TBLPROPERTIES ('{_IDENTITY_PROPERTY}' = :identity)",
        )
        self._run(" ".join(filter(None, clauses)), location=location, identity=table_id)

    def _create_database(self, location: str | None) -> None:
        if database := self.name.rpartition(".")[0]:
            location_clause = " LOCATION :location" if location else ""
            statement = (
                f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name){location_clause}"
            )
            self._run(statement, name=database, location=location)

    def _run(self, statement: str, **params: str | None) -> DataFrame:
        return self.spark.sql(statement, {"name": self.name, **params})


def _quote_identifiers(names: Iterable[str]) -> list[str]:
    return ["`{}`".format(name.replace("`", "``")) for name in names]
