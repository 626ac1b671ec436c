"""JDBC access to relational database tables with primary keys."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from millrace.session import is_local

SETTINGS_PREFIX = "spark.millrace.database"


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its credentials and the maximum number of concurrent connections per job."""

    url: str
    login: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Read ``spark.millrace.database.{url,user,password,connections}``; ``None`` without a URL."""

        def get_setting(name: str) -> str | None:
            return spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)

        if not get_setting("url"):
            return None
        credentials = {
            name: get_setting(name)
            for name in ("user", "password")
            if get_setting(name) is not None
        }
        return cls(
            get_setting("url"),
            credentials,
            int(get_setting("connections") or cls.connections),
        )

    @classmethod
    def in_memory(cls, spark: SparkSession) -> Database:
        """Return a new in-memory Derby database for local testing, accessible only from this JVM."""
        if not is_local(spark):
            raise ValueError(
                f"set {SETTINGS_PREFIX}.url to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


class DatabaseTable:
    """A table with a primary key. ``columns`` maps names to SQL types; all columns are NOT NULL."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
    ):
        if not re.fullmatch(r"(\w+\.)?\w+", name):
            raise ValueError(f"{name!r} is no plain table name")
        self.spark = spark
        self.database = database
        self.name = name
        self.columns = dict(columns)
        self.keys = list(keys)

    def upsert(self, df: DataFrame) -> None:
        """Atomically upsert ``df`` by primary key, creating the table if it does not exist.

        Executors write to a staging table in parallel, which is then merged into the target in one
        transaction. DISTINCT removes any duplicate rows staged by task retries.
        """
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        columns_ddl = ", ".join(
            f'"{name}" {sql_type} NOT NULL' for name, sql_type in self.columns.items()
        )
        quoted_columns = _quote_identifiers(self.columns)
        quoted_keys = _quote_identifiers(self.keys)
        join_condition = " AND ".join(
            f'staged."{key}" = {self.name}."{key}"' for key in self.keys
        )
        if not self.exists():
            self._transaction(
                f"CREATE TABLE {self.name} ({columns_ddl}, PRIMARY KEY ({quoted_keys}))"
            )
        self._transaction(f"CREATE TABLE {staging_table} ({columns_ddl})")
        try:
            writer = (
                df.select(*self.columns).repartition(self.database.connections).write
            )
            writer.jdbc(
                self.database.url, staging_table, "append", dict(self.database.login)
            )
            self._transaction(
                f"CREATE INDEX {staging_table.rpartition('.')[2]}_key ON {staging_table} ({quoted_keys})",
                f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {staging_table} staged WHERE {join_condition})",
                f"INSERT INTO {self.name} ({quoted_columns}) SELECT DISTINCT {quoted_columns} FROM {staging_table}",
            )
        finally:
            self._transaction(f"DROP TABLE {staging_table}")

    def read(self, partition_column: str) -> DataFrame:
        """Read the table over parallel connections, range-partitioned by a date or numeric column."""

        def read_jdbc(**options) -> DataFrame:
            return self.spark.read.load(
                format="jdbc", url=self.database.url, **self.database.login, **options
            )

        lower_bound, upper_bound = read_jdbc(
            query=f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {self.name}'
        ).first()
        if lower_bound is None:
            return read_jdbc(dbtable=self.name)
        return read_jdbc(
            dbtable=self.name,
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=self.database.connections,
            fetchsize=10_000,
        )

    def exists(self) -> bool:
        """Return whether this table exists in the database."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name.lower()
            )
            schema, _, table = stored_name.rpartition(".")
            return metadata.getTables(
                None, schema or connection.getSchema(), table, None
            ).next()

    def _transaction(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.database.login.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(
            self.database.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _quote_identifiers(names: Sequence[str] | Mapping[str, str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
