"""JDBC connections and SQL dialects for relational databases."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tillflow.schemas import TIME, TableSpec

SETTINGS_PREFIX = "spark.tillflow.jdbc"
_SETTINGS = {
    **{name: (name, str) for name in ("url", "user", "password", "schema")},
    "maxConnections": ("max_connections", int),
    "insertBatchRows": ("insert_batch_rows", int),
}

# Spark types whose SQL name differs.
_SQL_TYPES = {"int": "INTEGER", "double": "DOUBLE PRECISION", TIME: "TIMESTAMP"}


@dataclass(frozen=True)
class Dialect:
    """Database-specific driver class, column types and SQL.

    ``staged_text_type`` is used to cast staged text for a length-limited column without truncating it.
    ``turn`` is a lock held around every load and statement, for databases that can't run them concurrently.
    """

    jdbc_class: str
    text_type: str
    binary_type: str
    uuid_type: str
    limited_text_type: str
    staged_text_type: str
    restart_ids: str
    turn: AbstractContextManager = field(default_factory=nullcontext)

    def column_type(self, spec: TableSpec, column: str) -> str:
        spark_type = spec.all_columns[column]
        if spark_type == "binary":
            return self.binary_type
        if spark_type != "string":
            return _SQL_TYPES.get(spark_type, spark_type.upper())
        if column in spec.uuids:
            return self.uuid_type
        if column in spec.max_lengths:
            return self.limited_text_type.format(
                length=spec.max_lengths[column], units=2 * spec.max_lengths[column]
            )
        return self.text_type

    def from_staging(self, spec: TableSpec, column: str) -> str:
        """Return the SQL cast for a staged column. Casting to the exact length would silently truncate text."""
        sql_type = (
            self.staged_text_type
            if column in spec.max_lengths
            else self.column_type(spec, column)
        )
        return f"CAST({quote_identifier(column)} AS {sql_type})"


DIALECTS = {
    "postgresql": Dialect(
        "org.postgresql.Driver",
        text_type="TEXT",
        binary_type="BYTEA",
        uuid_type="UUID",
        limited_text_type="VARCHAR({length})",
        staged_text_type="TEXT",
        restart_ids="SELECT setval(pg_get_serial_sequence('{table}', '{column}'), {start}, false)",
    ),
    "derby": Dialect(
        "org.apache.derby.jdbc.EmbeddedDriver",
        text_type="CLOB",
        binary_type="BLOB",
        uuid_type="VARCHAR(32672)",
        # Derby counts UTF-16 code units, up to two per character. The exact limit is enforced in Spark.
        limited_text_type="VARCHAR({units})",
        staged_text_type="VARCHAR(32672)",
        restart_ids='ALTER TABLE {table} ALTER COLUMN "{column}" RESTART WITH {start}',
        # Derby can deadlock on its catalog when two connections create or drop tables.
        turn=threading.RLock(),
    ),
}


class Transaction:
    """Runs SQL statements inside the database, without moving table rows through the Spark driver."""

    def __init__(self, connection):
        self._connection = connection

    def run(self, sql: str, *params: str | int) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepared(sql, params) as statement:
            statement.execute()
            return statement.getLargeUpdateCount()

    def number(self, sql: str, *params: str | int) -> int | None:
        """Execute an aggregate query and return its scalar result."""
        with self._prepared(sql, params) as statement:
            result_set = statement.executeQuery()
            result_set.next()
            return result_set.getObject(1)

    @contextmanager
    def _prepared(self, sql: str, params: tuple):
        with closing(self._connection.prepareStatement(sql)) as statement:
            for position, value in enumerate(params, start=1):
                statement.setObject(position, value)
            yield statement


@dataclass(frozen=True)
class Database:
    """Connection and throughput settings for a JDBC database.

    ``max_connections`` caps the tasks that read or write a table concurrently. ``insert_batch_rows``
    sets the INSERT batch size for all tables; if unset, each table uses its own default.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    schema: str = "streaming"
    max_connections: int = 8
    insert_batch_rows: int | None = None

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database | None:
        """The database that the settings ``spark.tillflow.jdbc.*`` describe, if they give a ``url``."""
        settings = {
            field_name: field_type(value)
            for conf_key, (field_name, field_type) in _SETTINGS.items()
            if (value := spark.conf.get(f"{SETTINGS_PREFIX}.{conf_key}", None))
            is not None
        }
        return cls(**settings) if settings.get("url") else None

    @classmethod
    def in_process(cls, spark: SparkSession) -> Database:
        """Return an in-memory database with a fresh schema, using Spark's embedded Derby instead of a server.

        It is visible only within this JVM, so it requires local mode.
        """
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}.url to a database that executors can reach"
            )
        # Without this, Derby writes a log file into the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            "jdbc:derby:memory:tillflow;create=true", schema=f"trial_{uuid.uuid4().hex}"
        )

    @property
    def dialect(self) -> Dialect:
        subprotocol = self.url.removeprefix("jdbc:").partition(":")[0]
        if subprotocol not in DIALECTS:
            raise ValueError(
                f"Unsupported database {subprotocol!r}; use one of {sorted(DIALECTS)}"
            )
        return DIALECTS[subprotocol]

    @property
    def options(self) -> dict[str, str]:
        """Connection options for Spark's JDBC reader and writer."""
        return {"url": self.url, "driver": self.dialect.jdbc_class, **self._login}

    def qualified(self, table_name: str) -> str:
        return f"{quote_identifier(self.schema)}.{quote_identifier(table_name)}"

    def has_schema(self, spark: SparkSession) -> bool:
        with self._connect(spark) as connection:
            return connection.getMetaData().getSchemas(None, self.schema).next()

    def has_table(self, spark: SparkSession, table_name: str) -> bool:
        """Check whether the table exists. Runs outside a transaction to avoid catalog deadlocks with writers."""
        with self._connect(spark) as connection:
            return (
                connection.getMetaData()
                .getTables(None, self.schema, table_name, None)
                .next()
            )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back if the block raises."""
        with self._connect(spark) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    @contextmanager
    def _connect(self, spark: SparkSession):
        jvm = spark._jvm
        # Spark's DriverRegistry also finds JDBC drivers added with --jars or --packages.
        registry = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
        )
        registry.register(self.dialect.jdbc_class)
        props = jvm.java.util.Properties()
        props.putAll(self._login)
        with self.dialect.turn, closing(
            jvm.java.sql.DriverManager.getConnection(self.url, props)
        ) as connection:
            yield connection

    @property
    def _login(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value is not None}


def quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
