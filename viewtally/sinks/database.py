"""Read and write profiles in a SQL database over JDBC."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from viewtally.sinks.headings import from_published, published_schema, to_published
from viewtally.storage import get_java_class
from viewtally.taxonomy import STANDARD, Taxonomy

log = logging.getLogger(__name__)

# The table that consumers read customer statistics from.
STATISTICS_TABLE = "customer_content_stats"

_LOAD_ATTEMPTS = 3
_JDBC_CONF_PREFIX = "spark.viewtally.jdbc."


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table that each run appends to, created on first use.

    ``properties`` are Spark JDBC options, such as user and password. At most ``connections``
    tasks write concurrently.

    Spark commits each task separately, so a plain append leaves partial data on failure and
    duplicates rows when a task is retried after committing. Each run is therefore loaded into a
    staging table, validated by row count, and published with a single INSERT. ``staged=False``
    appends directly, for accounts without permission to create tables.
    """

    url: str = field(repr=False)
    table: str = STATISTICS_TABLE
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    staged: bool = True

    def write(
        self, profiles: DataFrame, row_count: int, taxonomy: Taxonomy = STANDARD
    ) -> None:
        spark = profiles.sparkSession
        published = to_published(profiles, taxonomy)
        if not self.staged:
            self._load(published, self.table)
            return
        self.create(spark, taxonomy)
        with closing(self._connect(spark)) as connection, closing(
            connection.createStatement()
        ) as statement:
            quote = connection.getMetaData().getIdentifierQuoteString()
            columns = ", ".join(
                quote + name.replace(quote, quote * 2) + quote
                for name in published.columns
            )
            for _ in range(_LOAD_ATTEMPTS):
                with self._staging_table(statement) as staging:
                    self._load(published, staging)
                    loaded_count = _count_rows(statement, staging)
                    if loaded_count == row_count:
                        statement.executeUpdate(
                            f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging}"
                        )
                        return
                log.warning(
                    "%d rows arrived instead of %d; loading them again",
                    loaded_count,
                    row_count,
                )
        raise RuntimeError(
            f"could not load exactly {row_count} rows; {self.table} is unchanged"
        )

    def create(self, spark: SparkSession, taxonomy: Taxonomy = STANDARD) -> None:
        """Create the table if it does not exist."""
        empty_df = spark.range(0).to(published_schema(taxonomy))
        empty_df.write.jdbc(
            self.url, self.table, mode="ignore", properties=dict(self.properties)
        )

    def read(self, spark: SparkSession, taxonomy: Taxonomy = STANDARD) -> DataFrame:
        """Read the full table in parallel over multiple connections."""
        with closing(self._connect(spark)) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        partition_expr = (
            f"MOD(ABS(COALESCE({quote}TotalDevices{quote}, 0)), {self.connections})"
        )
        predicates = [
            f"{partition_expr} = {index}" for index in range(self.connections)
        ]
        published = spark.read.jdbc(
            self.url,
            self.table,
            predicates=predicates,
            properties=dict(self.properties),
        )
        return from_published(published, taxonomy)

    def _load(self, df: DataFrame, table: str) -> None:
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        df.write.jdbc(self.url, table, mode="append", properties=options)

    def _connect(self, spark: SparkSession):
        """Open a connection the same way as Spark's JDBC source, with the same options and classpath."""
        scala_properties = get_java_class(
            spark, "org.apache.spark.api.python.PythonUtils"
        ).toScalaMap(dict(self.properties))
        options_class = get_java_class(
            spark, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        dialect = get_java_class(spark, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        return dialect.createConnectionFactory(
            options_class(self.url, self.table, scala_properties)
        ).apply(-1)

    @contextmanager
    def _staging_table(self, statement) -> Iterator[str]:
        name = f"{self.table}_{uuid.uuid4().hex[:16]}"
        try:
            yield name
        finally:
            # The table may not exist if the load failed early; don't mask the original error.
            with suppress(Py4JJavaError):
                statement.executeUpdate(f"DROP TABLE {name}")


def _count_rows(statement, table: str) -> int:
    with closing(statement.executeQuery(f"SELECT COUNT(*) FROM {table}")) as result:
        result.next()
        return result.getLong(1)


def create_embedded_table(spark: SparkSession) -> DatabaseTable:
    """Create an empty profile table in a new in-memory Derby database, for local runs without a server."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"executors cannot see an in-memory database; name a real one in {_JDBC_CONF_PREFIX}url"
        )
    disable_log_property = (
        "derby.stream.error.method",
        "java.io.OutputStream.nullOutputStream",
    )
    get_java_class(spark, "java.lang.System").setProperty(*disable_log_property)
    database = DatabaseTable(
        f"jdbc:derby:memory:viewtally_{uuid.uuid4().hex};create=true"
    )
    database.create(spark)
    return database


def get_session_table(spark: SparkSession) -> DatabaseTable:
    """Return the table configured by ``spark.viewtally.jdbc.*``, or an embedded one if no URL is set.

    ``url`` and ``table`` identify the table; any other setting, such as user or password, is passed as a JDBC option.
    """
    conf = spark.conf.getAll
    options = {
        key.removeprefix(_JDBC_CONF_PREFIX): value
        for key, value in conf.items()
        if key.startswith(_JDBC_CONF_PREFIX)
    }
    if "url" not in options:
        return create_embedded_table(spark)
    return DatabaseTable(
        options.pop("url"), options.pop("table", STATISTICS_TABLE), options
    )
