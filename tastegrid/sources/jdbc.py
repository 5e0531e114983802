"""Read query results from and upsert rows into a relational database over JDBC."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.functions.numeric import is_finite
from tastegrid.operators.ordering import row_chunk_id
from tastegrid.operators.upsert import has_non_null_keys
from tastegrid.session import map_concurrently
from tastegrid.sources.schemas import check_schema

# Maximum number of rows upserted per transaction.
SLICE_ROWS = 100_000

_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)

# SQLSTATE that Derby raises after successfully dropping a database.
_DERBY_DROPPED = "08006"

# SQLSTATE class for transaction conflicts, and the maximum attempts per transaction.
_CONFLICT = "40"
_ATTEMPTS = 8


class DatabaseError(RuntimeError):
    """A statement failed, and its transaction was rolled back."""


class ConflictError(DatabaseError):
    """A transaction failed with a retryable conflict, such as a deadlock."""


@dataclass(frozen=True)
class Database:
    """JDBC configuration: URL, properties such as user and password, and connection limit."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def dialect(self) -> str:
        """The SQL dialect, parsed from the JDBC URL."""
        return self.url.split(":")[1]


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database and drop it on exit.

    It needs no server but is visible only to this process, so it requires a local-mode session.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Other processes cannot reach an embedded database; name a real one."
        )
    system = spark._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    if system.getProperty("derby.locks.deadlockTimeout") is None:
        system.setProperty("derby.locks.deadlockTimeout", "1")
    url = f"jdbc:derby:memory:tastegrid{uuid.uuid4().hex}"
    driver_manager = spark._jvm.java.sql.DriverManager
    driver_manager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url, connections=4)
    finally:
        try:
            driver_manager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED:
                raise


class Connection:
    """A JDBC connection wrapper for statements that Spark's JDBC source cannot execute."""

    def __init__(self, jdbc: JavaObject) -> None:
        self._jdbc = jdbc
        jdbc.setAutoCommit(False)

    @contextmanager
    def _transaction(self, sql: str) -> Iterator[JavaObject]:
        try:
            with closing(self._jdbc.createStatement()) as cursor:
                yield cursor
            self._jdbc.commit()
        except Py4JJavaError as error:
            self._jdbc.rollback()
            cause = error.java_exception
            is_conflict = (cause.getSQLState() or "").startswith(_CONFLICT)
            message = f"{cause.getMessage()} in: {sql}"
            raise (ConflictError if is_conflict else DatabaseError)(message) from error

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._transaction("; ".join(statements)) as cursor:
            for statement in statements:
                cursor.execute(statement)

    def first_value(self, sql: str) -> object:
        """Return the first column of the query's first row, or None if there are no rows."""
        with self._transaction(sql) as cursor:
            result_set = cursor.executeQuery(sql)
            return result_set.getObject(1) if result_set.next() else None

    def stored_name(self, name: str) -> str:
        """Uppercase `name` if the database stores unquoted identifiers in uppercase."""
        return (
            name.upper()
            if self._jdbc.getMetaData().storesUpperCaseIdentifiers()
            else name
        )

    def has_table(self, table: str) -> bool:
        """Return whether `table` exists and is readable."""
        try:
            self.first_value(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except DatabaseError:
            return False
        return True


@contextmanager
def connect(spark: SparkSession, database: Database) -> Iterator[Connection]:
    """Open a connection through the session's JVM, using the same JDBC drivers as Spark."""
    jvm = spark._jvm
    if "driver" in database.properties:
        registry = jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
        registry.register(database.properties["driver"])
    properties = jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    with closing(
        jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as jdbc:
        yield Connection(jdbc)


def _validate_identifiers(*names: str) -> None:
    for name in names:
        if not _NAME.fullmatch(name):
            raise ValueError(f"Not a plain SQL name: {name!r}")


def build_partition_predicates(
    spark: SparkSession, database: Database, rows: str, key: str
) -> list[str]:
    """Build one range predicate per connection on the integer column `key`, plus one for nulls.

    The bounds are quantiles of the table or subquery `rows`, so partitions are balanced even if ids
    are unevenly spaced. They are found by keyset pagination, scanning the key's index only once.
    """
    _validate_identifiers(key)
    bounds, tail_predicate = [], f"{key} IS NOT NULL"
    with connect(spark, database) as connection:
        n_rows = connection.first_value(
            f"SELECT COUNT(*) FROM {rows} WHERE {tail_predicate}"
        )
        rows_per_partition = int(n_rows) // database.connections
        offset_clause = f"OFFSET {rows_per_partition} ROWS FETCH FIRST 1 ROW ONLY"
        if database.dialect in ("mysql", "mariadb", "sqlite"):
            offset_clause = f"LIMIT 1 OFFSET {rows_per_partition}"
        for _ in range(database.connections - 1):
            sql = f"SELECT {key} FROM {rows} WHERE {tail_predicate} ORDER BY {key} {offset_clause}"
            if (bound := connection.first_value(sql)) is None:
                break
            bounds.append(int(bound))
            tail_predicate = f"{key} > {bounds[-1]}"
    head_predicates = [f"{key} <= {bound}" for bound in bounds[:1]]
    middle_predicates = [
        f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)
    ]
    return [*head_predicates, *middle_predicates, tail_predicate, f"{key} IS NULL"]


def read_query(
    spark: SparkSession,
    database: Database,
    query: str,
    schema: str,
    split_by: str | None = None,
    split_like: str | None = None,
) -> DataFrame:
    """Push `query` down to the database and return its result, validated against `schema`.

    Set `split_by` to an integer column to read in parallel (see `build_partition_predicates`). For
    an expensive query, set `split_like` to a table with that column to compute the bounds from it.
    """
    _validate_identifiers(*filter(None, [split_like]))
    subquery = f"({query}) q"
    predicates = (
        build_partition_predicates(spark, database, split_like or subquery, split_by)
        if split_by
        else None
    )
    properties = {
        "fetchsize": "10000",
        "preferTimestampNTZ": "true",
        **database.properties,
    }
    df = spark.read.jdbc(
        database.url, subquery, predicates=predicates, properties=properties
    )
    df = df.toDF(*(name.lower() for name in df.columns))
    check_schema(df.schema, schema, query)
    return df.select(*StructType.fromDDL(schema).names)


def insert_rows(rows: DataFrame, database: Database, table: str) -> None:
    """Append `rows` to `table` from the executors, creating the table if it does not exist."""
    _validate_identifiers(table, *rows.columns)
    with connect(rows.sparkSession, database) as connection:
        renamed_df = rows.toDF(*map(connection.stored_name, rows.columns))
    write_options = {"batchsize": "10000", "numPartitions": str(database.connections)}
    renamed_df.write.jdbc(
        database.url, table, "append", {**write_options, **database.properties}
    )


def finite_or_null(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since many databases reject them."""
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    return rows.withColumns(
        {name: F.when(is_finite(name), F.col(name)) for name in float_cols}
    )


@contextmanager
def _staging_table(
    rows: DataFrame, database: Database, connection: Connection, table: str
) -> Iterator[str]:
    """Load `rows` into a new staging table for `table`, yield its name and drop it on exit.

    The staging table may contain duplicates, because Spark retries tasks lost after committing.
    """
    staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
    try:
        insert_rows(finite_or_null(rows), database, staging)
        yield staging
    finally:
        if connection.has_table(staging):
            connection.execute(f"DROP TABLE {staging}")


def _create_index(connection: Connection, table: str, columns: Sequence[str]) -> None:
    name = f"index_{uuid.uuid4().hex[:12]}"
    connection.execute(f"CREATE INDEX {name} ON {table} ({', '.join(columns)})")


def load_if_absent(
    rows: DataFrame,
    database: Database,
    table: str,
    keys: Sequence[str],
    index: Sequence[str] = (),
) -> None:
    """Create `table` from `rows` with primary key `keys`, unless it already exists.

    Rows are loaded into a staging table that is then renamed, so a partial load is never exposed.
    `index` lists the columns of an optional secondary index.
    """
    _validate_identifiers(table, *keys, *index)
    with connect(rows.sparkSession, database) as connection, ExitStack() as stack:
        if connection.has_table(table):
            return
        staging = stack.enter_context(_staging_table(rows, database, connection, table))
        if connection.first_value(f"SELECT COUNT(*) FROM {staging}") > rows.count():
            raw_staging = staging
            staging = stack.enter_context(
                _staging_table(rows.limit(0), database, connection, table)
            )
            connection.execute(
                f"INSERT INTO {staging} SELECT DISTINCT * FROM {raw_staging}"
            )
        rename_sql = f"ALTER TABLE {staging} RENAME TO {table}"
        if database.dialect == "derby":
            rename_sql = f"RENAME TABLE {staging} TO {table}"
            for key in keys:
                connection.execute(
                    f"ALTER TABLE {staging} ALTER COLUMN {key} SET NOT NULL"
                )
        connection.execute(f"ALTER TABLE {staging} ADD PRIMARY KEY ({', '.join(keys)})")
        if index:
            _create_index(connection, staging, index)
        connection.execute(rename_sql)


def upsert_statements(
    dialect: str,
    table: str,
    staging: str,
    columns: Sequence[str],
    keys: Sequence[str],
    update_col: str,
    slice_no: int,
) -> list[str]:
    """Build the SQL statements that deduplicate a slice of `staging` and upsert it into `table`."""
    col_list = ", ".join(columns)
    from_clause = f"FROM {staging} s WHERE slice_no = {slice_no}"
    insert = f"INSERT INTO {table} ({col_list})"
    select = f"SELECT DISTINCT {col_list} {from_clause}"
    if dialect in ("postgresql", "sqlite", "duckdb"):
        update_clause = f"DO UPDATE SET {update_col} = EXCLUDED.{update_col}"
        return [f"{insert} {select} ON CONFLICT ({', '.join(keys)}) {update_clause}"]
    if dialect in ("mysql", "mariadb"):
        update_clause = f"ON DUPLICATE KEY UPDATE {update_col} = n.{update_col}"
        return [f"{insert} SELECT * FROM ({select}) n {update_clause}"]
    # Use UPDATE and INSERT because Derby's MERGE can bypass CHECK constraints.
    join_cond = " AND ".join(f"{table}.{key} = s.{key}" for key in keys)
    min_key, max_key = (
        f"(SELECT {agg}({keys[0]}) {from_clause})" for agg in ("MIN", "MAX")
    )
    return [
        f"UPDATE {table} SET {update_col} = (SELECT MAX({update_col}) {from_clause} AND {join_cond})"
        f" WHERE {keys[0]} >= {min_key} AND {keys[0]} <= {max_key}"
        f" AND EXISTS (SELECT 1 {from_clause} AND {join_cond})",
        f"{insert} {select} AND NOT EXISTS (SELECT 1 FROM {table} WHERE {join_cond})",
    ]


def _check_keys(rows: DataFrame, keys: Sequence[str]) -> None:
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias("_copies"))
    if (
        invalid_key := counts_df.where(
            ~has_non_null_keys(keys) | (F.col("_copies") > 1)
        )
        .select(*keys)
        .first()
    ):
        raise ValueError(f"A source key is null or repeated: {invalid_key.asDict()}")


def _execute_with_retry(connection: Connection, statements: Sequence[str]) -> None:
    for _ in range(_ATTEMPTS - 1):
        with suppress(ConflictError):
            return connection.execute(*statements)
    connection.execute(*statements)


def write_upsert(
    rows: DataFrame,
    database: Database,
    table: str,
    keys: Sequence[str],
    update_col: str,
    slice_rows: int = SLICE_ROWS,
) -> int:
    """Upsert `rows` into a database table on `keys` and return the number of slices.

    New keys are inserted, existing keys have `update_col` overwritten, and nothing is deleted.
    Executors load a staging table, which is then merged in parallel over all connections, in
    transactions of at most `slice_rows` rows. A failed slice is rolled back and raises
    `DatabaseError`. Other slices remain committed, but the upsert is idempotent, so it is safe to
    rerun in full. Null or duplicate keys raise `ValueError` before anything is written.
    """
    _validate_identifiers(table, update_col, *keys, *rows.columns)
    if slice_rows < 1:
        raise ValueError("A slice must hold at least one row")
    _check_keys(rows, keys)
    # Range-partition by key so each slice touches one contiguous range of the table's index.
    sliced_df = (
        rows.repartitionByRange(database.connections, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("slice_no", row_chunk_id(slice_rows))
    )
    with (
        connect(rows.sparkSession, database) as connection,
        _staging_table(sliced_df, database, connection, table) as staging,
    ):
        _create_index(connection, staging, ["slice_no", *keys])
        next_slice_sql = f"SELECT MIN(slice_no) FROM {staging} WHERE slice_no > "
        slice_ids = [-1]
        while (
            slice_no := connection.first_value(f"{next_slice_sql}{slice_ids[-1]}")
        ) is not None:
            slice_ids.append(slice_no)
        upsert_args = (database.dialect, table, staging, rows.columns, keys, update_col)

        def upsert_slices(worker_id: int) -> None:
            with connect(rows.sparkSession, database) as worker_conn:
                for slice_no in slice_ids[1 + worker_id :: database.connections]:
                    _execute_with_retry(
                        worker_conn, upsert_statements(*upsert_args, slice_no)
                    )

        map_concurrently(
            rows.sparkSession,
            range(database.connections),
            upsert_slices,
            database.connections,
        )
    return len(slice_ids) - 1
