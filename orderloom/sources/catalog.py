"""Utilities for registering stored data as tables in the Spark catalog."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from orderloom.sources.files import SharedPath
from orderloom.sources.versioned import VersionedTable


def quoted(*names: str) -> str:
    """Return a dot-separated SQL identifier with each part backtick-quoted and escaped."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    *,
    folder: str,
    file_format: str,
    schema: StructType,
    partition_by: Sequence[str],
    partitions: Mapping[tuple, str],
) -> None:
    """Create or update a partitioned external table without moving its data files.

    ``partitions`` maps partition values to locations. An existing table is altered in place, so it
    stays available to readers, who see each partition at either its old or its new location.
    """
    table, existing = quoted(database, name), {}
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING {file_format} "
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))}) "
            f"LOCATION {_sql_literal(SharedPath(spark, folder).uri())}"
        )
    elif spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} owns its data and will not be replaced.")
    else:
        data_schema = StructType(
            [field for field in schema if field.name not in partition_by]
        )
        existing = _alter_columns(spark, table, data_schema, partition_by)

    desired = {
        _partition_clause(partition_by, values): path
        for values, path in partitions.items()
    }
    if to_add := [
        f"{p} LOCATION {_sql_literal(desired[p])}" for p in desired.keys() - existing
    ]:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(to_add)}")
    for partition, location in desired.items():
        if existing.get(partition, location) != location:
            spark.sql(
                f"ALTER TABLE {table} {partition} SET LOCATION {_sql_literal(location)}"
            )
    if to_drop := existing.keys() - desired:
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(to_drop)}")
    spark.catalog.refreshTable(table)


def _alter_columns(
    spark: SparkSession,
    table: str,
    data_schema: StructType,
    partition_by: Sequence[str],
) -> dict[str, str]:
    """Replace a table's data schema in one operation and return its partition locations.

    Uses the session's metastore client because SQL can neither change a column type in a file-based
    table nor list all partition locations at once.
    """
    session = spark._jsparkSession
    metadata = spark.catalog.getTable(table)
    metastore = session.sharedState().externalCatalog()
    ident = (metadata.database, metadata.name)
    metastore.alterTableDataSchema(*ident, session.parseDataType(data_schema.json()))
    partition_iter = metastore.listPartitions(
        *ident, spark._jvm.scala.Option.empty()
    ).iterator()
    locations = {}
    while partition_iter.hasNext():
        partition = partition_iter.next()
        values = [partition.spec().apply(column) for column in partition_by]
        locations[_partition_clause(partition_by, values)] = unquote(
            str(partition.location())
        )
    return locations


def _partition_clause(columns: Sequence[str], values: Sequence[object]) -> str:
    pairs = zip(columns, values, strict=True)
    return f"PARTITION ({', '.join(f'{quoted(name)} = {_sql_literal(v)}' for name, v in pairs)})"


def create_database(
    spark: SparkSession, database: str, folder: str | None = None
) -> None:
    """Create a database if it does not exist, at ``folder`` or in the default warehouse."""
    location = (
        f" LOCATION {_sql_literal(SharedPath(spark, folder).uri())}" if folder else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location}")


def publish_table(
    table: VersionedTable,
    database: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> None:
    """Register a partitioned table's current version, optionally exposing only ``columns``.

    The catalog supports one location per partition, so partitions that span several directories
    after appends are compacted first.
    """
    fragmented = [
        values for values, paths in table.partition_folders().items() if len(paths) > 1
    ]
    if fragmented:
        table.replace_partitions(table.read(fragmented), fragmented)
    register_table(
        table.spark,
        database,
        name,
        folder=str(table.path),
        file_format="parquet",
        schema=StructType(
            [table.schema[column] for column in columns or table.schema.names]
        ),
        partition_by=table.partition_by,
        partitions={
            values: paths[0] for values, paths in table.partition_folders().items()
        },
    )
