"""Catalog tables over JSON or Parquet data with schema drift.

A date partition is registered in place if Spark can read all its values with the table's schema.
Any other partition, such as one with a malformed array line or a Parquet column of a narrower type,
points to a readable copy in a hidden folder. The zone's source files are never modified.

Column names are case-insensitive and the column count is limited. A field whose name collides with
another, or that would exceed ``MAX_COLUMNS``, is stored as a string in the ``OTHER_FIELDS`` map.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    input_file_name,
    lit,
    map_filter,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DateType, MapType, StructType

from orderloom.functions.json_text import object_fields, with_fields
from orderloom.operators.fields import discover_fields, exceeds_double
from orderloom.operators.raw_records import json_objects, split_records
from orderloom.schemas import DOUBLE, BOOLEAN, LONG, STRING, struct_of
from orderloom.session import cached, materialize, overridden, use_utc
from orderloom.sources import catalog, lake
from orderloom.sources.files import SharedPath

log = logging.getLogger(__name__)

PARTITION = "folder_day"
OTHER_FIELDS = "_other_fields"
MAX_COLUMNS = 5000

COLUMN_TYPES = {
    "string": STRING,
    "boolean": BOOLEAN,
    "bigint": LONG,
    "double": DOUBLE,
    "struct": MapType(STRING, STRING),
    "array": ArrayType(STRING),
}

Columns = dict[str, DataType]

_RESERVED = ("", PARTITION, OTHER_FIELDS, "_corrupt_record")
_INTEGERS = {"tinyint", "smallint", "int", "bigint"}
_PARALLEL_DAYS = 8
_COLUMN_REPORT = struct_of(
    column_name=STRING,
    file_types=STRING,
    data_type=STRING,
    day_count=LONG,
    is_removed=BOOLEAN,
)


def crawl_zone(
    spark: SparkSession,
    zone: str,
    database: str,
    table: str,
    file_format: str = "json",
    required: Sequence[str] = (),
) -> DataFrame:
    """Register the date partitions under ``zone`` as one table and return a field report.

    Schema inference scans every object or file, without sampling. For "json", the report comes from
    ``discover_fields``; for "parquet", it lists each column's types and day count. The ``required``
    fields get a column even if no file contains them yet.
    """
    crawlers = {"json": _crawl_json, "parquet": _crawl_parquet}
    if file_format not in crawlers:
        raise ValueError(
            f"A zone's format is one of {list(crawlers)}, not {file_format}."
        )
    use_utc(spark)
    return crawlers[file_format](_ZoneTable(spark, zone, database, table, required))


def load_objects(
    lines: DataFrame, load_id: str, zone: str, database: str, table: str
) -> None:
    """Append the JSON objects in raw ``lines`` to ``zone`` and update its catalog table.

    Schema inference scans only this load. The append is idempotent per ``load_id``.
    """
    target = _ZoneTable(lines.sparkSession, zone, database, table)
    with cached(json_objects(_with_partition_date(lines))) as objects:
        columns, has_other_fields = _json_columns(target, discover_fields(objects))
        lake.append_lines(
            _to_json_lines(objects, columns, has_other_fields), zone, load_id
        )
    target.register("json", columns)


def field_value(table: DataFrame, name: str) -> Column:
    """Look up a crawled field by exact name, in its own column or in ``OTHER_FIELDS``."""
    has_column = name in table.columns and name not in _RESERVED
    return col(catalog.quoted(name)) if has_column else col(OTHER_FIELDS)[name]


def merge_types(dtypes: Collection[DataType]) -> DataType:
    """Return the common type of ``dtypes``, widening mixed numerics and falling back to string."""
    type_names = {dtype.simpleString() for dtype in dtypes}
    if len(type_names) == 1:
        return next(iter(dtypes))
    if type_names <= _INTEGERS:
        return LONG
    return DOUBLE if type_names <= {*_INTEGERS, "float", "double"} else STRING


class _ZoneTable:
    """A zone's catalog table. ``known`` holds the columns registered by earlier crawls."""

    def __init__(
        self,
        spark: SparkSession,
        zone: str,
        database: str,
        name: str,
        required: Sequence[str] = (),
    ):
        self.spark = spark
        self.zone = zone
        self.required = required
        self._names = database, name
        self.name = catalog.quoted(database, name)
        self._copies = SharedPath(spark, f"{zone}/_readable/{uuid.uuid4().hex}")
        catalog.create_database(spark, database, f"{zone}/_database")
        schema = (
            spark.table(self.name).schema
            if spark.catalog.tableExists(self.name)
            else []
        )
        self.known = {f.name: f.dataType for f in schema if f.name not in _RESERVED}

    def columns_for(self, inferred: Columns) -> Columns:
        """Merge known, required and ``inferred`` columns, skipping name collisions and overflow."""
        columns = dict(self.known)
        used_names = {name.lower() for name in (*self.known, *_RESERVED)}
        for name in (*self.required, *inferred):
            if name.lower() not in used_names and len(columns) < MAX_COLUMNS:
                used_names.add(name.lower())
                columns[name] = STRING
        return {name: inferred.get(name, dtype) for name, dtype in columns.items()}

    def log_removed(self, names: Collection[str]) -> None:
        if names:
            log.warning(
                "%s keeps columns that the latest data lacks: %s",
                self.name,
                sorted(names),
            )

    def write_copies(self, rows: DataFrame, file_format: str) -> None:
        """Write copies of whole date partitions for ``register`` to use instead of the originals."""
        writer = rows.hint("rebalance", PARTITION).write.partitionBy(PARTITION)
        writer.save(str(self._copies), file_format)

    def register(self, file_format: str, columns: Columns) -> None:
        folders = lake.list_date_partitions(self.spark, self.zone)
        for entry in self._copies.entries():
            folders[date.fromisoformat(entry.partition("=")[2])] = (
                self._copies / entry
            ).uri()
        system_columns = {OTHER_FIELDS: MapType(STRING, STRING), PARTITION: DateType()}
        catalog.register_table(
            self.spark,
            *self._names,
            folder=self.zone,
            file_format=file_format,
            schema=struct_of(**columns, **system_columns),
            partition_by=[PARTITION],
            partitions={(day,): folder for day, folder in folders.items()},
        )


def _with_partition_date(lines: DataFrame) -> DataFrame:
    return lines.select(lake.folder_day(col("file_path")).alias(PARTITION), "line_text")


def _crawl_json(table: _ZoneTable) -> DataFrame:
    records = materialize(
        split_records(_with_partition_date(lake.read_lines(table.spark, table.zone)))
    )
    is_object = col("reason").isNull()
    fields = discover_fields(records.filter(is_object))
    columns, has_other_fields = _json_columns(table, fields)

    unreadable = records if has_other_fields else records.filter(~is_object)
    if days := [
        row[PARTITION] for row in unreadable.select(PARTITION).distinct().collect()
    ]:
        json_lines = _to_json_lines(
            records.filter(col(PARTITION).isin(days)), columns, has_other_fields
        )
        # Write non-objects as blank lines so that a partition with no objects still gets a copy.
        line = when(is_object, col("line_text")).otherwise("")
        table.write_copies(json_lines.select(PARTITION, line.alias("line")), "text")
    table.register("json", columns)
    return fields.drop("exceeds_double")


def _json_columns(table: _ZoneTable, fields: DataFrame) -> tuple[Columns, bool]:
    """Return the table's columns merged with ``fields``, and whether any need ``OTHER_FIELDS``."""
    is_known = col("field_name").isin(*table.known, *table.required)
    by_priority = fields.orderBy(is_known.desc(), desc("present_count"), "field_name")
    candidates = by_priority.take(MAX_COLUMNS + 1)
    types = {}
    for field in candidates:
        name = field.field_name
        new_type = COLUMN_TYPES[field.data_type]
        old_type = table.known.get(name, new_type)
        dtype = (
            old_type
            if field.null_count == field.present_count
            else merge_types([old_type, new_type])
        )
        loses_precision = field.exceeds_bigint or (
            dtype == DOUBLE and field.exceeds_double
        )
        if (old_type, dtype) == (LONG, DOUBLE):
            loses_precision |= _has_oversized_integers(
                table.spark.table(table.name), name
            )
        types[name] = STRING if loses_precision else dtype

    columns = table.columns_for(types)
    table.log_removed(
        columns.keys() - {f.field_name for f in candidates if not f.is_removed}
    )
    if other_fields := types.keys() - columns.keys():
        log.warning(
            "%s keeps these fields in %s: %s",
            table.name,
            OTHER_FIELDS,
            sorted(other_fields),
        )
    return columns, bool(other_fields)


def _has_oversized_integers(rows: DataFrame, name: str) -> bool:
    return not rows.filter(exceeds_double(col(catalog.quoted(name)))).isEmpty()


def _to_json_lines(
    objects: DataFrame, columns: Columns, has_other_fields: bool
) -> DataFrame:
    text = col("record_text")
    if has_other_fields:
        other_fields = map_filter(
            object_fields(text), lambda name, _: ~name.isin(*columns)
        )
        text = with_fields(text, {OTHER_FIELDS: other_fields})
    return objects.withColumn("line_text", text)


def _crawl_parquet(table: _ZoneTable) -> DataFrame:
    spark = table.spark
    folders = lake.list_date_partitions(table.spark, table.zone)

    def read_schema(folder: str) -> Columns:
        return {
            f.name: f.dataType
            for f in spark.read.parquet(folder, mergeSchema=True).schema
        }

    def resolve_type(name: str, types_by_day: Mapping[date, DataType]) -> DataType:
        merged_type = merge_types(types_by_day.values())
        bigint_folders = [
            folders[day] for day, dtype in types_by_day.items() if dtype == LONG
        ]
        if merged_type != DOUBLE or not bigint_folders:
            return merged_type
        integers = spark.read.schema(struct_of(**{name: LONG})).parquet(*bigint_folders)
        return STRING if _has_oversized_integers(integers, name) else DOUBLE

    with overridden(spark, {"spark.sql.caseSensitive": "true"}):
        with ThreadPoolExecutor(_PARALLEL_DAYS) as pool:
            schemas = dict(
                zip(folders, pool.map(read_schema, folders.values()), strict=True)
            )
        observed_types = defaultdict(dict)
        for day, schema in schemas.items():
            for name, dtype in schema.items():
                observed_types[name][day] = dtype
        by_frequency = sorted(observed_types.items(), key=lambda entry: -len(entry[1]))
        types = {
            name: resolve_type(name, types_by_day)
            for name, types_by_day in by_frequency
        }
        columns = table.columns_for(types)
        _convert_mismatched_partitions(
            table, {folders[day]: schema for day, schema in schemas.items()}, columns
        )
    table.register("parquet", columns)

    latest_schema = schemas[max(schemas)] if schemas else {}
    table.log_removed((columns | types).keys() - latest_schema.keys())
    report = [
        (
            name,
            ",".join(sorted({dtype.simpleString() for dtype in types_by_day.values()})),
            types[name].simpleString(),
            len(types_by_day),
            name not in latest_schema,
        )
        for name, types_by_day in observed_types.items()
    ]
    return spark.createDataFrame(report, _COLUMN_REPORT)


def _convert_mismatched_partitions(
    table: _ZoneTable, schemas: Mapping[str, Columns], columns: Columns
) -> None:
    """Write schema-conformant copies of partitions with extra columns or mismatched types."""
    folders_by_mismatch = defaultdict(list)
    for folder, schema in schemas.items():
        if mismatches := frozenset(schema.items() - columns.items()):
            folders_by_mismatch[mismatches].append(folder)

    def read_and_cast(mismatches: frozenset, folders: list[str]) -> DataFrame:
        source_types = columns | dict(mismatches)

        def cast_column(name: str, dtype: DataType) -> Column:
            is_nested = dtype == STRING and isinstance(
                source_types[name], ArrayType | MapType | StructType
            )
            return (to_json if is_nested else col)(catalog.quoted(name)).cast(dtype)

        other_fields = [
            expr
            for n in source_types.keys() - columns
            for expr in (lit(n), cast_column(n, STRING))
        ]
        reader = table.spark.read.schema(struct_of(**source_types)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*folders).select(
            *[cast_column(name, dtype).alias(name) for name, dtype in columns.items()],
            create_map(*other_fields).cast(MapType(STRING, STRING)).alias(OTHER_FIELDS),
            lake.folder_day(input_file_name()).alias(PARTITION),
        )

    if folders_by_mismatch:
        rows = reduce(
            DataFrame.union,
            [read_and_cast(*group) for group in folders_by_mismatch.items()],
        )
        table.write_copies(rows, "parquet")
