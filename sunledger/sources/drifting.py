"""Read Parquet files with schema drift, written by separate loads or other tools, as one table.

Such files may omit columns or have conflicting types: a code may be int64 in one file and double in another,
or timestamps may have nanosecond precision. Spark's schema merging rejects both. Instead, tasks read only the
footers, and Spark runs one scan per distinct schema, with its usual pruning and pushdown.
"""

import json
import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    create_map,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    substr,
    when,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from sunledger.functions.clock import from_epoch_micros
from sunledger.settings import few_listing_tasks, get_default_task_count
from sunledger.sources.file_tree import list_files
from sunledger.sources.location import Location
from sunledger.tasks.parquet import NANOSECOND_METADATA, read_footers

# Match Parquet files, excluding paths with a "_" or "." prefixed segment, where writers stage uncommitted output.
_COMMITTED_PARQUET_PATTERN = r"\A(?!(?:.*/)?[_.]).*\.parquet\z"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_parquet_with_schema_drift(
    spark: SparkSession, folder: str, schema: StructType, path_prefix: str = ""
) -> DataFrame:
    """Read the files under ``folder`` whose relative path starts with ``path_prefix``, conformed to ``schema``.

    Columns are matched by name. Missing columns are null, unless the file path supplies a partition
    value such as ``system_id=7/``. Extra columns are not read, unless the schema has a map column,
    such as ``other_sensors``, which collects them as strings. If a file has nanosecond timestamps,
    the session is configured to read them as longs instead of failing.
    """
    path_filter = col("file_path").rlike(_COMMITTED_PARQUET_PATTERN) & col(
        "file_path"
    ).startswith(path_prefix)
    listing = (
        list_files(spark, folder, fan_out=1)
        .where(path_filter)
        .require(f"{path_prefix}*.parquet files")
    )
    column_names = (
        None
        if any(isinstance(field.dataType, MapType) for field in schema)
        else schema.names
    )
    paths = listing.files.select("file_path").repartition(get_default_task_count(spark))
    footers = paths.mapInArrow(
        partial(read_footers, listing.root.uri, column_names),
        "file_path string, columns string",
    )
    # Spark plans a scan from its file list, so the paths must be collected to the driver, as for any file source.
    files_by_schema = (
        footers.groupBy("columns").agg(collect_list("file_path")).collect()
    )
    scans = [
        _scan(listing.root, files, StructType.fromJson(json.loads(schema_json)), schema)
        for schema_json, files in files_by_schema
    ]
    return _balanced_union(scans)


def _scan(
    root: Location, files: list[str], file_schema: StructType, target_schema: StructType
) -> DataFrame:
    if any(field.metadata == NANOSECOND_METADATA for field in file_schema):
        root.spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")

    def resolve_column(field: StructField) -> Column:
        if field.name in file_schema.names:
            return _is_safe_cast(file_schema[field.name], field)
        if isinstance(field.dataType, MapType):
            extra_fields = [
                extra for extra in file_schema if extra.name not in target_schema.names
            ]
            entries = [
                (lit(extra.name), _decode_field(extra).cast("string"))
                for extra in extra_fields
            ]
            return create_map(*(expr for entry in entries for expr in entry))
        return (
            _extract_partition_value(root, field.name)
            if any(f"{field.name}=" in file for file in files)
            else lit(None)
        )

    escaped_paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", f"{root.path}/{file}") for file in files
    ]
    with few_listing_tasks(root.spark):
        raw_df = root.spark.read.schema(file_schema).parquet(*escaped_paths)
    return raw_df.select(
        *(
            resolve_column(field).cast(field.dataType).alias(field.name)
            for field in target_schema
        )
    )


def _decode_field(field: StructField) -> Column:
    value = col("`{}`".format(field.name.replace("`", "``")))
    return (
        from_epoch_micros(call_function("div", value, lit(1000)))
        if field.metadata == NANOSECOND_METADATA
        else value
    )


def _is_safe_cast(source_field: StructField, target_field: StructField) -> Column:
    """Return the decoded column, raising an error on fractional values if the target type is integral.

    Losing nanoseconds or the least significant digits of a very large integer is allowed.
    """
    value = _decode_field(source_field)
    if isinstance(source_field.dataType, FractionalType) and isinstance(
        target_field.dataType, IntegralType
    ):
        return when(
            value % 1 != 0, raise_error(f"{target_field.name} must hold whole numbers")
        ).otherwise(value)
    return value


def _extract_partition_value(root: Location, name: str) -> Column:
    """Extract a partition value from a path segment under the root, such as ``system_id=7/`` or ``system_id=7.parquet``."""
    relative_path = substr("_metadata.file_path", lit(len(root.path) + 1))
    return nullif(
        regexp_extract(relative_path, rf".*/{name}=([^/]+?)(?:\.parquet)?(?:/|\z)", 1),
        lit(""),
    )


def _balanced_union(scans: list[DataFrame]) -> DataFrame:
    """Union the scans as a balanced tree to keep query planning fast when there are many schemas."""
    middle = len(scans) // 2
    return (
        _balanced_union(scans[:middle]).unionByName(_balanced_union(scans[middle:]))
        if middle
        else scans[0]
    )
