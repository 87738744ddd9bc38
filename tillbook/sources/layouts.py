"""Distinguish missing columns from null values in JSON files and streams.

Spark reads a directory with a single schema and fills missing columns with nulls, so a sum would silently omit a file
that lacks the column. To detect such files, each column defaults to a sentinel value that never occurs in real data.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from tillbook.sources.schemas import (
    SCHEMAS,
    MissingColumnError,
    column_names,
    find_source_fields,
)

# Sentinels for missing columns. They are far outside the range of real data, so file statistics can rule them out.
_SENTINEL_DIGITS = "98765432109876543210987654321098765432"
_SENTINELS = {
    "byte": "-127",
    "short": "-32767",
    "integer": f"-{_SENTINEL_DIGITS[:9]}",
    "long": f"-{_SENTINEL_DIGITS[:18]}",
    "float": f"-{_SENTINEL_DIGITS}",
    "double": f"-{_SENTINEL_DIGITS}",
    "string": "\U0010fffd absent",
    "date": "9876-05-04",
    "timestamp": "9876-05-04 03:02:01.987654Z",
    "timestamp_ntz": "9876-05-04 03:02:01.987654",
}


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a schema in which missing columns default to their sentinel values."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                True,
                _build_default_metadata(field.dataType),
            )
            for field in schema
        ]
    )


def with_column_aliases(schema: StructType, table: str) -> StructType:
    """Extend the schema with each column's declared and database names, since future files may use either."""
    fields = {field.name.lower(): field for field in schema}
    for declared_name in SCHEMAS[table].names:
        for source_field in find_source_fields(schema, table, declared_name):
            fields = {
                name: StructField(name, source_field.dataType)
                for name in column_names(table, declared_name)
            } | fields
    return StructType(list(fields.values()))


def validate_json_columns(sentinel_df: DataFrame, table: str) -> None:
    """Raise if any file lacks a declared column. JSON writers omit nulls, so it must be absent from every row."""
    checks = _build_missing_column_checks(sentinel_df.schema, table)
    missing_column = F.coalesce(
        *(F.when(F.bool_and(is_missing), name) for name, is_missing in checks.items())
    ).alias("missing")
    violation = (
        sentinel_df.groupBy("_metadata.file_path")
        .agg(missing_column)
        .filter(F.col("missing").isNotNull())
        .first()
    )
    if violation:
        raise MissingColumnError(
            f"{table} has no column {violation.missing} in {violation.file_path}"
        )


def validate_stream_columns(sentinel_df: DataFrame, table: str) -> DataFrame:
    """Replace a stream's sentinels with nulls, failing the micro-batch if a row lacks a declared column."""
    missing_column = F.coalesce(
        *(
            F.when(is_missing, name)
            for name, is_missing in _build_missing_column_checks(
                sentinel_df.schema, table
            ).items()
        )
    )
    # Spark never pushes a later filter below one that uses input_file_name(), so every row is validated.
    error_message = F.format_string(
        f"{table} has no column %s in %s", missing_column, F.input_file_name()
    )
    validated_df = sentinel_df.filter(
        F.assert_true(missing_column.isNull(), error_message).isNull()
    )
    return validated_df.select(
        *(
            F.when(~_is_missing(field), validated_df[field.name]).alias(field.name)
            for field in sentinel_df.schema
        )
    )


def _build_missing_column_checks(schema: StructType, table: str) -> dict[str, Column]:
    """Map each declared column to a predicate that is true when it is missing under all of its names."""
    source_fields = {
        name: find_source_fields(schema, table, name) for name in SCHEMAS[table].names
    }
    return {
        name: reduce(and_, map(_is_missing, fields), F.lit(True))
        for name, fields in source_fields.items()
    }


def _is_missing(field: StructField) -> Column:
    sentinel_sql = _build_default_metadata(field.dataType).get("EXISTS_DEFAULT")
    return (
        F.col(field.name).eqNullSafe(F.expr(sentinel_sql))
        if sentinel_sql
        else F.lit(False)
    )


def _build_default_metadata(data_type: DataType) -> dict[str, str]:
    sql_type = data_type.simpleString()
    sentinel = _SENTINELS.get(data_type.typeName())
    if isinstance(data_type, DecimalType):
        sentinel = f"-{_SENTINEL_DIGITS[: data_type.precision]}e-{data_type.scale}"
    if sentinel is None:
        return {}
    return {
        "EXISTS_DEFAULT": (
            f"{sql_type} '{sentinel}'"
            if sql_type.startswith(("date", "time"))
            else f"CAST('{sentinel}' AS {sql_type})"
        )
    }
