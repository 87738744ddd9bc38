"""Line-by-line validation of a raw CSV payment export.

Spark's CSV parser repairs stray quotes and parses numbers and timestamps leniently. Accounting data must be loaded
exactly as written or rejected, so the grammar is defined here with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import parse_decimal_strict
from tillbook.operators.keyed import newest, union_by_name
from tillbook.session import checkpoint_dataframe
from tillbook.sources.schemas import AMOUNT, TIMESTAMP, LONG, SCHEMAS, TEXT

LOADED = "loaded"
REJECTION_REASONS = ("malformed", "bad_id", "bad_amount", "bad_time")

_COLUMNS = SCHEMAS["payments"]
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(_COLUMNS) - 1}}}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
    r"[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)\z"
)

_PARSERS = {
    TEXT: lambda text: text,
    LONG: lambda text: F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(LONG)),
    AMOUNT: lambda text: parse_decimal_strict(text, AMOUNT),
    TIMESTAMP: lambda text: F.when(
        text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP)
    ),
}


def validate_export(lines_df: DataFrame) -> DataFrame:
    """Validate each line of an export and record the result in ``verdict``.

    The result is ``skipped`` for an empty or header line, one of :data:`REJECTION_REASONS` for the first failed check,
    ``superseded`` if a later valid line has the same payment ID, and ``loaded`` otherwise. Loaded rows include the
    typed payment columns, and rejected rows keep their raw text in ``line``.
    """
    parsed_df = checkpoint_dataframe(_parse_lines(lines_df))
    valid_df = parsed_df.filter(F.col("verdict").isNull())
    latest_df = newest(valid_df, ["payment_id"], ["line_id"])
    latest_line_ids_df = valid_df.groupBy("payment_id").agg(
        F.max("line_id").alias("line_id")
    )
    superseded_df = valid_df.select(
        "line_id", F.lit("superseded").alias("verdict")
    ).join(latest_line_ids_df, "line_id", "left_anti")
    excluded_df = parsed_df.filter(F.col("verdict").isNotNull()).select(
        "line_id", "verdict", "line"
    )
    return union_by_name(
        [latest_df.withColumn("verdict", F.lit(LOADED)), superseded_df, excluded_df]
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed columns, setting ``verdict`` only for skipped and rejected lines."""
    line = F.col("line")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    fields_df = lines_df.withColumn(
        "fields", F.when(line.rlike(_RECORD_PATTERN), raw_fields)
    ).withColumns(
        {
            f"{name}_text": _unquote(F.get("fields", index))
            for index, name in enumerate(_COLUMNS.names)
        }
    )
    typed_df = fields_df.withColumns(
        {
            field.name: _PARSERS[field.dataType](F.col(f"{field.name}_text"))
            for field in _COLUMNS
        }
    )
    verdict = (
        F.when(line.isNull() | (line == "") | line.startswith("id,"), "skipped")
        .when(F.col("fields").isNull(), "malformed")
        .when(F.col("payment_id").isNull() | _is_unparseable("merchant_id"), "bad_id")
        .when(_is_unparseable("amount"), "bad_amount")
        .when(
            _is_unparseable("created_at") | _is_unparseable("finalized_at"), "bad_time"
        )
    )
    return typed_df.withColumn("verdict", verdict).select(
        "line_id",
        "verdict",
        *_COLUMNS.names,
        F.when(F.col("verdict").isin(*REJECTION_REASONS), line).alias("line"),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _is_unparseable(name: str) -> Column:
    return F.col(f"{name}_text").isNotNull() & F.col(name).isNull()
