"""Input table schemas, and helpers that conform source data to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillbook.functions.times import ntz_to_utc_timestamp

LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 2)
BALANCE = DecimalType(18, 4)


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PAYMENT_COLUMNS = {
    "payment_id": LONG,
    "merchant_id": LONG,
    "status": TEXT,
    "method": TEXT,
    "provider": TEXT,
    "amount": AMOUNT,
    "created_at": TIMESTAMP,
    "finalized_at": TIMESTAMP,
}
_ADJUSTMENT_COLUMNS = {
    "adjustment_id": LONG,
    "merchant_id": LONG,
    "description": TEXT,
    "amount": AMOUNT,
    "created_at": TIMESTAMP,
}

SCHEMAS = {
    "payments": build_schema(**_PAYMENT_COLUMNS),
    "merchants": build_schema(merchant_id=LONG, merchant=TEXT, balance=BALANCE),
    "adjustments": build_schema(**_ADJUSTMENT_COLUMNS),
    "bank_balances": build_schema(
        snapshot_id=LONG, account=TEXT, balance=AMOUNT, observed_at=TIMESTAMP
    ),
    "payment_changes": build_schema(
        **_PAYMENT_COLUMNS, version=LONG, changed_at=TIMESTAMP, received_at=TIMESTAMP
    ),
    "adjustment_feed": build_schema(**_ADJUSTMENT_COLUMNS, received_at=TIMESTAMP),
    "merchant_snapshots": build_schema(
        merchant_id=LONG, merchant=TEXT, balance=TEXT, taken_at=TIMESTAMP
    ),
    "payment_export": build_schema(line_id=LONG, line=TEXT),
}

# Names of the four tables in the payment database, and the column names that differ from the declared ones.
DATABASE_TABLES = {
    "payments": "core_payment",
    "merchants": "core_merchant",
    "adjustments": "core_backofficetrasactions",
    "bank_balances": "core_bankbalance",
}
DATABASE_COLUMNS = {
    "payments": {
        "payment_id": "id",
        "status": "status_text",
        "method": "method_text",
        "provider": "provider_text",
        "amount": "amount_decimal",
        "created_at": "created_at_date",
        "finalized_at": "finalized_at_date",
    },
    "merchants": {
        "merchant_id": "id",
        "merchant": "name_text",
        "balance": "balance_decimal",
    },
    "adjustments": {
        "adjustment_id": "id",
        "description": "description_text",
        "amount": "amount_decimal",
        "created_at": "created_at_date",
    },
    "bank_balances": {
        "snapshot_id": "id",
        "account": "account_bank_text",
        "observed_at": "date_time",
    },
}

# Timestamp columns for ``since`` filters; IDs follow the order of the first. The latest balance applies at any age.
TIME_FILTER_COLUMNS = {
    "payments": ("created_at", "finalized_at"),
    "adjustments": ("created_at",),
}

# Match a full date with an optional time, which may have a time zone. Spark's cast would also accept just a year or
# just a time of day, and fill in the missing parts.
_DATE = r"\A\s*+[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME = r"[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6}+0*+)?+)?+"
_ZONELESS = rf"{_DATE}(?:{_TIME})?+\s*+\z"
_ZONED = rf"{_DATE}{_TIME}\s*+[A-Za-z+-]"


class MissingColumnError(ValueError):
    """Raised when a source lacks a column declared in the table's schema."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the schema of ``table``, resolving columns by declared or database name.

    A missing column raises immediately. A value that cannot be cast, or would lose precision, fails the job that
    reads it. Timestamps without a time zone are treated as UTC. Columns that already have the declared type are only
    renamed, which preserves predicate pushdown.
    """
    columns = []
    for target_field in SCHEMAS[table]:
        source_fields = find_source_fields(df.schema, table, target_field.name)
        if not source_fields:
            raise MissingColumnError(
                f"{table} has no column {target_field.name}; it has {', '.join(df.columns)}"
            )
        columns.append(
            F.coalesce(
                *(_cast_or_raise(field, target_field, table) for field in source_fields)
            ).alias(target_field.name)
        )
    return df.select(*columns)


def column_names(table: str, declared_name: str) -> list[str]:
    """Return the accepted source names for a declared column."""
    return list(
        dict.fromkeys(
            [
                declared_name,
                DATABASE_COLUMNS.get(table, {}).get(declared_name, declared_name),
            ]
        )
    )


def find_source_fields(
    schema: StructType, table: str, declared_name: str
) -> list[StructField]:
    """Return the source fields for a declared column. There are two if files mix its declared and database names."""
    return [
        field
        for name in column_names(table, declared_name)
        for field in schema
        if field.name.lower() == name
    ]


def _cast_or_raise(
    source_field: StructField, target_field: StructField, table: str
) -> Column:
    value = F.col(source_field.name)
    target_type = target_field.dataType
    if source_field.dataType == target_type:
        return value
    if target_type == LONG and isinstance(source_field.dataType, IntegralType):
        return value.cast(LONG)
    converted = value.try_cast(target_type)
    if target_type == TIMESTAMP and isinstance(source_field.dataType, TimestampNTZType):
        converted = ntz_to_utc_timestamp(value)
    elif target_type == TIMESTAMP and source_field.dataType == TEXT:
        as_utc = ntz_to_utc_timestamp(value.try_cast("timestamp_ntz"))
        converted = F.when(value.rlike(_ZONED), converted).when(
            value.rlike(_ZONELESS), as_utc
        )
    elif target_type == TIMESTAMP and source_field.dataType == DateType():
        converted = ntz_to_utc_timestamp(value.cast("timestamp_ntz"))
    elif target_type == TIMESTAMP:
        converted = F.lit(None).cast(TIMESTAMP)
    elif isinstance(target_type, NumericType) and (
        source_field.dataType,
        target_type,
    ) != (TEXT, LONG):
        converted = F.when(converted == value.try_cast("decimal(38,18)"), converted)
    error_message = F.format_string(
        f"{table}.{target_field.name}: '%s' does not fit {target_type.simpleString()}",
        value,
    )
    return F.coalesce(
        converted, F.when(value.isNotNull(), F.raise_error(error_message))
    )
