"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    CharType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


PAYMENTS = _build_schema(
    id=LongType(),
    transaction_datetime=TimestampType(),
    operation_amount=DecimalType(18, 2),
    pan_encrypted=StringType(),
    merchant_name=StringType(),
    mcc=StringType(),
    response_status_cde=StringType(),
    authorisation_response_cde=StringType(),
    fraud_acceptor_cde=StringType(),
    fraud_sp=IntegerType(),
    fraud_classification_datetime=TimestampType(),
)

CARD_STATUS = _build_schema(
    transaction_datetime=TimestampType(),
    pan_encrypted=StringType(),
    new_card_status=StringType(),
)

_FRAME_METADATA_FIELDS = {
    "frame_id": LongType(),
    "camera_id": LongType(),
    "ts": TimestampType(),
    "arrived_at": TimestampType(),
    "width": IntegerType(),
    "height": IntegerType(),
}

# Pixels are unsigned bytes in row-major order, with interleaved channels.
FRAMES = _build_schema(
    **_FRAME_METADATA_FIELDS, channels=IntegerType(), pixels=BinaryType()
)

BOX = _build_schema(
    class_index=LongType(),
    confidence=DoubleType(),
    x1=DoubleType(),
    y1=DoubleType(),
    x2=DoubleType(),
    y2=DoubleType(),
)

DETECTIONS = _build_schema(**_FRAME_METADATA_FIELDS, boxes=ArrayType(BOX))

DETECTOR_CLASSES = _build_schema(class_index=LongType(), class_name=StringType())

# Pairs each expected type with the source types that are compatible with it.
_COMPATIBLE_TYPES = (
    (IntegralType, (IntegralType,)),
    (FractionalType, (NumericType,)),
    (StringType, (StringType, CharType, VarcharType)),
    (TimestampType, (TimestampType, TimestampNTZType)),
    (BinaryType, (BinaryType,)),
)

# String columns that may be stored as integers because their leading zeros are not significant.
_NUMERIC_STRING_COLUMNS = ("authorisation_response_cde",)


class SchemaError(ValueError):
    """A required column is missing, has an incompatible type, or contains a value that cannot be cast losslessly."""


def validate_columns(
    actual_schema: StructType, expected_schema: StructType, table: str
) -> list[StructField]:
    """Return the field of ``actual_schema`` that matches each expected column, ignoring column order and case.

    Raises a single :class:`SchemaError` listing every missing, ambiguous or incompatible column.
    """
    fields, errors = [], []
    for expected in expected_schema:
        matches = [
            field
            for field in actual_schema
            if field.name.lower() == expected.name.lower()
        ]
        if len(matches) != 1:
            errors.append(
                f"column {expected.name} is {'ambiguous' if matches else 'missing'}"
            )
        elif not _is_compatible_type(
            matches[0].dataType, expected.dataType, expected.name
        ):
            actual_type = matches[0].dataType.simpleString()
            expected_type = expected.dataType.simpleString()
            errors.append(
                f"column {expected.name} has type {actual_type}, which cannot be used as {expected_type}"
            )
        fields += matches
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return fields


def align_columns(
    df: DataFrame, expected_schema: StructType, table: str = "table"
) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``expected_schema``. Extra columns are dropped.

    Numeric casts never round or overflow: reading a value that does not fit its expected type raises an error.
    """
    if df.schema == expected_schema:
        return df
    fields = validate_columns(df.schema, expected_schema, table)
    return df.select(
        *[
            _cast_column(field, expected, table)
            for field, expected in zip(fields, expected_schema)
        ]
    )


def check_values(df: DataFrame, expected_schema: StructType, table: str) -> None:
    """Raise a :class:`SchemaError` listing every column with a numeric value that does not fit its expected type.

    Only columns that need a numeric cast are scanned, and usually there are none.
    """
    pairs = zip(validate_columns(df.schema, expected_schema, table), expected_schema)
    error_exprs = [
        F.min(_lossy_cast_error(field, expected))
        for field, expected in pairs
        if _needs_numeric_cast(field, expected)
    ]
    if error_exprs and (
        errors := [error for error in df.agg(*error_exprs).first() if error]
    ):
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return ``schema`` with the columns in ``columns_ddl`` appended. All columns are nullable."""
    return StructType([*schema.toNullable(), *StructType.fromDDL(columns_ddl)])


def _is_compatible_type(actual: DataType, expected: DataType, name: str) -> bool:
    if isinstance(actual, NullType) or (
        name in _NUMERIC_STRING_COLUMNS and isinstance(actual, IntegralType)
    ):
        return True
    if isinstance(expected, ArrayType):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, expected.elementType, name
        )
    if isinstance(expected, StructType):
        return (
            isinstance(actual, StructType)
            and [field.lower() for field in actual.names] == expected.names
            and all(
                _is_compatible_type(source.dataType, target.dataType, target.name)
                for source, target in zip(actual, expected)
            )
        )
    return any(
        isinstance(expected, target) and isinstance(actual, sources)
        for target, sources in _COMPATIBLE_TYPES
    )


def _needs_numeric_cast(field: StructField, expected: StructField) -> bool:
    types = (field.dataType, expected.dataType)
    return types[0] != types[1] and all(
        isinstance(data_type, NumericType) for data_type in types
    )


def _lossy_cast_error(field: StructField, expected: StructField) -> Column:
    """Return an error message where a round-trip cast through the expected type changes the value, otherwise null."""
    value = F.col(field.name)
    message = f"column {expected.name} holds %s, which {expected.dataType.simpleString()} cannot"
    is_lossless = (
        value.try_cast(expected.dataType).try_cast(field.dataType).eqNullSafe(value)
    )
    return F.when(~is_lossless, F.format_string(message, value.cast("string")))


def _cast_column(field: StructField, expected: StructField, table: str) -> Column | str:
    if (field.name, field.dataType) == (expected.name, expected.dataType):
        return field.name
    column = F.col(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        # Treat TIMESTAMP_NTZ values as UTC; a plain cast would use the session time zone.
        epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        column = F.timestamp_micros(
            ((column - epoch).cast("decimal(20,6)") * 1_000_000).cast("long")
        )
    elif _needs_numeric_cast(field, expected):
        error = _lossy_cast_error(field, expected)
        column = F.when(error.isNull(), column).otherwise(
            F.raise_error(F.concat(F.lit(f"{table}: "), error))
        )
    return column.cast(expected.dataType).alias(expected.name)
