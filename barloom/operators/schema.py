"""Schema enforcement, validation and evolution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, NullType, StructField, StructType

from barloom.functions.time import timestamp_literal
from barloom.functions.values import quoted


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast and reorder to match ``schema``, adding missing columns as nulls and dropping extras."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name) if field.name in existing_cols else 'NULL'} "
            f"AS {_type_sql(field.dataType)}) AS {quoted(field.name)}"
            for field in fields
        )
    )


def _type_sql(data_type: DataType) -> str:
    if isinstance(data_type, AtomicType):
        return data_type.simpleString()
    return (
        StructType([StructField("nested", data_type)]).toDDL().removeprefix("nested ")
    )


class SchemaConflictError(TypeError):
    """A write would change the type of a stored column."""


def _typed_fields(schema: StructType) -> list[StructField]:
    """Return all fields except ``NullType`` ones, which are compatible with any column."""
    return [
        field
        for field in schema.toNullable()
        if not isinstance(field.dataType, NullType)
    ]


def validate_schema_compatibility(stored: StructType, incoming: StructType) -> None:
    """Raise ``SchemaConflictError`` if a shared column differs in type or name casing."""
    stored_by_name = {field.name.lower(): field for field in stored}
    for field in _typed_fields(incoming):
        existing = stored_by_name.get(field.name.lower(), field)
        if existing.simpleString() != field.simpleString():
            raise SchemaConflictError(
                f"the column {existing.name!r} is stored as {existing.dataType.simpleString()}, "
                f"but the write has {field.name!r} as {field.dataType.simpleString()}"
            )


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema, raising if an existing column would change."""
    validate_schema_compatibility(stored, incoming)
    new_fields = (
        field for field in _typed_fields(incoming) if field.name not in stored.names
    )
    return StructType(
        [*stored, *(StructField(field.name, field.dataType) for field in new_fields)]
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins with it are eliminated."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def with_year_month(df: DataFrame, time: str = "ts") -> DataFrame:
    """Add the UTC ``year`` and ``month`` partition columns, derived from ``time``."""
    return df.withColumns(
        {unit: F.expr(f"{unit}({quoted(time)})") for unit in ("year", "month")}
    )


def with_ingested_at(df: DataFrame, clock: datetime) -> DataFrame:
    """Add an ``ingested_at`` column set to ``clock``, unless the source already provides one."""
    if "ingested_at" in df.columns:
        return df
    return df.withColumn("ingested_at", timestamp_literal(clock))
