"""Parse JSON bodies with an explicit schema, tolerating malformed input.

Values are read as strings and cast later, since vendors mix quoted and unquoted numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from barloom.sources.payloads import LINEAGE_COLUMNS, explode_records

_CORRUPT_RECORD_COLUMN = "_misfit"
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
}
# Spark stops parsing after the first JSON value. With this wrapper, it reaches the sentinel key
# "end" only if the body is a single complete value with no trailing content.
_WRAPPED_BODY = """'{"value":' || body || ',"end":1}'"""


def json_object_schema(*string_fields: str, **typed_fields: DataType) -> StructType:
    """Build a JSON object schema from string field names and explicitly typed fields."""
    field_types = {**dict.fromkeys(string_fields, StringType()), **typed_fields}
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def parse_json_document(payloads: DataFrame, schema: StructType) -> DataFrame:
    """Parse each body into ``document`` and return it with the envelope columns.

    ``document`` is null unless the body is a JSON object. A field with a type mismatch becomes
    null without affecting the other fields.
    """
    document = F.when(_matches_schema() | _is_valid_json(), F.col("_parsed.value"))
    return (
        payloads.withColumn("_parsed", _parse(schema))
        # The generator blocks predicate pushdown, which would repeat the parse in each filter.
        .select(
            *LINEAGE_COLUMNS,
            F.posexplode(F.array(document)).alias("position", "document"),
        ).withColumn("readable", F.col("document").isNotNull())
    )


def parse_json_records(
    payloads: DataFrame, path: Sequence[str], record_schema: DataType
) -> DataFrame:
    """Parse the array at ``path`` in each body and explode it into one ``record`` per row.

    Valid JSON that does not match the schema is reparsed element by element, so that one
    malformed record does not invalidate the others.
    """

    def build_body_schema(element_type: DataType) -> DataType:
        schema: DataType = ArrayType(element_type)
        for key in reversed(path):
            schema = json_object_schema(**{key: schema})
        return schema

    def extract_array(parsed: Column) -> Column:
        for key in ("value", *path):
            parsed = parsed[key]
        return parsed

    raw_records = extract_array(_parse(build_body_schema(StringType())))
    fallback_records = F.transform(
        raw_records, lambda text: F.from_json(text, record_schema, _JSON_OPTIONS)
    )
    records = F.when(_matches_schema(), extract_array(F.col("_parsed"))).when(
        _is_valid_json(), fallback_records
    )
    return explode_records(
        payloads.withColumn("_parsed", _parse(build_body_schema(record_schema))),
        records,
    )


def _parse(schema: DataType) -> Column:
    return F.from_json(
        F.expr(_WRAPPED_BODY),
        json_object_schema("end", _CORRUPT_RECORD_COLUMN, value=schema),
        _JSON_OPTIONS,
    )


def _matches_schema() -> Column:
    return F.expr(
        f"_parsed.end IS NOT NULL AND _parsed.{_CORRUPT_RECORD_COLUMN} IS NULL"
    )


def _is_valid_json() -> Column:
    """Check syntax with a second parse, as Spark flags syntax errors and type mismatches alike."""
    return F.expr(
        f"try_variant_get(try_parse_json({_WRAPPED_BODY}), '$.end', 'int') IS NOT NULL"
    )
