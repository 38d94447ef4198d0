"""Strict JSON parsing.

Spark's parsers ignore content after the first value, so two concatenated lines would parse as just
the first. To detect this, the text is parsed as the first element of an array whose second element
holds a checksum of the text. The checksum ends up at the expected index only if the text is
exactly one complete value, so validation needs only a single parse.

Variants are used only to detect JSON types and read numbers. Spark decodes their strings with the
JVM's default charset, which corrupts them on machines without a UTF-8 locale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from decoylens.functions.columns import ColumnOrName, as_column
from decoylens.schemas import STRING, columns, concat_schemas

JsonSchema = StructType | MapType | ArrayType

BYTE_ORDER_MARK = "\ufeff"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def is_blank(line: ColumnOrName = "line") -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return as_column(line).rlike(r"\A[ \t]*\z")


def strip_bom(line: ColumnOrName) -> Column:
    """Strip leading byte-order marks (BOMs) from a line.

    File readers strip the BOM only from a file's first line. Stripping it from every line makes
    parsing independent of file boundaries.
    """
    line = as_column(line)
    bom = F.lit(BYTE_ORDER_MARK)
    return F.when(line.startswith(bom), F.ltrim(line, bom)).otherwise(line)


def parse_with_checksum(text: ColumnOrName, schema: JsonSchema) -> Column:
    """Parse a JSON object or array with a checksum; pass the result to :func:`unwrap_verified`."""
    opening, closing = (
        ("[", "]") if isinstance(schema, ArrayType) else ('{"_seal":', "}")
    )
    if isinstance(schema, StructType):
        schema = concat_schemas(schema, columns(_seal=STRING))
    wrapped_json = F.concat(
        F.lit('{"items":['),
        text,
        F.lit("," + opening),
        _checksum(text),
        F.lit(closing + "]}"),
    )
    return F.from_json(
        wrapped_json,
        columns(items=ArrayType(schema), unreadable=STRING),
        _STRICT_JSON_OPTIONS,
    )


def unwrap_verified(
    parsed: ColumnOrName, text: ColumnOrName, schema: JsonSchema
) -> Column:
    """Return the parsed value, or null unless the text is one JSON value matching ``schema``."""
    parsed = as_column(parsed)
    checksum = F.get(parsed["items"], 1)
    checksum = (
        F.get(checksum, 0) if isinstance(schema, ArrayType) else checksum["_seal"]
    )
    is_valid = parsed["unreadable"].isNull() & (
        checksum.cast("string") == _checksum(text)
    )
    return F.when(is_valid, F.get(parsed["items"], 0))


def json_type(value: ColumnOrName) -> Column:
    """Return a variant's JSON type: string, number, boolean, array, object or null."""
    value = as_column(value)
    spark_type = F.schema_of_variant(value)
    # Check containers first to avoid decoding their keys just to determine the type.
    return (
        F.when(value.try_cast("array<variant>").isNotNull(), "array")
        .when(value.try_cast("struct<>").isNotNull(), "object")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "VOID", "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def json_integer(value: ColumnOrName) -> Column:
    """Cast an integer variant to a 32-bit int; null for quoted numbers, fractions or other types."""
    integer = as_column(value).try_cast("int")
    return F.when(
        integer.isNotNull() & (F.schema_of_variant(value) == "BIGINT"), integer
    )


def json_number(value: ColumnOrName) -> Column:
    """Cast a numeric variant to a double; null for quoted numbers or other types."""
    return F.when(json_type(value) == "number", as_column(value).try_cast("double"))


def _checksum(text: ColumnOrName) -> Column:
    return F.xxhash64(text).cast("string")
