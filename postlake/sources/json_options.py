"""Parsing shared by every JSON read: strict JSON, corrupt text kept instead of failing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, VariantType

from postlake.domain import CORRUPT

# Strict JSON (no single quotes, no NaN/Infinity), and corrupt input captured rather than raised.
# Passing options also keeps Spark from pruning the parsed schema, so a mistyped field is
# noticed even when only the corrupt-record column is read.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}


def is_one_object(text: Column) -> Column:
    """Whether a text that parses as JSON is one object and nothing else but JSON white space.

    The parser stops after the first complete value. Text that follows it breaks the enclosing
    array, or makes it longer, or breaks the enclosing object.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"r":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(text.rlike(r"^[\t\n\r ]*\{") & alone & closed, F.lit(False))


def parsed_object(text: Column, schema: StructType) -> Column:
    """The fields of the JSON object in `text`, the last value of each; read them with `field_value`.

    Whole-number fields are kept as VARIANT, so that an unusable value fails neither the parse nor a
    later value of the same field.
    """
    fields = [StructField(f.name, VariantType()) if isinstance(f.dataType, IntegerType) else f for f in schema.fields]
    return F.from_json(text, StructType(fields), STRICT_JSON)


def field_value(parsed: Column, field: StructField, text: Column) -> Column:
    """A field of the `parsed_object` of `text`.

    A whole-number field is NULL where it holds anything else or is beyond 32 bits. A number in a
    text field keeps its digits as sent; inside a nested object or array it reads as the parser writes it.
    """
    value = parsed[field.name]
    if isinstance(field.dataType, IntegerType):
        whole = F.schema_of_variant(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
        return F.when(whole, F.try_variant_get(value, "$", "int"))
    # The parser writes 1.50 as 1.5 and 1E3 as 1000.0, so such a number is looked up in the text again.
    sent = F.regexp_extract(text, rf'(?s)\A.*(?<!\\)"{field.name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = F.when(sent.try_cast("double") == value.try_cast("double"), sent).otherwise(value)
    return F.when(value.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"), same).otherwise(value)


def has_bad_integer(parsed: Column, schema: StructType) -> Column:
    """Whether a whole-number field of a `parsed_object` has a value, but not a 32-bit JSON integer."""
    bad = F.lit(False)
    for field in schema.fields:
        if isinstance(field.dataType, IntegerType):
            given = F.coalesce(F.schema_of_variant(parsed[field.name]) != "VOID", F.lit(False))
            bad |= given & field_value(parsed, field, F.lit("")).isNull()
    return bad
