"""The ingest contract: eleven required, typed fields with lax coercions.

A payload passes when it is one JSON object (the last of a repeated field wins) in which

* each text field is present, non-null and text, or an integer or boolean taken as its
  text (12 gives '12', true gives 'True'), and
* index and downloaded are present and an integer, a boolean (1 or 0), a number with a
  fraction (cut toward zero) or text of an optional sign and digits with optional
  surrounding white space, within 32 bits.

Fields are parsed as VARIANT, which keeps each value's JSON type, so the checks and
coercions are plain column expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.operators.barrier import computed_once
from postlake.domain import CONTRACT_FIELDS, CONTRACT_INT_FIELDS, CORRUPT
from postlake.sources.json_options import STRICT_JSON, is_one_object

_VARIANT_SCHEMA = ", ".join(f"`{name}` VARIANT" for name in CONTRACT_FIELDS) + f", `{CORRUPT}` STRING"
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1
# A JSON number without fraction or exponent; a decimal holds it only beyond 18 digits.
_WHOLE = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\((19|2[0-9]|3[0-8]),0\))$"
# Any other JSON number, such as 5.0.
_FRACTIONAL = r"^(DOUBLE|FLOAT|DECIMAL\([0-9]+,[0-9]+\))$"
# Text of an integer: optional sign and digits, optional white space around.
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _text_value(v: Column, kind: Column) -> Column:
    as_text = F.try_variant_get(v, "$", "string")
    return (F.when(kind == "STRING", as_text)
            .when(kind.rlike(_WHOLE), as_text)
            .when(kind == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit("True"))
                  .otherwise(F.lit("False"))))


def _int_number(v: Column, kind: Column) -> Column:
    text = F.try_variant_get(v, "$", "string")
    fraction = F.try_variant_get(v, "$", "double")
    truncated = F.when(fraction >= 0, F.floor(fraction)).otherwise(F.ceil(fraction))
    from_text = F.when(text.rlike(_INT_TEXT), F.regexp_replace(text, r"\s", "").try_cast("decimal(38,0)"))
    return (F.when(kind.rlike(_WHOLE), F.try_variant_get(v, "$", "decimal(38,0)"))
            .when(kind == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1)).otherwise(F.lit(0))
                  .cast("decimal(38,0)"))
            .when(kind.rlike(_FRACTIONAL), F.when(F.abs(fraction) < 1e12, truncated.cast("decimal(38,0)")))
            .when(kind == "STRING", from_text))


def lenient_int32(value: Column) -> Column:
    """A VARIANT value as the contract reads index and downloaded; NULL where it would reject it."""
    number = _int_number(value, F.schema_of_variant(value))
    return F.when(number.between(_INT_MIN, _INT_MAX), number.cast("int"))


def check_contract(df: DataFrame, payload: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept columns, `payload` (as text), the eleven coerced fields, `errors` and `accepted`.

    errors lists the faulty field names in ascending order, or is ['body'] when the payload
    is not one JSON object; it is NULL for accepted rows, whose fields are all set. The work
    is staged: one JSON parse, one type probe per field, then the coercions.
    """
    text = F.col(payload).cast("string")
    parsed = df.select(*keep, text.alias("payload"), F.from_json(text, _VARIANT_SCHEMA, STRICT_JSON).alias("_p"))
    p, t = F.col("_p"), F.col("payload")
    body_ok = t.isNotNull() & F.is_valid_utf8(t) & p.isNotNull() & p[CORRUPT].isNull() & is_one_object(t)
    probed = parsed.select(*keep, "payload", body_ok.alias("_body_ok"),
                           *[p[n].alias(f"_v_{n}") for n in CONTRACT_FIELDS],
                           *[F.schema_of_variant(p[n]).alias(f"_k_{n}") for n in CONTRACT_FIELDS])
    coerced = []
    for n in CONTRACT_FIELDS:
        v, k = F.col(f"_v_{n}"), F.col(f"_k_{n}")
        coerced.append((_int_number(v, k) if n in CONTRACT_INT_FIELDS else _text_value(v, k)).alias(f"_c_{n}"))
    values = probed.select(*keep, "payload", "_body_ok", *coerced)
    problems = []
    for n in CONTRACT_FIELDS:
        c = F.col(f"_c_{n}")
        ok = c.isNotNull() & (c.between(_INT_MIN, _INT_MAX) if n in CONTRACT_INT_FIELDS else F.lit(True))
        problems.append(F.when(~ok, F.lit(n)))
    checked = values.select("*", F.array_sort(F.array_compact(F.array(*problems))).alias("_field_errors"))
    accepted = F.col("_body_ok") & (F.size("_field_errors") == 0)
    flagged = checked.select("*", accepted.alias("accepted"))
    out = []
    for n in CONTRACT_FIELDS:
        c = F.col(f"_c_{n}")
        out.append(F.when(F.col("accepted"), c.cast("int") if n in CONTRACT_INT_FIELDS else c).alias(n))
    errors = F.when(F.col("accepted"), F.lit(None)).when(~F.col("_body_ok"), F.array(F.lit("body"))).otherwise(
        F.col("_field_errors"))
    return computed_once(flagged.select(*keep, "payload", *out, errors.alias("errors"), "accepted"))


def validate(df: DataFrame, payload: str = "value", keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Check each payload against the contract; return (accepted, rejected).

    accepted: the kept columns and the eleven coerced fields. rejected: the kept columns,
    `payload` (the text as given) and `errors`.
    """
    checked = check_contract(df, payload, keep)
    accepted = checked.filter("accepted").select(*keep, *CONTRACT_FIELDS)
    rejected = checked.filter(~F.col("accepted")).select(*keep, "payload", "errors")
    return accepted, rejected


def is_json_content_type(content_type: Column) -> Column:
    """application/json or any +json media type, ignoring case and parameters after ';'."""
    media = F.lower(F.trim(F.split(content_type, ";").getItem(0)))
    return media.isNotNull() & ((media == "application/json") | media.endswith("+json"))
