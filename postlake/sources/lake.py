"""The raw JSON lake: objects holding one or more JSON Lines records.

The lake may be given as files (one object per file, read with Spark's JSON reader)
or as a table of objects with their text (object_key, last_modified, body). Both give
the same rows: one per non-blank line, with the fixed lake schema and the text of
corrupt lines kept in `_corrupt_record`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from postlake.operators.barrier import computed_once
from postlake.domain import CORRUPT, LAKE_COLUMNS, LAKE_SCHEMA
from postlake.sources.json_options import STRICT_JSON, field_value, has_bad_integer, is_one_object, parsed_object

LAKE_READ_SCHEMA = StructType(LAKE_SCHEMA.fields + [StructField(CORRUPT, StringType(), True)])

# A line break as Spark's JSON Lines reader recognises it.
LINE_BREAK = r"\r\n|\r|\n"
# A line that holds nothing but white space.
BLANK_LINE = r"(?U)^[\s\x1c-\x1f]*$"


def lake_lines(objects: DataFrame, body: str = "body", keep: tuple[str, ...] = ("object_key",)) -> DataFrame:
    """One row per non-blank line of each object: the kept columns, `line_no` (0-based) and `line`."""
    exploded = objects.select(*keep, F.posexplode(F.split(F.col(body), LINE_BREAK)).alias("line_no", "line"))
    return exploded.filter(~F.col("line").rlike(BLANK_LINE))


def parse_lake_lines(lines: DataFrame, line: str = "line", schema: StructType = LAKE_READ_SCHEMA,
                     keep_line: bool = True) -> DataFrame:
    """The columns of `lines`, then the fields of `schema` and `_corrupt_record` of each line.

    A line is corrupt when it is not one JSON object or when an integer field (index,
    downloaded) is not a JSON integer within 32 bits; then every field is NULL and
    `_corrupt_record` holds the line text. The line is parsed once, in its own projection.
    """
    cols = lines.columns
    fields = [f for f in schema.fields if f.name != CORRUPT]
    text = F.col(line)
    parsed = lines.select(*cols, parsed_object(text, schema).alias("_p"))
    p = F.col("_p")
    bad = p.isNull() | p[CORRUPT].isNotNull() | has_bad_integer(p, schema) | ~is_one_object(text)
    flagged = parsed.select(*cols, "_p", bad.alias("_bad"))
    ok = ~F.col("_bad")
    cols = cols if keep_line else [c for c in cols if c != line]
    return computed_once(flagged.select(*cols, *[F.when(ok, field_value(p, f, text)).alias(f.name) for f in fields],
                          F.when(F.col("_bad"), text).alias(CORRUPT)))


def read_lake_records(objects: DataFrame, body: str = "body", keep: tuple[str, ...] = ("object_key",)) -> DataFrame:
    """Lake records from a table of objects: kept columns, the lake fields and `_corrupt_record`."""
    lines = lake_lines(objects, body=body, keep=keep).select(*keep, "line")
    return parse_lake_lines(lines, keep_line=False)


def read_json(spark: SparkSession, path: str | list[str], schema: StructType, line_sep: str | None = None) -> DataFrame:
    """JSON Lines files on any Hadoop path or glob with a fixed schema, corrupt lines kept.

    Missing fields are NULL and extra fields are ignored; when `schema` has a
    `_corrupt_record` field it receives the text of lines that do not parse.
    """
    reader = spark.read.schema(schema).options(**STRICT_JSON)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.json(path)


def read_lake_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lake records from JSON Lines files on any Hadoop path or glob, with the file as object_key.

    Lines are read by the same rules as those of a table of objects.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("object_key"), F.col("value").alias("line"))
    records = parse_lake_lines(lines.filter(~F.col("line").rlike(BLANK_LINE)), keep_line=False)
    return records.select("object_key", *LAKE_COLUMNS, CORRUPT)


def split_corrupt(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed records into (good, corrupt) by the corrupt-record column."""
    return df.filter(F.col(CORRUPT).isNull()), df.filter(F.col(CORRUPT).isNotNull())


def corrupt_lines(records: DataFrame, key: str = "object_key") -> DataFrame:
    """The corrupt lines among parsed records: key, payload (the line as stored) and reason codes.

    A reason is malformed_json, or names the integer field that is unusable.
    """
    text, loose = F.col("payload"), F.col("_loose")
    integers = [StructType([StructField(name, IntegerType())]) for name in ("index", "downloaded")]
    schema = f"index VARIANT, downloaded VARIANT, {CORRUPT} STRING"
    lines = records.filter(F.col(CORRUPT).isNotNull()).select(key, F.col(CORRUPT).alias("payload"))
    lines = lines.select("*", F.from_json(text, schema, STRICT_JSON).alias("_loose"))
    malformed = loose.isNull() | loose[CORRUPT].isNotNull() | ~is_one_object(text)
    typed = F.array_compact(F.array(*[F.when(has_bad_integer(loose, field), F.lit(f"{field.names[0]}_not_int32"))
                                      for field in integers]))
    return lines.select(key, "payload", F.when(malformed, F.array(F.lit("malformed_json")))
                        .when(F.size(typed) > 0, typed)
                        .otherwise(F.array(F.lit("unreadable"))).alias("errors"))


def lake_rejects(objects: DataFrame, body: str = "body", key: str = "object_key") -> DataFrame:
    """Corrupt lines of the lake: object_key, payload (the line as stored) and reason codes."""
    return corrupt_lines(read_lake_records(objects, body=body, keep=(key,)), key)
