"""Which JSON fields producers send, by day and type, to notice when they drift from the contract.

Every top-level field of every record is read with its JSON type, whatever the contract says, so new
fields, vanished ones and changed types all show. Counts are combined before the shuffle, and what
follows works on one row per source, day, field and type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake import catalog
from postlake.functions import day_of
from postlake.operators.barrier import computed_once
from postlake.sources.json_options import STRICT_JSON, is_one_object
from postlake.sources.lake import lake_lines

_SIMPLE = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def json_type(kind: Column, name: Column, text: Column) -> Column:
    """The JSON type of a field from the `kind` of its VARIANT value; `text` is the record it stands in.

    'integer' is a number written without point or exponent. Numbers beyond 18 digits have the same kind in
    both forms, so these are looked up in the text.
    """
    found = F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
    for sql, label in _SIMPLE.items():
        found = found.when(kind == sql, label)
    long_number = kind.rlike(r"^(DOUBLE|FLOAT|DECIMAL\((19|2[0-9]|3[0-8]),0\))$")
    whole = F.regexp_like(text, F.concat(F.lit(r'(?s)\A.*"\Q'), name, F.lit(r'\E"\s*:\s*-?[0-9]+\s*[,}]')))
    return (found.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            .when(long_number & whole, "integer").otherwise("decimal"))


def field_types(records: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    """Kept columns, `field` and `type` for each top-level field of each text that is exactly one JSON object.

    A repeated field counts once, with its last value. An object without fields gives one row with a null
    field; other texts give none.
    """
    body = F.col(text)
    options = {name: value for name, value in STRICT_JSON.items() if name != "columnNameOfCorruptRecord"}
    parsed = computed_once(records.filter(body.isNotNull() & F.is_valid_utf8(body) & is_one_object(body))
                           .select(*keep, text, F.from_json(body, "map<string, variant>", options).alias("_fields")))
    names, values = F.map_keys("_fields"), F.map_values("_fields")
    rows = parsed.filter("_fields is not null").select(*keep, text, names.alias("_names"), values.alias("_values"))
    last = F.when(F.size(F.array_distinct("_names")) == F.size("_names"), F.sequence(F.lit(0), F.size("_names") - 1)).otherwise(
        F.transform(F.array_distinct("_names"),
                    lambda name: F.size("_names") - F.array_position(F.reverse("_names"), name).cast("int")))
    one = (rows.select("*", F.explode_outer(F.when(F.size("_names") > 0, last)).alias("_at"))
           .select(*keep, text, F.get("_names", F.col("_at")).alias("field"), F.schema_of_variant(F.get("_values", F.col("_at"))).alias("_kind")))
    return one.select(*keep, "field", F.when(F.col("field").isNotNull(), json_type(F.col("_kind"), F.col("field"), body)).alias("type"))


def schema_drift(typed: DataFrame) -> DataFrame:
    """source, day, field, type, `records` of that day and `previous_records` of the source's day before.

    `typed` has the rows of `field_types` with `source` and `day`. A type that is new has no previous
    records, and one that has vanished no records.
    """
    counted = typed.groupBy("source", "day", "field", "type").agg(F.count("*").alias("records")).checkpoint()
    days = counted.select("source", "day").distinct()
    following = days.select("*", F.lead("day").over(Window.partitionBy("source").orderBy("day")).alias("next"))
    carried = (counted.join(following, ["source", "day"]).filter("next is not null")
               .select("source", F.col("next").alias("day"), "field", "type", F.lit(0).cast("long").alias("records"),
                       F.col("records").alias("previous_records")))
    return (counted.withColumn("previous_records", F.lit(0).cast("long")).unionByName(carried).filter("field is not null")
            .groupBy("source", "day", "field", "type")
            .agg(F.sum("records").alias("records"), F.sum("previous_records").alias("previous_records")))


def payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """The fields and types of submissions, messages and lake records per UTC day, next to the day before."""
    catalog.work_root(spark)
    submissions = catalog.read(spark, root, "post_submissions")
    messages = catalog.read(spark, root, "post_messages")
    lines = lake_lines(catalog.read(spark, root, "post_lake"), keep=("last_modified",))
    texts = [submissions.select(F.lit("submission").alias("source"), day_of("received_at").alias("day"), F.col("body").alias("text")),
             messages.select(F.lit("message").alias("source"), day_of("timestamp").alias("day"), F.col("value").cast("string").alias("text")),
             lines.select(F.lit("lake").alias("source"), day_of("last_modified").alias("day"), F.col("line").alias("text"))]
    return schema_drift(field_types(texts[0].union(texts[1]).union(texts[2]), "text", ("source", "day")))
