"""Which fields and JSON types the feeds send, to notice a changed feed before it breaks a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.schemas import RATE_RAW_COLUMNS, RESALE_RAW_COLUMNS

DECLARED = {"resale": RESALE_RAW_COLUMNS, "rates": RATE_RAW_COLUMNS}


def json_type(value: Column) -> Column:
    """The JSON type of a variant; numbers are ``integer`` without a point or exponent, else ``decimal``.

    Whole numbers beyond 64 bits are kept as decimals without a fraction, up to 38 digits.
    """
    kind = F.schema_of_variant(value)
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "BIGINT": "integer"}
    named = F.coalesce(*[F.when(kind == sql, name) for sql, name in names.items()])
    return (F.when(named.isNotNull(), named).when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$"), "integer").otherwise("decimal"))


def feed_schema_drift(pages: DataFrame) -> DataFrame:
    """Per dataset, field and type: how many records send it, and when first and last.

    Covers the records of all readable pages, repeated ones included. A declared field
    that a record lacks counts as ``absent``. Array elements that are no objects are ignored.
    """
    body = F.try_parse_json("body")
    records = pages.select("dataset", "requested_at", F.explode(F.try_variant_get(body, "$.result.records", "array<variant>")).alias("r"))
    fields = records.select("dataset", "requested_at", F.try_variant_get("r", "$", "map<string,variant>").alias("fields")).where("fields IS NOT NULL")
    declared = F.coalesce(*[F.when(F.col("dataset") == name, F.array(*map(F.lit, columns))) for name, columns in DECLARED.items()],
                          F.array().cast("array<string>"))
    sent = F.transform(F.map_entries("fields"), lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    absent = F.transform(F.array_except(declared, F.map_keys("fields")), lambda f: F.struct(f.alias("field"), F.lit("absent").alias("json_type")))
    rows = fields.select("dataset", "requested_at", declared.alias("known"), F.explode(F.concat(sent, absent)).alias("f"))
    return rows.groupBy("dataset", "f.field", "f.json_type", F.array_contains("known", F.col("f.field")).alias("declared")).agg(
        F.count("*").alias("n_records"), F.min("requested_at").alias("first_seen"), F.max("requested_at").alias("last_seen")
    ).select("dataset", "field", "json_type", "declared", "n_records", "first_seen", "last_seen")
