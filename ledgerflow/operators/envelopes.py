"""Raw JSON export files: reading their envelopes, their records and the fields that the records carry.

A file holds one object with ``export_date`` and ``data``, which maps entities to arrays of records.  Fields come and
go and change type over time, so records are kept as JSON text first and then read into the columns of the landed tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import parse_iso_timestamp
from ledgerflow.functions.numbers import text_to_double
from ledgerflow.sources.landed import EXPORTS_SCHEMA, RECORD_SCHEMAS

ENVELOPE_SCHEMA = T.StructType([*EXPORTS_SCHEMA.fields[1:], T.StructField("data", T.MapType(T.StringType(), T.StringType()))])


def open_envelopes(files: DataFrame) -> DataFrame:
    """The envelope of every file (``file_name``, ``content``); all its fields are null where the file is unreadable.

    A file is readable if it holds a JSON object whose ``export_date`` parses and whose ``data`` is an object.
    """
    opened = files.select("file_name", F.from_json("content", ENVELOPE_SCHEMA).alias("e"))
    readable = parse_iso_timestamp("e.export_date").isNotNull() & F.col("e.data").isNotNull()
    return opened.select("file_name", F.when(readable, F.col("e")).alias("e")).select("file_name", "e.*")


def envelope_records(envelopes: DataFrame) -> DataFrame:
    """Every array element of every entity, known or not, as JSON text with its 0-based place in the array."""
    arrays = envelopes.select("file_name", "export_date", F.explode("data").alias("entity", "items"))
    return arrays.where(F.col("items").startswith("[")).select(
        F.col("file_name").alias("source_file"), "export_date", "entity",
        F.posexplode(F.from_json("items", "array<string>")).alias("record_no", "record"),
    )


def _typed(text: Column, kind: T.DataType) -> Column:
    """Read a field's JSON text as the column's type; numbers sent as text are numbers, what doesn't fit is null."""
    if isinstance(kind, T.DoubleType):
        return text_to_double(text)
    if isinstance(kind, T.IntegerType):
        return text_to_double(text).try_cast("int")
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def typed_records(records: DataFrame, entity: str) -> DataFrame:
    """Records of one entity in the columns of its landed table; absent fields are null, others are ignored."""
    fields = [f for f in RECORD_SCHEMAS[entity].fields if f.name not in ("source_file", "record_no")]
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    own = records.where(F.col("entity") == entity).withColumn("r", F.from_json("record", as_text))
    return own.select(*(_typed(F.col("r")[f.name], f.dataType).alias(f.name) for f in fields), "source_file", "record_no")


def _json_type(value: Column) -> Column:
    """JSON type of a variant value."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null")
        .when(kind.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(kind))
        .otherwise("number")
    )


def field_drift(records: DataFrame) -> DataFrame:
    """Per entity and field: how many records and files carry it, since when and until when, and its JSON types.

    ``expected`` tells whether the entity's landed table has such a column.
    """
    per_entity = records.groupBy("entity").agg(F.count("*").alias("records"))
    fields = records.select(
        "entity", "source_file", F.to_date(parse_iso_timestamp("export_date")).alias("day"),
        F.explode(F.from_json("record", "map<string,variant>")).alias("field", "value"),
    )
    found = (
        fields.groupBy("entity", "field", "source_file", "day", _json_type(F.col("value")).alias("type")).agg(F.count("*").alias("n"))
        .groupBy("entity", "field")
        .agg(
            F.sum("n").alias("present"),
            F.count_distinct("source_file").alias("files"),
            F.min("day").alias("first_export_date"),
            F.max("day").alias("last_export_date"),
            F.collect_set("type").alias("types"),
        )
    )
    absent = F.when(F.col("present") < F.col("records"), F.array(F.lit("null"))).otherwise(F.array().cast("array<string>"))
    known = F.lit(False)
    for entity, schema in RECORD_SCHEMAS.items():
        names = [n for n in schema.names if n not in ("source_file", "record_no")]
        known = known | ((F.col("entity") == entity) & F.col("field").isin(names))
    return (
        found.join(per_entity, "entity")
        .withColumn("types", F.array_sort(F.array_union("types", absent)))
        .select(
            "entity", "field", "records", "present", "files", "first_export_date", "last_export_date", "types",
            (F.size("types") > 2).alias("mixed"), known.alias("expected"),
        )
    )
