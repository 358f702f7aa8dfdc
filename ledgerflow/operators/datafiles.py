"""Profiles and quality scores of uploaded files, from their table of values (:mod:`ledgerflow.sources.textfiles`)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.numbers import round_half_even, text_to_double

COLUMN = ["file_name", "column_no", "column_name"]


def _number() -> Column:
    return F.when(F.col("kind").isin("string", "number"), text_to_double(F.col("value")))


def column_profiles(values: DataFrame) -> DataFrame:
    """One row per column of every readable file: type, missing and distinct values, outliers and issues.

    A column is numeric if all its values read as numbers.  Outliers lie more than 1.5 times the interquartile range outside
    the quartiles.  Also gives ``row_count``.
    """
    data = F.col("kind").isNull() | (F.col("kind") != "column")
    there = data & F.col("kind").isNotNull()
    cells = values.where("column_no IS NOT NULL").withColumn("number", _number())
    first = (
        cells.groupBy(*COLUMN)
        .agg(
            F.count_if(data).alias("row_count"),
            F.count_if(there).alias("present"),
            F.count("number").alias("numbers"),
            F.percentile("number", [0.25, 0.75]).alias("q"),
            F.count_distinct("number").alias("distinct_numbers"),
            F.count_distinct(F.when(there, F.struct("kind", "value"))).alias("distinct_texts"),
            F.collect_set(F.when(there, F.col("kind"))).alias("kinds"),
        )
        .withColumn("numeric", (F.col("present") > 0) & (F.col("numbers") == F.col("present")))
    )
    reach = (F.col("q")[1] - F.col("q")[0]) * 1.5
    fences = first.where("numeric").select(
        F.col("file_name").alias("file"), F.col("column_no").alias("place"), (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high")
    )
    outside = (
        cells.where("number IS NOT NULL")
        .join(fences, F.col("file_name").eqNullSafe(F.col("file")) & (F.col("column_no") == F.col("place")))
        .groupBy("file", "place")
        .agg(F.count_if((F.col("number") < F.col("low")) | (F.col("number") > F.col("high"))).alias("outliers"))
    )
    missing, distinct = F.col("missing"), F.col("distinct_values")
    issues = {
        "missing": missing * 5 > F.col("row_count"),
        "types": F.size("types") > 2,
        "outliers": F.col("outliers") > 0,
        "id_like": ~F.col("numeric") & (distinct * 10 > F.col("row_count") * 9),
    }
    types = F.when(F.col("numeric"), F.array(F.lit("number"))).otherwise(F.col("kinds"))
    return (
        first.join(outside, F.col("file_name").eqNullSafe(F.col("file")) & (F.col("column_no") == F.col("place")), "left")
        .withColumn("missing", F.col("row_count") - F.col("present"))
        .withColumn("distinct_values", F.when(F.col("numeric"), F.col("distinct_numbers")).otherwise(F.col("distinct_texts")))
        .withColumn("types", F.array_sort(F.when(missing > 0, F.concat(types, F.array(F.lit("null")))).otherwise(types)))
        .withColumn("issues", F.array_compact(F.array(*(F.when(found, F.lit(name)) for name, found in issues.items()))))
        .select(*COLUMN, "numeric", "types", "missing", "distinct_values", "outliers", "issues", "row_count")
    )


def repeated_rows(values: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows of each file that equal an earlier one, compared by two 64-bit fingerprints; numeric columns compare by value."""
    numeric = profiles.select(F.col("file_name").alias("file"), F.col("column_no").alias("place"), "numeric")
    cells = values.where("row_no > 0").join(numeric, F.col("file_name").eqNullSafe(F.col("file")) & (F.col("column_no") == F.col("place")))
    plain = F.when(~F.col("numeric"), F.concat("kind", F.lit(":"), "value"))
    number = F.when(F.col("numeric"), _number())
    prints = [
        F.bit_xor(F.when(F.col("kind").isNotNull(), F.xxhash64(F.lit(salt), "column_no", plain, number))).alias(f"print_{salt}") for salt in (1, 2)
    ]
    rows = cells.groupBy("file_name", "row_no").agg(*prints)
    return rows.groupBy("file_name", "print_1", "print_2").agg((F.count("*") - 1).alias("n")).groupBy("file_name").agg(F.sum("n").alias("duplicate_rows"))


def file_quality(values: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per file: size, missing cells, repeated rows, outliers, issues and a score from 0 to 100.

    An unreadable file has ``load_error`` set and no figures.
    """
    totals = profiles.groupBy(F.col("file_name").alias("file")).agg(
        F.max("row_count").alias("row_count"),
        F.count("*").cast("int").alias("column_count"),
        F.sum("missing").alias("missing_cells"),
        F.coalesce(F.sum("outliers"), F.lit(0)).alias("outliers"),
        F.sum(F.size("issues")).alias("issues"),
    )
    repeated = repeated_rows(values, profiles).withColumnRenamed("file_name", "repeated_file")
    files = values.groupBy("file_name").agg((F.count("column_no") == 0).alias("load_error"))
    rows = F.col("row_count").cast("double")
    deductions = [
        F.least(F.lit(20.0), F.col("missing_cells") / (rows * F.col("column_count")) * 100),
        F.least(F.lit(15.0), round_half_even(F.col("duplicate_rows") / rows * 100, 2)),
        F.least(F.lit(10.0), F.col("outliers") / 10),
    ]
    score = F.when(rows == 0, F.lit(100.0)).when(rows > 0, round_half_even(F.lit(100.0) - deductions[0] - deductions[1] - deductions[2], 1))
    return (
        files.join(totals, F.col("file_name").eqNullSafe(F.col("file")), "left")
        .join(repeated, F.col("file_name").eqNullSafe(F.col("repeated_file")), "left")
        .withColumn("duplicate_rows", F.when(~F.col("load_error"), F.coalesce("duplicate_rows", F.lit(0))))
        .withColumn("issue_count", F.col("issues") + (F.col("duplicate_rows") > 0).cast("bigint"))
        .select(
            "file_name", "load_error", "row_count", "column_count", "missing_cells", "duplicate_rows", "outliers", "issue_count",
            score.alias("quality_score"),
        )
    )
