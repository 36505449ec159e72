"""Export rows as JSON Lines, for consumers that need arrays but cannot read Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, to_json
from pyspark.sql.types import StructType

from countyworks.functions.numbers import finite_or_null
from countyworks.operators.columns import exact_column

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # JSON allows unescaped Unicode line separators, but some readers treat them as record delimiters.
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def write_json_records(df: DataFrame, folder: str) -> None:
    """Write UTF-8 JSON Lines files to a new folder. Null fields are kept; NaN and infinity in float columns become null."""
    finite_columns = {
        name: finite_or_null(exact_column(name))
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    }
    df.withColumns(finite_columns).select(
        to_json(struct("*"), _JSON_OPTIONS).alias("value")
    ).write.text(folder)


def read_json_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read an export back as typed columns, followed by the raw line as ``json_record``."""
    parsed = from_json("value", schema, {"mode": "FAILFAST"}).alias("parsed")
    return (
        spark.read.text(folder)
        .select(parsed, "value")
        .select("parsed.*", col("value").alias("json_record"))
    )
