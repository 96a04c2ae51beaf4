"""File exchange: headed CSV round trips, a manifest of landed responses, flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV settings that make a text round trip lossless: every value quoted, quotes
# doubled, a marker for null distinct from the empty string, microsecond times.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST")
READ_OPTIONS.pop("quoteAll")


def lists_as_json(df: DataFrame) -> DataFrame:
    """Replace every array column ``c`` by ``c_json``, a compact JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            name = f.name[:-len("_names")] + "_names_json" if f.name.endswith("_names") else f"{f.name}_json"
            cols.append(F.to_json(F.col(f.name)).alias(name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV.  Texts that start with a backslash get a second one, so none equals the null marker."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    marked = df.withColumns({c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in text})
    marked.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what ``write_csv`` wrote."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c).startswith("\\"), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c)) for c in text})


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` (lists as JSON text) as headed CSV at ``path`` and read it back."""
    flat = lists_as_json(df)
    write_csv(flat, path)
    return read_csv(spark, path, flat.schema)


def _flat_name(part: str) -> str:
    return {"+1": "plus1", "-1": "minus1"}.get(part, part)


def flatten(df: DataFrame, col: str, keep_prefix: bool = False) -> list:
    """Columns for every leaf of struct column ``col``, named by the path joined with '_'.

    Arrays (of structs or not) stay as they are; '+1' becomes plus1 and '-1' minus1.
    """
    out = []

    def walk(c, dtype, path):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(c.getField(f.name), f.dataType, path + [_flat_name(f.name)])
        else:
            out.append(c.alias("_".join(path)))

    walk(F.col(col), df.schema[col].dataType, [col] if keep_prefix else [])
    return out


def manifest(sources: dict) -> DataFrame:
    """One file record per landed response: source, doc_id, file_key, length, fetched_at, status.

    ``sources`` maps a source name to (docs, file_key column).
    """
    parts = []
    for name, (docs, key) in sources.items():
        parts.append(docs.select(F.lit(name).alias("source"), "doc_id", key.alias("file_key"),
                                 F.octet_length("body").cast("bigint").alias("length"),
                                 "fetched_at", "status").distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
