"""Declared schemas of the five movie-rating tables.

``RAW`` is the shape in which ingest jobs receive a table (time as text). ``LOADED`` is the
shape after loading, with the time column cut to the day. ``SPECS`` records keys, required
columns, length-limited text columns and time columns, which the quality checks enforce.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TABLE_NAMES = ("ratings", "movies", "tags", "genome_scores", "genome_tags")

# Longest text, in Unicode code points, that a length-limited column may hold.
MAX_TEXT_LENGTH = 255

# The only accepted spelling of a time value.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

RAW = {
    "ratings": T.StructType([
        T.StructField("userid", T.LongType()),
        T.StructField("movieid", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.StringType()),
    ]),
    "movies": T.StructType([
        T.StructField("movieid", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "tags": T.StructType([
        T.StructField("userid", T.LongType()),
        T.StructField("movieid", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("ts", T.StringType()),
    ]),
    "genome_scores": T.StructType([
        T.StructField("movieid", T.LongType()),
        T.StructField("tagid", T.LongType()),
        T.StructField("relevance", T.DoubleType()),
    ]),
    "genome_tags": T.StructType([
        T.StructField("tagid", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]),
}


def loaded_schema(name: str) -> T.StructType:
    """The schema of a table after loading: ``ts`` becomes a timestamp without zone."""
    return T.StructType([
        T.StructField(f.name, T.TimestampNTZType() if f.name == "ts" else f.dataType)
        for f in RAW[name].fields
    ])


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    limited_text: tuple[str, ...] = ()
    time_columns: tuple[str, ...] = ()
    references: tuple[tuple[str, str], ...] = field(default=())  # (column, parent table)


SPECS = {
    "ratings": TableSpec("ratings", key=("userid", "movieid"), required=("userid", "movieid"),
                         time_columns=("ts",)),
    "movies": TableSpec("movies", key=("movieid",), required=("movieid",),
                        limited_text=("title", "genres")),
    "tags": TableSpec("tags", key=("userid", "movieid", "tag"),
                      required=("userid", "movieid", "tag"), limited_text=("tag",),
                      time_columns=("ts",)),
    "genome_scores": TableSpec("genome_scores",
                               references=(("movieid", "movies"), ("tagid", "genome_tags"))),
    "genome_tags": TableSpec("genome_tags", key=("tagid",), required=("tagid",),
                             limited_text=("tag",)),
}


def avro_schema_json(name: str, schema: T.StructType) -> str:
    """An Avro record schema (JSON text) for a flat Spark schema; every field is nullable."""
    import json

    kinds = {T.LongType: "long", T.IntegerType: "int", T.DoubleType: "double",
             T.FloatType: "float", T.StringType: "string", T.BooleanType: "boolean",
             T.ShortType: "int", T.ByteType: "int", T.BinaryType: "bytes",
             T.DateType: {"type": "int", "logicalType": "date"},
             T.TimestampType: {"type": "long", "logicalType": "timestamp-micros"},
             T.TimestampNTZType: {"type": "long", "logicalType": "local-timestamp-micros"}}
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.DecimalType):
            avro_type = {"type": "bytes", "logicalType": "decimal",
                         "precision": f.dataType.precision, "scale": f.dataType.scale}
        else:
            text = isinstance(f.dataType, (T.CharType, T.VarcharType))
            avro_type = "string" if text else kinds[type(f.dataType)]
        fields.append({"name": f.name, "type": ["null", avro_type], "default": None})
    return json.dumps({"type": "record", "name": name, "fields": fields})
