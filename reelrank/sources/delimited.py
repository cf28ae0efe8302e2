"""Delimited text: typed loads, lenient reads of result files, single-file exports and
prediction files with a contiguous row index."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.session import ensure_checkpoint_dir
from reelrank.sources.files import promote_single_part

# Options for quoted CSV: double quotes, doubled inside a field, and whitespace kept as is.
QUOTED = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False}


# Stands for an unquoted null while a record is parsed; private-use characters, not for text.
NULL_MARK = "\ue000\ue001"


def _as_schema(schema) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T.StructType.fromDDL(schema)


def _whole_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line after a file's header as ``record``: one field, as its separator cannot occur."""
    return (spark.read.option("header", True).option("sep", "\u0001").option("quote", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema("record string").csv(path))


def _records(spark: SparkSession, path: str, sep: str, fields: int) -> DataFrame:
    """The text of each record as it stands in the file, quotes and line breaks included.

    The reader keeps a record's text only where it does not fit the schema, so it is asked for one
    field more than there should be. A record that has that many fields fails the load.
    """
    names = [f"_c{i}" for i in range(fields + 1)]
    schema = ", ".join(f"{c} string" for c in ["_record", *names])
    raw = (spark.read.options(**QUOTED).option("header", True).option("sep", sep)
           .option("multiLine", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_record").schema(schema).csv(path))
    too_long = F.raise_error(F.concat(F.lit("a record has too many fields: "), F.col(names[0])))
    return raw.select(F.coalesce("_record", too_long.cast("string")).alias("record"))


def csv_load(spark: SparkSession, path: str, schema, null: str = "null", sep: str = ",",
             multiline: bool | None = None) -> DataFrame:
    """Typed load of headed, quoted CSV by column position; a bad record fails the load.

    A field that is ``null`` without quotes becomes NULL. Every other text stays as it is: the
    same word in quotes, empty text, spaces and line breaks. Each column is cast to its declared
    type with ANSI casts, so a value that does not fit fails the load, as a wrong number of fields
    does.

    Text can hold line breaks, so a file is then read by one task: give large tables as a folder of
    files. Without text columns, or with ``multiline=False``, files are split among tasks.
    """
    schema = _as_schema(schema)
    names = [f"_c{i}" for i in range(len(schema.fields))]
    if multiline is None:
        multiline = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    records = (_records(spark, path, sep, len(names)) if multiline
               else _whole_lines(spark, path))
    # Unquoted nulls are marked while the quotes can still be seen. A mark that comes to lie
    # within a longer text is taken back.
    edge = re.escape(sep)
    marked = F.regexp_replace("record", rf"(?<=^|{edge}){re.escape(null)}(?={edge}|\z)", NULL_MARK)
    options = {k: str(v) for k, v in QUOTED.items()}
    parsed = F.from_csv(marked, ", ".join(f"{c} string" for c in names),
                        {**options, "sep": sep, "mode": "FAILFAST", "maxCharsPerColumn": "-1"})
    values = []
    for name, f in zip(names, schema.fields):
        text = F.coalesce(F.col("fields")[name], F.lit(""))
        value = F.when(text != NULL_MARK, F.replace(text, F.lit(NULL_MARK), F.lit(null)))
        values.append((value if isinstance(f.dataType, T.StringType) else value.cast(f.dataType))
                      .alias(f.name))
    # The filter makes every record be parsed, whichever columns are asked for, and the partition's
    # number keeps the optimizer from parsing it once for the filter and once for the columns.
    once = F.when(F.spark_partition_id() >= 0, parsed)
    return records.select(once.alias("fields")).where("fields is not null").select(*values)


def csv_load_tolerant(spark: SparkSession, path: str, schema, sep: str = ",",
                      quoted: bool = False, index_col: bool = False) -> DataFrame:
    """Read a headed result file leniently.

    A line with more fields than the schema is skipped; a shorter line gets NULL for the
    missing fields; an empty field is NULL; values are cast with ``try_cast``. Without
    ``quoted`` every separator splits (no quoting at all) and text is kept byte for byte;
    with it, standard double-quote rules apply (there, a line whose only extra field is empty
    cannot be told apart from a full line and is kept). With ``index_col`` the file starts
    each line with a row index, which is read and dropped.
    """
    schema = _as_schema(schema)
    skip = 1 if index_col else 0
    n = len(schema.fields) + skip
    if quoted:
        text = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(n + 1)])
        raw = (spark.read.options(**QUOTED).option("header", True).option("sep", sep)
               .option("mode", "PERMISSIVE").schema(text).csv(path))
        kept = raw.where(F.col(f"_c{n}").isNull())
        fields = [F.col(f"_c{i}") for i in range(skip, n)]
    else:
        # Each line is read whole (a separator that cannot occur), the header skipped, then
        # split on every separator so that the field count is exact.
        raw = _whole_lines(spark, path)
        parts = F.split(F.coalesce(F.col("record"), F.lit("")), re.escape(sep), -1)
        kept = raw.withColumn("_p", parts).where(F.size("_p") <= n)
        fields = [F.try_element_at(F.col("_p"), F.lit(i + 1)) for i in range(skip, n)]
    cols = []
    for f, v in zip(schema.fields, fields):
        v = F.nullif(v, F.lit(""))
        cols.append((v if isinstance(f.dataType, T.StringType)
                     else v.try_cast(f.dataType)).alias(f.name))
    return kept.select(*cols)


def _lines(df: DataFrame, sep: str, null: str) -> Column:
    """Each row of ``df`` as one record. Text is quoted, with doubled inner quotes, where it holds
    the separator, a quote or a line break, starts or ends with white space, or could be taken for
    a null. Doubles are written in their shortest exact form."""
    quoting = rf"(?s)[\"\r\n{re.escape(sep)}]|^\s|\s\z"
    fields = []
    for f in df.schema.fields:
        text = F.col(f"`{f.name}`").cast("string")
        if isinstance(f.dataType, T.StringType):
            quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
            text = F.when((text == null) | text.rlike(quoting), quoted).otherwise(text)
        fields.append(F.coalesce(text, F.lit(null)))
    return F.concat_ws(sep, *fields)


def write_csv(df: DataFrame, path: str, sep: str = ",", null: str = "null",
              mode: str = "errorifexists") -> None:
    """Write headed CSV part files that ``csv_load`` reads back unchanged, NULL as the bare word
    ``null``."""
    header = F.lit(sep.join(df.columns) + "\n")
    row_of_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    start = F.when(row_of_part == 0, header).otherwise(F.lit(""))
    df.select(F.concat(start, _lines(df, sep, null)).alias("value")).write.mode(mode).text(path)


def export_delimited(df: DataFrame, path: str, sep: str = ",", header=None,
                     single_file: bool = True) -> str:
    """Write ``df`` in its order as one delimited file at ``path``, replacing an earlier file.

    The rows are sorted by the caller's plan in parallel; only the final write is a single
    task, because the result is one file. Text that needs it is quoted, NULL is an empty field and
    empty text a quoted one. With ``single_file=False`` the rows are written in parallel as headed
    part files in folder ``path`` (part order follows the sort).
    """
    if header is not None:
        df = df.toDF(*header)
    if not single_file:
        write_csv(df, path, sep, "", "overwrite")
        return path
    spark = df.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    # One task may take up the sorted parts in any order, so each line carries its place.
    head = spark.range(1).select(F.lit(-1).alias("place"), F.lit(sep.join(df.columns)).alias("value"))
    (head.union(df.select(F.monotonically_increasing_id(), _lines(df, sep, "")))
     .coalesce(1).sortWithinPartitions("place").select("value")
     .write.mode("errorifexists").text(staging))
    return promote_single_part(spark, staging, path)


def read_delimited(spark: SparkSession, path: str, schema, sep: str = ",") -> DataFrame:
    """Read a file written by ``export_delimited`` back under a typed schema."""
    return csv_load(spark, path, schema, "", sep)


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Add a 0-based, contiguous row index without moving rows to one task.

    The input is checkpointed so its partitions are stable. A row's index is the number of rows in
    the partitions before its own, which a small table holds, plus its place in the partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    place = F.monotonically_increasing_id()
    stable = df.select("*", F.shiftright(place, 33).cast("int").alias("_part"),
                       place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_place")).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stable.groupBy("_part").agg(F.count(F.lit(1)).alias("n"))
              .select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")))
    return (stable.join(starts, "_part")
            .select((F.col("_start") + F.col("_place")).alias(name), *df.columns))


def export_predictions(df: DataFrame, path: str, index: bool = True,
                       mode: str = "errorifexists") -> str:
    """Write scored rows as headed CSV part files, led by a 0-based ``row_index``."""
    out = with_row_index(df) if index else df
    (out.write.mode(mode).options(**QUOTED).option("header", True).option("nullValue", "")
     .csv(path))
    return path


def read_predictions(spark: SparkSession, path: str, schema_ddl: str,
                     index: bool = True) -> DataFrame:
    ddl = ("row_index bigint, " if index else "") + schema_ddl
    return read_delimited(spark, path, ddl)
