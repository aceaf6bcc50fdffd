"""CSV folders in and out.

Writing keeps values exactly: leading and trailing blanks are preserved (Spark's
CSV writer trims them by default), NULL is an empty field and an empty string
is ``""``. Reading binds a declared schema by name from the header line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.sources.export_lines import clean_line, header_to_column, normalise_name, split_fields
from cabwise.sources.tables import TRIP_SCHEMA, conform
from cabwise.storage import saved

_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def csv_sink(df: DataFrame, path: str, header: bool = True) -> str:
    """Write a folder of CSV parts; refuses to overwrite an existing folder."""
    opts = dict(_WRITE_OPTIONS, header=str(header).lower())
    df.write.mode("errorifexists").options(**opts).csv(path)
    return path


# What the reader yields for a quoted empty field ("") so it stays apart from
# NULL (an unquoted empty field); string columns map it back to "".
_EMPTY_MARK = "\u0000empty\u0000"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True, line_breaks: bool = False) -> DataFrame:
    """Read a CSV folder whose files share one header.

    With ``line_breaks``, text may hold line breaks, but each file is then read
    by one task; without, many tasks share a large file. With a schema, columns are bound by header name and cast; without one,
    types are inferred from the data (an extra full scan)."""
    reader = spark.read.options(
        header=str(header).lower(),
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        emptyValue=_EMPTY_MARK,
        multiLine=str(line_breaks).lower(),
    )
    df = reader.option("inferSchema", str(schema is None).lower()).csv(path)
    if schema is not None and not header:
        df = df.toDF(*schema.names)
    restored = df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    return restored if schema is None else conform(restored, schema)


def load_trip_csv(spark: SparkSession, path: str, timestamp_format: str = "MM/dd/yyyy hh:mm:ss a", line_breaks: bool = False) -> DataFrame:
    """Trips from a folder of CSV files with the portal's headings ("Trip Seconds").

    Each file has a header, with its own columns in its own order; values are
    bound by heading, whatever its case and white space. Empty text is null. A
    first pass collects the headers (a row per file), a second one reads the
    rows. ``line_breaks`` is as in ``csv_scan``.
    """

    def is_heading(field: Column) -> Column:
        return F.lower(field).rlike(r"^\s*trip\s+id\s*$")

    # Searching for a plain word first spares most lines the pattern.
    lines = spark.read.text(path).where(F.lower("value").contains("trip") & F.col("value").rlike(r"(?i)trip\s+id")).select(split_fields(clean_line(F.col("value"))).alias("fields"), F.col("_metadata.file_path").alias("file"))
    names = F.transform("fields", lambda field: header_to_column(normalise_name(field)))
    # A trip may hold a heading's text too; the line with the most known columns is the header.
    known = F.size(F.array_intersect("names", F.array(*map(F.lit, TRIP_SCHEMA.names))))
    found = lines.where(F.exists("fields", is_heading)).select("file", names.alias("names"))
    headers = saved(found.groupBy("file").agg(F.max_by("names", known).alias("names")), "csv-headers")
    # The widest file decides; shorter rows end in nulls.
    columns = [f"field_{k}" for k in range(headers.agg(F.max(F.size("names"))).first()[0] or 1)]
    options = dict(header="false", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", emptyValue="", multiLine=str(line_breaks).lower())
    raw = spark.read.options(**options).schema(", ".join(f"{c} string" for c in columns)).csv(path)
    split = raw.select(F.array(*columns).alias("fields"), F.col("_metadata.file_path").alias("file"))
    # Where each column stands is looked up once for a file, not for each row.
    places = headers.select("file", *((F.array_position("names", f.name) - 1).cast("int").alias(f"at_{f.name}") for f in TRIP_SCHEMA.fields))
    joined = split.join(places, "file")
    rows = joined.where(~F.coalesce(is_heading(F.get("fields", F.col("at_trip_id"))), F.lit(False)))

    def value(name: str, kind: T.DataType):
        text = F.get("fields", F.col(f"at_{name}"))
        text = F.when(text != "", text)
        return (F.to_timestamp_ntz(text, F.lit(timestamp_format)) if isinstance(kind, T.TimestampNTZType) else text.cast(kind)).alias(name)

    return rows.select(*(value(f.name, f.dataType) for f in TRIP_SCHEMA.fields))
