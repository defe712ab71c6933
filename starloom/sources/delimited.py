"""Read and write delimited files: the order system's extract dialect and standard CSV for end users."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, when
from pyspark.sql.types import StringType, StructField, StructType

from starloom.operators.numbering import SERIAL_BITS
from starloom.sources import dialect
from starloom.sources.dialect import BYTE_ORDER_MARK, DELIMITER, LINE_END, NULL_TOKEN
from starloom.sources.records import read_records
from starloom.storage.folder import Folder

MALFORMED = "_malformed_record"


@dataclass(frozen=True)
class Header:
    """The column names and line terminator of an extract."""

    names: tuple[str, ...]
    line_end: str


def write_extract(df: DataFrame, path: str) -> None:
    """Write extract files to a new directory, one per task and each with a header.

    Spark's CSV writer alters values by replacing embedded line breaks with the file's line
    terminator, so records are serialized here and written as text.
    """
    header = DELIMITER.join(df.columns)
    value_exprs = (
        dialect.quote_field(f"`{name}`") if dtype == "string" else f"string(`{name}`)"
        for name, dtype in df.dtypes
    )
    fields_sql = ", ".join(f"coalesce({expr}, '{NULL_TOKEN}')" for expr in value_exprs)
    is_first_in_partition = F.expr(
        f"monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), {SERIAL_BITS})"
    )
    line = concat(
        when(is_first_in_partition, header + LINE_END).otherwise(""),
        F.expr(f"concat_ws('{DELIMITER}', {fields_sql})"),
    )
    observation = Observation()
    # Calling observe() first also stops Spark from evaluating the projection on local data before it is partitioned.
    lines = df.observe(observation, F.expr("count(*) AS records")).select(line)
    lines.write.options(lineSep=LINE_END, maxRecordsPerFile=0).text(path)
    if not observation.get["records"]:
        Folder(df.sparkSession, path).publish_text("header.txt", header + LINE_END)


def read_header(spark: SparkSession, path: str) -> Header | None:
    """Read the header of an extract file or directory. Return ``None`` if it is missing or blank."""
    first_row = (
        spark.read.text(path, lineSep="\n")
        .filter("_metadata.file_block_start = 0")
        .first()
    )
    line = first_row[0].removeprefix(BYTE_ORDER_MARK) if first_row else ""
    if not line.strip():
        return None
    return Header(
        tuple(line.removesuffix("\r").split(DELIMITER)),
        LINE_END if line.endswith("\r") else "\n",
    )


def read_extract(
    spark: SparkSession, path: str, header: Header | None = None
) -> DataFrame:
    """Read all records of an extract as string columns named by the header.

    An extract is a file or a directory of files with matching headers. Empty fields and the null token are read as
    null unless quoted. Records with invalid quoting or the wrong number of fields have their raw text stored in the
    ``MALFORMED`` column.
    """
    header = header or read_header(spark, path)
    if header is None:
        raise ValueError(f"{path} has no header")
    # Spark needs unique column names, so the first occurrence keeps its name and duplicates get an index suffix.
    lowercase_names = [name.lower() for name in header.names]
    names = [
        name if lowercase_names.index(name.lower()) == i else f"{name}_{i}"
        for i, name in enumerate(header.names)
    ]
    # Use one lambda for all fields. Repeating it per column generates a method too large for the JVM to compile.
    value_expr = f"IF(field = '' OR field = '{NULL_TOKEN}', NULL, {dialect.unquote_field('field')})"
    malformed_expr = f"IF({dialect.is_well_formed('record', len(names))}, NULL, record) AS {MALFORMED}"
    records = dialect.with_fields(
        read_records(spark, path, DELIMITER.join(header.names), header.line_end),
        "record",
    )
    parsed = records.selectExpr(
        f"transform(fields, field -> {value_expr}) AS texts", malformed_expr
    )
    column_exprs = (f"get(texts, {position})" for position in range(len(names)))
    return parsed.selectExpr(*column_exprs, MALFORMED).toDF(*names, MALFORMED)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as CSV files with headers, preserving row order."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`write_csv`, with all columns as strings."""
    header = spark.read.text(path).filter("_metadata.file_block_start = 0").first()[0]
    schema = StructType([StructField(name, StringType()) for name in header.split(",")])
    return spark.read.csv(
        path, schema, header=True, escape='"', lineSep="\n", multiLine=True
    )
