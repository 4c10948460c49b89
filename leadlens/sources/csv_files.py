"""Sales files in the dashboard's CSV format.

The format: a header line ``sales_date,sales_amount,region,product``, CRLF or
LF line ends, fields holding commas or double quotes enclosed in double quotes
with inner quotes doubled, null as an empty field and an empty string as
``""``, dates as ``YYYY-MM-DD``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.sources.schemas import RAW_SCHEMAS

CORRUPT = "_corrupt_record"
# Never found in data: unquoted empty fields read as null, quoted ones ("") as empty text.
NULL_SENTINEL = "\u0000<null>"
SALES_COLUMNS = tuple(f.name for f in RAW_SCHEMAS["sales_log"].fields)


def _reader(spark: SparkSession, schema: T.StructType):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_SENTINEL)
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse sales CSV files with the declared schema, keeping unparseable lines.

    Returns the four sales columns plus ``_corrupt_record``, which holds the
    raw text of a line that did not parse (null otherwise).  Every file's
    header is checked against the four column names as the file is read; a
    file whose header differs fails the read, naming the file and the column.
    Spark only lets the corrupt-record column be queried on its own from a
    materialised result, so callers write this frame before splitting it.
    """
    schema = T.StructType(list(RAW_SCHEMAS["sales_log"].fields) + [T.StructField(CORRUPT, T.StringType())])
    return _reader(spark, schema).csv(path)


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of a materialised parse: good rows, and bad lines with their raw ``line``."""
    rows = parsed.where(F.col(CORRUPT).isNull()).select(*SALES_COLUMNS)
    rejects = parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"), *SALES_COLUMNS)
    return rows, rejects


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A CSV table with a header line: typed by ``schema`` when given, else by inference.

    Inference costs an extra pass over the files; declare the schema for
    large inputs.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
