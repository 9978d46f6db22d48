"""Lossless CSV export of raw events and restoration of archived CSV dumps."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.runtime import run_concurrently, materialize
from webmart.schema import FILE_COLUMNS, RAW_COLUMNS, to_ddl
from webmart.sources.landing import LandingArea
from webmart.sources.partitions import partition_writer, rebalance_if_fragmented
from webmart.sources.tables import BAD_DUMP_LINES
from webmart.sources.warehouse import Warehouse

# RFC 4180. Spark's defaults would treat backslashes and NULs as escapes and trim whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable across tasks, so limit their size.
_RECORDS_PER_FILE = 1_000_000

# Matches a quoted or unquoted field and its trailing comma, anchored to the previous match.
_FIELD_PATTERN = r'\G((?:"[^"]*+")++|[^",]*+),'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def export_csv(events_df: DataFrame, path: str) -> None:
    """Write raw events as CSV, overwriting only the ``event_date`` partitions in the input.

    Nulls are written as empty fields and empty strings as ``""``, so no string is read as null.
    """
    raw_df = rebalance_if_fragmented(events_df.select(*RAW_COLUMNS), "event_date")
    writer = partition_writer(raw_df, "event_date", keep_others=True)
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(path)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the files written by ``export_csv`` as raw events."""
    # Spark replaces unquoted empty fields with nullValue, then parses nullValue as null. The
    # default is an empty string, which would turn quoted empty fields into nulls as well.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.schema(to_ddl(RAW_COLUMNS)).csv(path, nullValue=uuid.uuid4().hex)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )


def parse_dump_lines(lines_df: DataFrame) -> DataFrame:
    """Parse archived CSV records into a ``status`` and typed columns, which are null unless ``ok``.

    The other statuses are ``blank``, ``header``, ``malformed`` and ``bad_number``. Records are
    matched against the CSV grammar because ``from_csv`` silently repairs stray quotes.
    """
    text = F.col("line_text")
    tokens = F.col("written")
    is_well_formed = (F.size(tokens) == len(FILE_COLUMNS)) & (
        F.array_join(tokens, ",") == text
    )
    fields_df = (
        lines_df.withColumn(
            "written",
            F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD_PATTERN)),
        )
        .withColumn("fields", F.when(is_well_formed, F.transform(tokens, _unquote)))
        .withColumns(
            {name: F.get("fields", index) for index, name in enumerate(FILE_COLUMNS)}
        )
    )

    status = (
        F.when(text.isNull() | (text == ""), "blank")
        .when(text == ",".join(FILE_COLUMNS), "header")
        .when(F.col("fields").isNull(), "malformed")
    )
    for column in (
        F.col(name) for name, dtype in FILE_COLUMNS.items() if dtype == "bigint"
    ):
        is_valid_bigint = (
            column.rlike(_INTEGER_PATTERN) & column.try_cast("bigint").isNotNull()
        )
        status = status.when(column.isNotNull() & ~is_valid_bigint, "bad_number")

    casts = {name: F.col(name).try_cast(dtype) for name, dtype in FILE_COLUMNS.items()}
    return fields_df.withColumn("status", status.otherwise("ok")).select(
        "line_id",
        "status",
        *(
            F.when(F.col("status") == "ok", value).alias(name)
            for name, value in casts.items()
        ),
        F.col("dump_date").alias("event_date"),
        "line_text",
    )


def restore_csv_dump(
    lines_df: DataFrame, landing: LandingArea, warehouse: Warehouse
) -> DataFrame:
    """Land valid records, quarantine invalid ones and return every parsed line with its status."""
    is_invalid = F.col("status").isin("malformed", "bad_number")
    parsed_df = materialize(
        parse_dump_lines(lines_df).withColumn(
            "line_text", F.when(is_invalid, F.col("line_text"))
        )
    )
    run_concurrently(
        lines_df.sparkSession,
        [
            lambda: landing.land(parsed_df.filter(F.col("status") == "ok")),
            lambda: warehouse.replace(BAD_DUMP_LINES, parsed_df.filter(is_invalid)),
        ],
    )
    return parsed_df.drop("line_text")
