"""Labelled posts as headerless CSV records of ``id,entity,sentiment,text``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textscore.functions.identifiers import parse_id
from textscore.operators.frames import parallelism, with_column_evaluated_once

COLUMNS = ("id", "entity", "sentiment", "text")

# Spark does not split files up to this size.
MAX_WHOLE_FILE_BYTES = 2**22

# Longer quoted spans are treated as malformed so that they cannot exhaust executor memory.
MAX_RECORD_BYTES = 2**26

# A line with more commas than maxColumns would fail the read even in permissive mode.
_PERMISSIVE_CSV_OPTIONS = {"mode": "PERMISSIVE", "maxColumns": "1000000"}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def read_labeled_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read the four columns by position in permissive mode. Missing fields and non-numeric ids become null.

    Each line is one record, so a quoted line break splits the record. Use ``read_quoted_csv`` for multiline text.
    """
    string_schema = ", ".join(f"{column} string" for column in COLUMNS)
    df = (
        spark.read.schema(string_schema)
        .options(**_PERMISSIVE_CSV_OPTIONS | options)
        .csv(path)
    )
    return df.withColumn("id", parse_id(F.col("id")))


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read RFC 4180 CSV losslessly. LF and CRLF are supported both as record terminators and inside quoted fields.

    A malformed record, such as one with an unclosed quote, fails the read with an error that shows it. Unlike Spark's
    ``multiLine`` mode, this splits large files across tasks.
    """
    large_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(F.col("length") > MAX_WHOLE_FILE_BYTES)
    )
    records = (
        _read_records_by_file if large_files.isEmpty() else _read_records_by_block
    )(spark, path)
    records = records.withColumn(
        "csv_text", F.regexp_replace("csv_text", r"\r\z", "")
    ).filter("csv_text <> ''")
    post = F.when(F.col("well_formed"), F.struct(*COLUMNS)).otherwise(
        _malformed_record_error()
    )
    return with_column_evaluated_once(parse_csv_records(records), "post", post).select(
        "post.*"
    )


def _read_records_by_file(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file`` and ``csv_text`` of each record without a shuffle, for files too small to be split."""
    records = F.regexp_extract_all(
        "value", F.lit(r'\G(?:\A﻿)?((?:[^"\n]++|"[^"]*+"?)*+)\n?'), 1
    )
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file"),
        F.explode_outer(records).alias("csv_text"),
    )


def _read_records_by_block(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file`` and ``csv_text`` of each record, for files of any size.

    Only the first and last lines of a multiline record have an odd number of quotes. A running count of such lines
    therefore identifies the record each line belongs to, and each file block can be counted independently.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (F.regexp_count("value", F.lit('"')) % 2).alias("n_odd"),
        F.col("value").alias("csv_text"),
    )
    n_odd = F.col("n_odd")
    block_window = Window.partitionBy("file", "block").orderBy("line_no")
    blocks = lines.groupBy("file", "block").agg(F.sum(n_odd).alias("n_odd"))
    n_odd_prior_blocks = (
        F.sum(n_odd).over(Window.partitionBy("file").orderBy("block")) - n_odd
    ).alias("carried")
    n_odd_before = F.col("carried") + F.sum(n_odd).over(block_window) - n_odd
    record_no = F.when(
        n_odd_before % 2 + n_odd > 0, -1 - F.shiftright(n_odd_before, 1)
    ).otherwise(F.col("line_no"))

    def concat_lines(order_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(order_col, "csv_text")))["csv_text"],
            "\n",
        )

    return (
        lines.withColumn("line_no", F.monotonically_increasing_id())
        .join(blocks.select("file", "block", n_odd_prior_blocks), ["file", "block"])
        .withColumn("record_no", record_no)
        .groupBy("file", "block", "record_no")
        .agg(concat_lines("line_no").alias("csv_text"))
        .filter(
            (F.octet_length("csv_text") <= MAX_RECORD_BYTES) | _malformed_record_error()
        )
        .repartition(parallelism(spark), "file", "record_no")
        .groupBy("file", "record_no")
        .agg(concat_lines("block").alias("csv_text"))
    )


def _malformed_record_error() -> Column:
    return F.raise_error(
        F.concat(
            F.lit("Damaged CSV record in "),
            "file",
            F.lit(": "),
            F.substring("csv_text", 1, 99),
        )
    )


def write_labeled_csv(posts: DataFrame, path: str) -> None:
    """Write posts to a new folder as CSV that round-trips through ``read_quoted_csv``."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    posts.select(*COLUMNS).write.options(
        quoteAll="true", escape='"', lineSep="\n", **whitespace_options
    ).csv(path)


def parse_csv_records(records: DataFrame) -> DataFrame:
    """Parse one ``csv_text`` record per row, adding ``well_formed`` and the four columns (null if malformed).

    Spark's CSV parser tolerates unescaped quotes instead of reporting them, so records are validated against the
    grammar. Because each row is one record, an unclosed quote cannot affect the next record.
    """

    def parse_field(index: int) -> Column:
        field = F.get("fields", index)
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'),
            F.when(field.startswith('"'), unquoted).otherwise(field),
        )

    # Each match starts where the previous one ended, so four fields and three commas must span the entire record.
    fields = F.regexp_extract_all(
        F.concat("csv_text", F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    is_full_match = F.octet_length(F.array_join("fields", ",")) == F.octet_length(
        "csv_text"
    )
    has_valid_id = parse_field(0).isNull() | parse_id(parse_field(0)).isNotNull()
    well_formed = F.coalesce(
        (F.size("fields") == len(COLUMNS)) & is_full_match & has_valid_id, F.lit(False)
    )
    validated = with_column_evaluated_once(
        with_column_evaluated_once(records, "fields", fields),
        "well_formed",
        well_formed,
    )
    values = {
        column: F.when(F.col("well_formed"), parse_field(index))
        for index, column in enumerate(COLUMNS)
    }
    return validated.withColumns(values | {"id": parse_id(values["id"])}).drop("fields")
