"""Parsing of headerless tab-separated rating lines: ``user_id<TAB>item_id<TAB>rating[<TAB>...]``.

A line is valid when it has at least three tab-separated fields and each of the first three,
after removing surrounding white space (CR included), is an optional sign followed by decimal
digits whose value fits a 32-bit signed integer. Later fields (such as a Unix time) are
ignored. Invalid lines go to a quarantine instead of failing the job, unless ``strict`` is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import python_strip

_INTEGER = r"^[+-]?[0-9]+$"
RATING_FIELDS = ("user_id", "item_id", "rating")


def _field(line: Column, i: int) -> Column:
    return python_strip(F.get(F.split(line, "\t", -1), i))


def with_parsed_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``user_id``, ``item_id``, ``rating`` (null when a field is bad) and ``valid``."""
    line = F.col(line_col)
    out = lines
    for i, name in enumerate(RATING_FIELDS):
        text = _field(line, i)
        out = out.withColumn(name, F.when(text.rlike(_INTEGER), text.try_cast("int")))
    valid = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    return out.withColumn("valid", valid)


def parse_rating_lines(rating_lines: DataFrame, strict: bool = False) -> DataFrame:
    """``line_id, user_id, item_id, rating`` for each valid line.

    With ``strict=True`` the job fails on the first invalid line, as a plain integer cast would.
    """
    parsed = with_parsed_fields(rating_lines)
    if strict:
        parsed = parsed.withColumn(
            "valid", F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid rating line: "), F.col("line")))))
    return parsed.where("valid").select(
        "line_id", "user_id", "item_id", "rating")


def rejected_rating_lines(rating_lines: DataFrame) -> DataFrame:
    """The quarantine: ``line_id, file_name, line`` of every line that does not parse."""
    return with_parsed_fields(rating_lines).where(~F.col("valid")).select(
        "line_id", "file_name", "line")


def split_rating_lines(rating_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both outputs of one parse: (ratings, quarantine)."""
    parsed = with_parsed_fields(rating_lines)
    return (parsed.where("valid").select("line_id", "user_id", "item_id", "rating"),
            parsed.where(~F.col("valid")).select("line_id", "file_name", "line"))


def read_rating_file(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read a headerless tab-separated ratings text file (or folder) into typed ratings.

    ``line_id`` is the line's position key from the scan (file, block, row); it orders the
    lines of one file. Strict by default: a short line or a non-integer field fails the job.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.monotonically_increasing_id().alias("line_id"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("value").alias("line")))
    return parse_rating_lines(raw, strict=strict).drop("line_id")


def load_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``rating_lines`` table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/rating_lines.parquet")


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings parsed from a folder of tables."""
    return parse_rating_lines(load_rating_lines(spark, tables_dir))
