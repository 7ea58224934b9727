"""Reads procedure calls from the JSON Lines files that terminals upload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType, TimestampNTZType

from maitre.functions.parsing import read_timestamp
from maitre.functions.rules import first_violation
from maitre.operators.constraints import find_duplicate_keys
from maitre.operators.joins import skew_join, union_all
from maitre.runtime.scratch import materialize
from maitre.schemas import SCHEMAS
from maitre.sources.warehouse import Warehouse

MALFORMED_LINES = "damaged_call_lines"


def read_call_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read a directory of UTF-8 text files into ``raw_line`` and ``source_file`` columns."""
    lines = spark.read.text(source_dir)
    return lines.selectExpr("value AS raw_line", "_metadata.file_name AS source_file")


def parse_call_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed ``call`` struct, or set ``reason`` if it is malformed.

    A valid line is exactly one complete JSON object whose values match the declared schema.
    """
    fields = StructType.fromDDL(SCHEMAS["call_log"]).fields
    timestamp_cols = [
        field.name for field in fields if field.dataType == TimestampNTZType()
    ]
    raw_schema = SCHEMAS["call_log"].replace("timestamp_ntz", "string")
    # from_json ignores content after a complete object. The envelope makes that a parse error.
    envelope = concat(lit('{"call":'), "raw_line", lit(',"closed":true}'))
    parsed = from_json(
        envelope,
        f"call struct<{raw_schema}>, closed boolean, corrupt string",
        {"columnNameOfCorruptRecord": "corrupt", "allowSingleQuotes": "false"},
    )
    timestamps = {name: read_timestamp(f"call.{name}") for name in timestamp_cols}
    timestamp_errors = [
        isnotnull(f"call.{name}") & ts.isNull() for name, ts in timestamps.items()
    ]
    # Trailing content could parse as extra envelope fields, but not as a single array element.
    has_trailing_content = (
        "json_array_length('[' || raw_line || ']') IS DISTINCT FROM 1"
    )
    rules = {
        "BAD_JSON": f"corrupt IS NOT NULL OR closed IS NULL OR call IS NULL OR {has_trailing_content}",
        "MISSING_KEY": "call.cmd_seq IS NULL OR call.op IS NULL",
        "BAD_TIMESTAMP": greatest(*timestamp_errors),
    }
    call = col("call")
    for name, ts in timestamps.items():
        call = call.withField(name, ts)
    return (
        lines.select("*", inline(array(parsed)))
        .withColumn("reason", first_violation(rules))
        .select(*lines.columns, "reason", when(isnull("reason"), call).alias("call"))
    )


def ingest_call_lines(lines: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Append new calls to ``call_log``, quarantine malformed lines and return the log.

    Duplicate lines and calls whose ``cmd_seq`` is already stored are skipped. New lines with
    conflicting values for the same ``cmd_seq`` are all quarantined.
    """
    warehouse = Warehouse(lines.sparkSession, None, output_dir)
    with warehouse.editing() as tables:
        parsed = _deduplicate_calls(materialize(parse_call_lines(lines)))
        valid_calls = parsed.filter("reason IS NULL").select("call.*")
        malformed_lines = parsed.filter("reason IS NOT NULL").select(
            *lines.columns, "reason"
        )
        tables.insert_missing("call_log", valid_calls, ["cmd_seq"])
        tables.insert_missing(MALFORMED_LINES, malformed_lines, lines.columns)
    return warehouse["call_log"]


def ingest_call_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of JSON Lines files into the call log, quarantining malformed lines."""
    return ingest_call_lines(read_call_lines(spark, source_dir), output_dir)


def _deduplicate_calls(parsed: DataFrame) -> DataFrame:
    """Deduplicate calls and flag conflicts. Full rows are shuffled only for duplicate keys."""
    keyed = parsed.withColumn("cmd_seq", col("call.cmd_seq"))
    duplicate_keys = materialize(find_duplicate_keys(keyed, ["cmd_seq"]))
    if duplicate_keys.isEmpty():
        return parsed
    distinct_calls = skew_join(
        keyed, duplicate_keys, "cmd_seq", "left_semi"
    ).dropDuplicates(["call"])
    validated = skew_join(
        distinct_calls, find_duplicate_keys(distinct_calls, ["cmd_seq"]), "cmd_seq"
    )
    validated = validated.withColumn(
        "reason", first_violation({"CONFLICTING_CALL": "row_count > 1"})
    )
    return union_all(
        [skew_join(keyed, duplicate_keys, "cmd_seq", "left_anti"), validated]
    )
