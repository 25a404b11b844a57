"""Readers for the CSV and JSON Lines sample files that gateways deliver.

Spark's built-in CSV and JSON readers are permissive: they pad short lines, coerce between numbers and
strings, and ignore trailing content after a JSON object. This module reads the files as plain text, which also
splits a large file across tasks, and parses each line independently against a strict format. Malformed fields
become null. As usual in Spark, files whose names start with ``.`` or ``_`` are skipped, so a gateway can
write to a temporary name and rename the file once it is complete.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, VariantType

from wavegrade.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    SAMPLES_SCHEMA,
    STRING,
    TIMESTAMP,
    columns,
)

CSV_HEADER = ",".join(SAMPLES_SCHEMA.names)

# The accepted text format for each data type.
_TYPE_PATTERNS = {
    TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}",
    STRING: r"(?s).+",
    INT: r"\d+",
    BIGINT: r"\d+",
    DOUBLE: r"[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?",
}
_ALLOWED_JSON_TYPES = {
    TIMESTAMP: "STRING",
    STRING: "STRING",
    INT: "BIGINT",
    BIGINT: "BIGINT",
    DOUBLE: "BIGINT|DECIMAL|DOUBLE",
}


def read_lines(spark: SparkSession, input_dir: str, extension: str) -> DataFrame:
    """Return ``file_name`` and ``line`` for every non-empty line in the files under ``input_dir`` with ``extension``."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{extension}"
    )
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return (
        reader.text(input_dir)
        .select(file_name.alias("file_name"), F.col("value").alias("line"))
        .filter("line != ''")
    )


def _parse_text_value(text: Column, data_type: DataType) -> Column:
    return F.when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )


def parse_csv(lines: DataFrame) -> DataFrame:
    """Add the nine sample columns, parsed from exactly nine unquoted, untrimmed fields. Header lines are dropped."""
    fields = F.col("_fields")
    has_valid_field_count = F.size(fields) == len(SAMPLES_SCHEMA)
    parsed_cols = [
        F.when(
            has_valid_field_count, _parse_text_value(fields[index], field.dataType)
        ).alias(field.name)
        for index, field in enumerate(SAMPLES_SCHEMA)
    ]
    split_df = lines.filter(F.col("line") != CSV_HEADER).withColumn(
        "_fields", F.split("line", ",", len(SAMPLES_SCHEMA) + 1)
    )
    return split_df.select(*lines.columns, *parsed_cols)


def parse_json(lines: DataFrame) -> DataFrame:
    """Add the nine sample columns, parsed from one complete JSON object whose values have the expected types."""
    # The parser stops after the first value, so wrap the line in an array, followed by a per-line sentinel. The
    # sentinel is the second element only if the line is exactly one JSON value.
    sentinel = F.xxhash64("line").cast(STRING)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), "line", F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_single_value = F.try_variant_get("_parsed", "$[1]", "string") == sentinel
    members_schema = columns(
        **dict.fromkeys(SAMPLES_SCHEMA.names, VariantType())
    ).simpleString()

    def parse_field(field: StructField) -> Column:
        member = F.col("_members")[field.name]
        if field.dataType == TIMESTAMP:
            value = _parse_text_value(member.try_cast(STRING), TIMESTAMP)
        else:
            value = member.try_cast(field.dataType)
        return F.when(
            F.schema_of_variant(member).rlike(
                f"^({_ALLOWED_JSON_TYPES[field.dataType]})"
            ),
            value,
        ).alias(field.name)

    return (
        lines.withColumn("_parsed", parsed)
        .withColumn(
            "_members",
            F.when(
                is_single_value, F.try_variant_get("_parsed", "$[0]", members_schema)
            ),
        )
        .select(*lines.columns, *map(parse_field, SAMPLES_SCHEMA))
    )


PARSERS = {"csv": parse_csv, "jsonl": parse_json}


def read_sample_files(spark: SparkSession, input_dir: str, extension: str) -> DataFrame:
    """Read every line of the ``csv`` or ``jsonl`` files under ``input_dir``, with its file name and parsed columns."""
    return PARSERS[extension](read_lines(spark, input_dir, extension))
