"""Read and write article exports as RFC 4180 CSV, plain or gzip-compressed.

Files are first split into raw records so that headers can be detected. Data records are then parsed into fields,
which are cast individually. Spark's built-in conversion would reject ``6.0`` as an integer and timestamps with an
offset, and one malformed field would mask whether the other fields are valid.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_csv,
    inline,
    length,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from pressgauge.functions.fields import quoted_column, trim_to_null, parse_as_type
from pressgauge.operators.sizing import estimate_size_bytes
from pressgauge.sources.schema import ARTICLE_SCHEMA
from pressgauge.sources.tables import get_max_batch_bytes

# The export's first column is the row index and has a blank name.
HEADER_PREFIX = ",source_id,"

# Record terminator for files written by write_landing_files().
LANDING_LINE_SEPARATOR = "\n"

# The parser preallocates this many fields and fails on a record that exceeds the limit.
MAX_FIELDS = 1 << 20

# Exports smaller than this on disk are not worth repartitioning.
SPREAD_FROM_BYTES = 8 << 20

_STRING_FIELDS = [StructField(name, StringType()) for name in ARTICLE_SCHEMA.names]
_DIALECT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_FILE_OPTIONS = {**_DIALECT, "multiLine": "true", "recursiveFileLookup": "true"}

# The corrupt record column captures the raw text of every record wider than the schema. It is therefore null only
# for single-field records, which cannot be headers and need no further parsing.
_RAW_RECORD_SCHEMA = "news_id string, record_text string"
_RECORD_OPTIONS = {**_FILE_OPTIONS, "columnNameOfCorruptRecord": "record_text"}

# from_csv() treats the noncharacter U+FFFF as the end of the record, so escape it with another noncharacter.
_ESCAPES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1"}


def read_export(
    spark: SparkSession,
    path: str,
    line_break: str | None = None,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Read a CSV file or directory tree as typed articles, one row per record, including malformed records.

    Missing trailing fields and values that cannot be cast become null; extra fields are ignored.
    If ``line_break`` is omitted, the record terminator is detected from the first line of each file.
    """
    reader = spark.read.options(**_RECORD_OPTIONS, maxColumns=max_fields)
    records = reader.csv(path, _RAW_RECORD_SCHEMA, lineSep=line_break)
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    parallelism = spark.sparkContext.defaultParallelism
    total_bytes = estimate_size_bytes(files_df)
    if (
        total_bytes >= SPREAD_FROM_BYTES
        and files_df.agg(F.max("length")).first()[0] >= 2 * total_bytes / parallelism
    ):
        # Multiline CSV is not splittable, so repartition to parallelize downstream work on large files.
        records = records.repartition(parallelism)
    return _parse_articles(records, max_fields)


def stream_export(
    spark: SparkSession,
    folder: str,
    line_break: str | None = None,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Stream CSV files as they arrive in ``folder``, parsing them like :func:`read_export`."""
    reader = spark.readStream.options(
        **_RECORD_OPTIONS,
        maxColumns=max_fields,
        maxBytesPerTrigger=get_max_batch_bytes(spark),
    )
    return _parse_articles(
        reader.csv(folder, _RAW_RECORD_SCHEMA, lineSep=line_break), max_fields
    )


def read_inferred(
    spark: SparkSession,
    path: str,
    index_column: str = "news_id",
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Read an export with an unknown schema, taking names from the header and inferring types in an extra pass."""
    df = spark.read.options(**_FILE_OPTIONS, maxColumns=max_fields).csv(
        path,
        header=True,
        inferSchema=True,
        nullValue="NA",
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )
    df = df.withColumnRenamed("_c0", index_column)
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: trim_to_null(quoted_column(name)) for name in string_columns}
    )


def _is_header(text: Column) -> Column:
    """Detect headers by prefix, so that a headerless file does not lose its first article."""
    return text.startswith(HEADER_PREFIX)


def _parse_record(
    text: Column, fields: list[StructField], max_fields: int, **options: str
) -> Column:
    """Parse a CSV record into a struct. Callers must apply :func:`_unescape` to each field."""
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return from_csv(
        text,
        StructType(fields).simpleString(),
        {**_DIALECT, "maxColumns": max_fields, **options},
    )


def _unescape(field: Column) -> Column:
    for character, escape in reversed(_ESCAPES.items()):
        field = replace(field, lit(escape), lit(character))
    return field


def _parse_articles(records: DataFrame, max_fields: int) -> DataFrame:
    text = col("record_text")
    is_header = col("news_id").isNull() & text.isNotNull() & _is_header(text)
    # Wrapping in explode() parses each record only once, regardless of how many filters reference its fields.
    parsed_df = records.filter(~is_header).select(
        "news_id", explode(array(_parse_record(text, _STRING_FIELDS, max_fields)))
    )
    fields_df = parsed_df.select(
        "news_id",
        *(_unescape(col("col")[name]).alias(name) for name in ARTICLE_SCHEMA.names[1:]),
    )
    trimmed_df = fields_df.select(
        *(trim_to_null(name).alias(name) for name in ARTICLE_SCHEMA.names)
    )
    return trimmed_df.select(
        *(
            parse_as_type(col(field.name), field.dataType).alias(field.name)
            for field in ARTICLE_SCHEMA
        )
    )


def write_landing_files(records: DataFrame, folder: str) -> None:
    """Write ``record_id, file_name, record_text`` rows to a new directory, one gzip file of any size per name.

    The header is written first, followed by the remaining records ordered by ``record_id``.
    """
    text = col("record_text")
    (
        records.repartition("file_name")
        .sortWithinPartitions("file_name", ~_is_header(text), "record_id")
        # Readers skip empty lines, so a record with a single empty field must be quoted.
        .select("file_name", when(text == "", '""').otherwise(text))
        .write.partitionBy("file_name")
        .option("zlib.compress.level", "BEST_SPEED")
        .text(folder, compression="gzip", lineSep=LANDING_LINE_SEPARATOR)
    )


def find_schema_violations(
    records: DataFrame, max_fields: int = MAX_FIELDS
) -> DataFrame:
    """Validate ``record_id, file_name, record_text`` rows against the article schema.

    Returns one row per violation, with ``column_name``, ``raw_value`` and ``problem`` (``bad_number`` or
    ``bad_time``). For a record with too few or too many fields, these are ``*``, the count and ``field_count``.
    """
    text = col("record_text")
    non_string_fields = [
        field for field in ARTICLE_SCHEMA if not isinstance(field.dataType, StringType)
    ]
    # The parser copies non-empty records with the wrong field count into this corrupt record column.
    fields = [*_STRING_FIELDS, StructField("misshapen", StringType())]
    parsed = _parse_record(
        text, fields, max_fields, columnNameOfCorruptRecord="misshapen"
    )
    corrupt_record = when(text == "", text).otherwise(col("fields.misshapen"))
    delimiters = regexp_replace(corrupt_record, r'"[^"]*"|[^",]+', "")
    values_df = (
        records.filter(~_is_header(text))
        .select("record_id", "file_name", text, parsed.alias("fields"))
        .select(
            "record_id",
            "file_name",
            (length(delimiters) + 1).cast("string").alias("field_count"),
            *(
                trim_to_null(_unescape(col("fields")[field.name])).alias(field.name)
                for field in non_string_fields
            ),
        )
    )
    violations = [_violation_struct("*", "field_count", col("field_count"))]
    for field in non_string_fields:
        value = col(field.name)
        kind = (
            "bad_time" if isinstance(field.dataType, TimestampNTZType) else "bad_number"
        )
        violations.append(
            _violation_struct(
                field.name,
                kind,
                when(parse_as_type(value, field.dataType).isNull(), value),
            )
        )
    return values_df.select(
        "record_id", "file_name", inline(array(*violations))
    ).dropna(subset="raw_value")


def _violation_struct(column_name: str, kind: str, raw_value: Column) -> Column:
    return struct(
        lit(column_name).alias("column_name"),
        lit(kind).alias("problem"),
        raw_value.alias("raw_value"),
    )
