"""Read and write CSV files, and parse CSV landing files stored in a binary column."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    from_csv,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tabulark.functions.coding import first_matching_case
from tabulark.functions.columns import column
from tabulark.functions.parsing import parse_as
from tabulark.runtime import TooManyRowsError, collect_bounded
from tabulark.sources.landing import decode_file_text
from tabulark.sources.tables import SchemaError

CSV_FILE_PATTERN = r"[^/]*\.csv"
LATIN_1 = "ISO-8859-1"

# A field may start with a quoted section in which commas are literal. Line breaks are literal
# only if the closing quote ends the field, so an unmatched quote corrupts only its own line.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|"(?:[^"\n]++|"")*+"'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = f"(?:{_QUOTED_PATTERN})?+{_UNQUOTED_PATTERN}"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PATTERN}|(?!")){_UNQUOTED_PATTERN},)*+(?!{_QUOTED_PATTERN})"'
)
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_CORRUPT_RECORD_COLUMN = "_misshapen"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    encoding: str = "UTF-8",
    multi_line: bool = False,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read CSV files that escape quotes by doubling, inferring the schema from all rows if omitted.

    ``multi_line`` allows line breaks in fields, but limits parallelism to one task per file. With
    ``keep_empty_text``, quoted empty fields are empty strings and only unquoted ones are null.
    """
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        header=header,
        encoding=encoding,
        multiLine=multi_line,
        escape='"',
        nullValue="\0" if keep_empty_text else "",
        mode="FAILFAST",
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new directory, without trimming whitespace."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def split_csv_records(
    files: DataFrame, header: bool = True, encoding: str = "UTF-8"
) -> DataFrame:
    """Split landing files into one (``file_path``, ``record``) row per non-empty CSV record.

    Splitting is much cheaper than parsing, so records are repartitioned before parsing to
    prevent skew from large files.
    """
    records = array_remove(
        regexp_extract_all(decode_file_text(encoding), lit(_RECORD_PATTERN)), ""
    )
    numbered = files.select(
        "file_path", posexplode(records).alias("position", "record")
    )
    data_records = numbered.filter(col("position") >= int(header))
    return data_records.repartition("file_path", "position").drop("position")


def read_csv_header(files: DataFrame, encoding: str = "UTF-8") -> list[str]:
    """Return the header shared by all landing files, or an empty list if all files are empty."""
    first_record = regexp_extract(
        decode_file_text(encoding), rf"\A(?:\r?\n)*+{_RECORD_PATTERN}", 1
    )
    raw_headers = (
        files.select(first_record.alias("record"))
        .distinct()
        .filter(col("record") != "")
    )
    fields = regexp_extract_all(concat("record", lit(",")), lit(f"({_FIELD_PATTERN}),"))
    try:
        headers = collect_bounded(
            raw_headers.select(transform(fields, _unquote)).distinct(), 1, ""
        )
    except TooManyRowsError:
        raise SchemaError("The delivered files start with different headers.") from None
    return headers[0][0] if headers else []


def parse_csv_fields(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse each record into a ``fields`` struct of strings. Empty fields become null."""
    schema = StructType(
        [
            StructField(name, StringType())
            for name in [*field_names, _CORRUPT_RECORD_COLUMN]
        ]
    )
    options = {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    return records.withColumn("fields", from_csv("record", schema.toDDL(), options))


def malformed_record_checks() -> dict[str, Column]:
    """Return conditions that flag structural errors in the output of :func:`parse_csv_fields`."""
    return {
        "unclosed quote": col("record").contains('"')
        & col("record").rlike(_UNCLOSED_QUOTE_PATTERN),
        "wrong number of fields": column("fields")[_CORRUPT_RECORD_COLUMN].isNotNull(),
    }


def parse_csv(
    records: DataFrame, schema: str, required: Collection[str] = ()
) -> DataFrame:
    """Parse records into typed columns, with each record's first validation error in ``problem``.

    A record is valid if it has exactly the declared fields, all ``required`` fields have a value,
    and every non-empty field parses strictly as its declared type.
    """
    declared_schema = StructType.fromDDL(schema)
    fields = column("fields")
    typed_columns = {
        field.name: parse_as(fields[field.name], field.dataType.simpleString())
        for field in declared_schema
    }
    checks = malformed_record_checks()
    for name in declared_schema.names:
        if name in required:
            checks[f"missing {name}"] = fields[name].isNull()
        checks[f"unreadable {name}"] = fields[name].isNotNull() & column(name).isNull()
    parsed = parse_csv_fields(records, declared_schema.names).withColumns(typed_columns)
    return parsed.withColumn("problem", first_matching_case(checks)).drop("fields")


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(r'(?s)\A".*"\z'), unquoted).otherwise(field)
