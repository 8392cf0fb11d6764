"""Read and write delimited text files. See ``deliveries`` for how file dates are derived."""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.functions.parsing import full_match_expr
from snapledger.functions.sql import exprs_to_columns, literal, quoted
from snapledger.functions.text import strip_carriage_return
from snapledger.functions.times import date_tag_expr
from snapledger.layout import Layout
from snapledger.sources.deliveries import Deliveries
from snapledger.sources.files import Folder

ROWS_PER_EXPORT_FILE = 1_000_000

_EXPORT_DATE = (
    "CAST(replace(element_at(split(_metadata.file_path, '/'), -2), '_', '-') AS DATE)"
)
# Spark's CSV source can skip or write a header but cannot disable quoting. Lines never contain LF,
# so using LF for every special character passes whole lines through as a single column.
_RAW_LINE_CSV_OPTIONS = {
    "header": True,
    "sep": "\n\n",
    "quote": "\n",
    "escape": "\n",
    "comment": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "quoteAll": True,
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    files: Deliveries,
    schema: StructType,
    delimiter: str = "|",
    *,
    line_end: str | None = None,
    quoting: bool = False,
) -> DataFrame:
    """Read files with headers into ``file_date``, ``file_path`` and the schema's columns, mapped by position.

    Lines with only spaces and control characters are skipped, and each file's first remaining line is
    its header. Empty, missing and unparseable fields become null, and all extra fields are dropped.
    Without ``quoting``, the delimiter is the only special character. Without ``line_end``, a line ends
    at LF, CR or CRLF.
    """
    if quoting:
        return files.read("csv", schema, sep=delimiter, header=True, lineSep=line_end)
    field_exprs = (
        f"try_cast(nullif(get(_fields, {i}), '') AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for i, field in enumerate(schema)
    )
    return (
        files.read("csv", "line STRING", lineSep=line_end, **_RAW_LINE_CSV_OPTIONS)
        .selectExpr(
            "*",
            f"split(line, {literal(re.escape(delimiter))}, {len(schema) + 1}) AS _fields",
        )
        .selectExpr("file_date", "file_path", *field_exprs)
    )


def read_records(
    files: Deliveries, delimiter: str = "\n", encoding: str = "UTF-8"
) -> DataFrame:
    """Read non-empty records from headerless files as ``delivery_date`` and ``line_text``."""
    if delimiter.encode(encoding) != delimiter.encode():
        raise ValueError(f"files in {encoding} cannot be split at {delimiter!r}")
    text_expr = "value"
    if codecs.lookup(encoding).name != "utf-8":
        text_expr = f"decode(CAST(value AS BINARY), {literal(encoding)})"
    records_df = files.read("text", "value STRING", lineSep=delimiter).filter(
        "value <> ''"
    )
    return records_df.selectExpr(
        "file_date AS delivery_date", f"{text_expr} AS line_text"
    )


def file_key(file_name: str) -> str:
    """Build an expression that hashes an arbitrary file name into a path-safe partition value."""
    return f"md5({file_name})"


def file_key_from_path(path: str) -> str:
    return f"substr(substring_index({path}, '/file=', -1), 1, 32)"


def lay_out_snapshot_lines(lines: DataFrame, folder: str, header: str) -> None:
    """Write a table of numbered lines back out as UTF-8 files with LF line endings.

    No shuffle is needed: each task writes its rows of a source file to a part file with its own header.
    """
    # The reader skips a tab-only line as blank. Append an empty field to preserve the record.
    looks_blank = full_match_expr("body", " *[\\x00-\\x1f][\\x00-\\x20]*")
    lines.selectExpr(
        f"{date_tag_expr('file_date')} AS day",
        f"{file_key('file_name')} AS file",
        f"coalesce(nullif(IF(line_no <> 1, {strip_carriage_return('line_text')}, ''), ''), ' ') AS body",
    ).selectExpr(
        "day", "file", f"IF({looks_blank}, concat(body, '|'), body) AS {quoted(header)}"
    ).write.partitionBy(
        "day", "file"
    ).options(
        lineSep="\n", **_RAW_LINE_CSV_OPTIONS
    ).csv(
        folder
    )


def write_numbered_lines(lines: DataFrame, folder: str) -> None:
    """Write a table of lines as UTF-8 files, prefixing each line with its ID and line number.

    This preserves headers and delivery order, which are otherwise lost when a file is split into parts.
    """
    lines.selectExpr(
        f"{date_tag_expr('file_date')} AS day",
        f"{file_key('file_name')} AS file",
        "concat_ws(' ', line_id, line_no, line_text)",
    ).write.partitionBy("day", "file").text(folder, lineSep="\n")


def read_numbered_lines(files: Deliveries) -> DataFrame:
    """Read the output of :func:`write_numbered_lines`. ``file_name`` holds the hashed file key."""
    return (
        files.read("text", "value STRING", lineSep="\n")
        .selectExpr("*", "split(value, ' ', 3) AS parts")
        .selectExpr(
            "CAST(parts[0] AS BIGINT) AS line_id",
            "file_date",
            f"{file_key_from_path('file_path')} AS file_name",
            "CAST(parts[1] AS INT) AS line_no",
            "parts[2] AS line_text",
        )
    )


def write_records(lines: DataFrame, folder: str, delimiter: str = "\n") -> None:
    """Write ``line_text`` as headerless UTF-8 files, partitioned by delivery date."""
    # Readers strip a byte order mark from the start of a file. Prepend an empty record to preserve it.
    bom_guard = f"IF(startswith(line_text, '\\ufeff'), {literal(delimiter)}, '')"
    lines.selectExpr(
        f"{date_tag_expr('delivery_date')} AS day", f"concat({bom_guard}, line_text)"
    ).write.partitionBy("day").text(folder, lineSep=delimiter)


def audit_lines(lines: DataFrame, layout: Layout, delimiter: str = "|") -> DataFrame:
    """Check each file's header and count the lines a positional read would silently repair or drop."""
    num_columns = len(layout.columns)
    expected_header = literal(delimiter.join(layout.columns))
    key_fields = (f"get(fields, {layout.columns.index(key)})" for key in layout.keys)
    has_missing_key = " OR ".join(f"coalesce({field}, '') = ''" for field in key_fields)
    return (
        lines.selectExpr("*", f"{strip_carriage_return('line_text')} AS text")
        .selectExpr(
            "*",
            "line_no <> 1 AND trim(text) <> '' AS is_data",
            f"split(text, {literal(re.escape(delimiter))}, {num_columns + 1}) AS fields",
        )
        .groupBy("file_date", "file_name")
        .agg(
            *exprs_to_columns(
                f"bool_or(line_no = 1 AND text = {expected_header}) AS header_ok",
                "count_if(is_data) AS data_lines",
                "count_if(line_no <> 1 AND NOT is_data) AS blank_lines",
                f"count_if(is_data AND size(fields) < {num_columns}) AS short_lines",
                f"count_if(is_data AND size(fields) > {num_columns}) AS long_lines",
                f"count_if(is_data AND ({has_missing_key})) AS keyless_lines",
            )
        )
    )


def export_delimited(
    df: DataFrame,
    date_column: str,
    dates: Sequence[date],
    folder: str,
    delimiter: str = "|",
) -> None:
    """Write lossless, fully quoted files to one ``yyyy_MM_dd`` folder per date.

    Values may contain line breaks, so the files are not splittable and their row count is capped.
    """
    value_columns = [quoted(name) for name in df.columns if name != date_column]
    df.selectExpr(
        f"{date_tag_expr(date_column)} AS day", *value_columns
    ).write.partitionBy("day").options(
        sep=delimiter, maxRecordsPerFile=ROWS_PER_EXPORT_FILE, **_LOSSLESS_CSV_OPTIONS
    ).csv(
        folder
    )
    export_folder = Folder(df.sparkSession, folder)
    for name in export_folder.names():
        export_folder.move(name, f"{export_folder.path}/{name.removeprefix('day=')}")
    for day in dates:
        export_folder.make(day.isoformat().replace("-", "_"))


def read_export(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    date_column: str,
    delimiter: str = "|",
) -> DataFrame:
    """Read the output of :func:`export_delimited`. Values round-trip, except that empty strings become null."""
    reader = spark.read.schema(schema).options(
        sep=delimiter, recursiveFileLookup=True, **_LOSSLESS_CSV_OPTIONS
    )
    return reader.csv(folder).selectExpr(f"{_EXPORT_DATE} AS {date_column}", "*")
