"""Older landed files stored line by line, each with its own layout.

Older files differ from each other: delimiter (comma, semicolon, pipe, tab),
header or not, column order, extra columns, a byte-order mark, carriage
returns, quoted fields, short and long rows.  Their lines are kept as
``(file_id, line_no, line)`` and the manifest (``landed_files``) gives each
file's delimiter, header flag and, for headerless files, a JSON map from
column name to 1-based position.

Every line is split by its own file's delimiter inside Spark (a quote-aware
split), and each file's layout is resolved once into a small per-file table
that is joined back to its lines.  No file is ever handled by one task as a
whole, so a huge file is split across tasks like any other input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quesito.spec import WANTED_COLUMNS
from quesito.storage import count_at_most

BOM = "\ufeff"
# A field with the delimiter before it (%s): quoted from delimiter to delimiter, or else
# everything up to the next delimiter.  Possessive, so each line is read once from left to right.
FIELD = r'(?s)%s("[^"]*+(?:""[^"]*+)*+"(?=%s|\z)|(?:(?!%s).)*+)'


def header_flag(has_header: str | Column = "has_header") -> Column:
    """True when the typed flag, trimmed and lower-cased, is 'true' or empty, or is NULL."""
    v = F.lower(F.trim(F.col(has_header) if isinstance(has_header, str) else has_header))
    return v.isNull() | v.isin("true", "")


def delimiter(sep: str | Column = "delimiter") -> Column:
    """The file's delimiter; NULL means a comma.  A tab stays a tab."""
    return F.coalesce(F.col(sep) if isinstance(sep, str) else sep, F.lit(","))


def clean_line(line: str | Column = "line") -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(F.col(line) if isinstance(line, str) else line, "\r$", "")


# Regular-expression metacharacters: a one-character delimiter among them is escaped.
REGEX_META = list(".$|()[]{}^?*+\\")


def _plain_pattern(sep: Column) -> Column:
    """A split pattern matching ``sep`` literally.

    A single character (escaped when it is a metacharacter) lets Java's
    ``String.split`` skip the regular-expression engine entirely.
    """
    return (
        F.when((F.length(sep) == 1) & sep.isin(*REGEX_META), F.concat(F.lit("\\"), sep))
        .when(F.length(sep) == 1, sep)
        .otherwise(F.concat(F.lit("\\Q"), sep, F.lit("\\E")))
    )


def split_fields(line: Column, sep: Column) -> Column:
    """Fields of a delimited line, honouring double-quote quoting.

    Lines without a double quote (nearly all) are split on the plain
    delimiter.  A field is quoted if a quote opens it and another closes it
    before the next delimiter or the line's end: these quotes are removed and
    doubled quotes inside become one.  Any other quote is plain text.  Empty fields stay empty strings (see ``field_value``).
    """
    plain = F.split(line, _plain_pattern(sep), -1)
    literal = F.concat(F.lit("\\Q"), sep, F.lit("\\E"))
    pattern = F.format_string(FIELD, literal, literal, literal)

    def unquote(x: Column) -> Column:
        inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
        return F.when((F.length(x) > 1) & x.startswith('"') & x.endswith('"'), inner).otherwise(x)

    quoted = F.transform(F.regexp_extract_all(F.concat(sep, line), pattern, F.lit(1)), unquote)
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(plain)


def field_value(fields: Column, position: Column) -> Column:
    """The field at a 1-based position; NULL when the position is missing, out of range or the field empty."""
    value = F.when(position >= 1, F.try_element_at(fields, position))
    return F.when(value != "", value)


def file_layouts(files: DataFrame) -> DataFrame:
    """Per file: file_id, source_file, sep, header, and the parsed position map.

    An index map that is not a JSON object of integers parses to NULL.
    """
    return files.select(
        "file_id",
        "source_file",
        delimiter().alias("sep"),
        header_flag().alias("header"),
        # Strict JSON: single-quoted keys or values make the whole map invalid.
        F.from_json(F.col("index_map"), "map<string,int>", {"allowSingleQuotes": "false"})
        .alias("positions"),
    )


def first_line_text(line: str | Column = "line") -> Column:
    """Line 1 without a trailing carriage return or a leading byte-order mark."""
    return F.regexp_replace(clean_line(line), f"^{BOM}", "")


def file_table(lines: DataFrame, files: DataFrame, wanted: Sequence[str] = WANTED_COLUMNS) -> DataFrame:
    """One row per landed file: layout, and ``pos`` = where each wanted column sits.

    Header files map a wanted column to the first header field equal to its
    name (case-sensitive); headerless files use their position map (NULL when
    the map is invalid).  ``head_fields`` is the number of fields of a header
    file's header line.  Only the first line of each file is read here.
    """
    layouts = file_layouts(files)
    firsts = lines.filter(F.col("line_no") == 1).select("file_id", first_line_text().alias("head"))
    with_head = layouts.join(firsts, "file_id", "left").withColumn(
        "head_fields", split_fields(F.col("head"), F.col("sep"))
    )
    entries = F.array(*[
        F.struct(F.lit(name).alias("k"), F.array_position(F.col("head_fields"), name).cast("int").alias("v"))
        for name in wanted
    ])
    header_map = F.map_from_entries(F.filter(entries, lambda e: e["v"] > 0))
    return with_head.select(
        "file_id", "source_file", "sep", "header", "positions",
        F.when(F.col("header"), header_map).otherwise(F.col("positions")).alias("pos"),
        F.when(F.col("header"), F.size("head_fields")).alias("head_n"),
    )


def split_lines(lines: DataFrame, files: DataFrame, table: DataFrame, max_broadcast_files: int = 100_000) -> DataFrame:
    """Every line joined with its file's row of ``table``, with a cleaned text and its fields.

    ``table`` needs ``sep`` and ``header``.  Adds its columns, ``text`` (line without CR, and without a
    BOM on line 1), ``blank``, ``is_head`` (line 1 of a header file) and
    ``fields``.  The file table has at most one row per manifest row, so it is
    broadcast when the manifest is proven small; otherwise it is shuffle-joined.
    """
    if count_at_most(files, max_broadcast_files) is not None:
        table = F.broadcast(table)
    joined = lines.join(table, "file_id")
    text = F.when(F.col("line_no") == 1, first_line_text("line")).otherwise(clean_line("line"))
    return (
        joined.withColumn("text", text)
        .withColumn("blank", F.col("text") == "")
        .withColumn("is_head", F.col("header") & (F.col("line_no") == 1))
        .withColumn("fields", split_fields(F.col("text"), F.col("sep")))
    )


def parse_lines(lines: DataFrame, files: DataFrame, wanted: Sequence[str] = WANTED_COLUMNS,
                max_broadcast_files: int = 100_000) -> DataFrame:
    """One row per data line with the wanted source columns as strings.

    Header files map columns by their header's names, headerless files by
    their position map; a headerless file whose map is invalid or empty yields
    no rows.  Blank lines and header lines yield nothing.  Missing, short or
    unmapped fields are NULL; extra fields are ignored.  Output: file_id,
    line_no, source_file, then the wanted columns.
    """
    split = split_lines(lines, files, file_table(lines, files, wanted), max_broadcast_files)
    data = split.filter(
        ~F.col("blank") & ~F.col("is_head") & (F.col("header") | (F.size(F.col("positions")) > 0))
    )
    return data.select(
        "file_id", "line_no", "source_file",
        *[field_value(F.col("fields"), F.col("pos").getItem(n)).alias(n) for n in wanted],
    )


def shape_report(lines: DataFrame, files: DataFrame, max_broadcast_files: int = 100_000) -> DataFrame:
    """Per file: how a permissive reader sees its lines.

    expected_fields is the header's field count in header files, otherwise the
    most frequent field count among non-blank lines (ties to the larger).
    data_lines excludes blank lines and the header; short_lines and long_lines
    are data lines with fewer or more fields than expected.

    Lines are first reduced to a histogram of (file, field count, kind) with
    map-side partial counts; everything else is computed on that histogram,
    whose size does not grow with the number of lines.
    """
    split = split_lines(lines, files, file_layouts(files), max_broadcast_files)
    hist = split.groupBy(
        "file_id", "header", F.size("fields").alias("n"), F.col("blank"), F.col("is_head")
    ).agg(F.count("*").alias("c"))
    same_width, file = Window.partitionBy("file_id", "n"), Window.partitionBy("file_id")
    per_kind = (
        hist.withColumn("width_c", F.sum(F.when(~F.col("blank"), F.col("c"))).over(same_width))
        .withColumn("mode_n", F.max(F.when(F.col("width_c").isNotNull(), F.struct("width_c", "n"))).over(file)["n"])
        .withColumn("head_n", F.max(F.when(F.col("is_head"), F.col("n"))).over(file))
        .withColumn("expected", F.when(F.col("header"), F.col("head_n")).otherwise(F.col("mode_n")))
        .withColumn("is_data", ~F.col("blank") & ~F.col("is_head"))
    )

    def lines_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("c"))), F.lit(0)).cast("bigint")

    return per_kind.groupBy("file_id").agg(
        F.max("header").alias("header"),
        F.max("expected").cast("int").alias("expected_fields"),
        lines_where(F.col("is_data")).alias("data_lines"),
        lines_where(F.col("blank")).alias("blank_lines"),
        lines_where(F.col("is_data") & (F.col("n") < F.col("expected"))).alias("short_lines"),
        lines_where(F.col("is_data") & (F.col("n") > F.col("expected"))).alias("long_lines"),
    )


def missing_columns(lines: DataFrame, files: DataFrame, wanted: Sequence[str] = WANTED_COLUMNS) -> DataFrame:
    """Per file with lines: each wanted column found neither in its header nor its position map."""
    table = file_table(lines, files, wanted).join(lines.select("file_id").distinct(), "file_id", "left_semi")
    present = F.coalesce(F.map_contains_key(F.col("pos"), F.col("column_name")), F.lit(False))
    return (
        table.select("file_id", "source_file", "pos",
                     F.explode(F.array(*[F.lit(n) for n in wanted])).alias("column_name"))
        .filter(~present)
        .select("file_id", "source_file", "column_name")
    )
