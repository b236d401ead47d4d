"""Parse CSV lines into the four string columns used by the ranking.

Input DataFrames have ``file_name``, ``line_no`` and ``line`` columns. The first non-blank record
in each file is its header, and fields are resolved by header name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.functions.csv_fields import BACKSLASH_QUOTES, DOUBLED_QUOTES, Dialect
from forumlex.functions.text import empty_as_null, has_content
from forumlex.plans.barrier import with_columns_once
from forumlex.plans.joins import lookup_join
from forumlex.plans.top_k import first_per_group
from forumlex.plans.windows import with_group_totals, with_prefix_sum
from forumlex.schema import INPUT_COLUMNS
from forumlex.sources.csv_files import WIDE_LINE_OPTIONS
from forumlex.sources.scratch import materialize

# Count quotes in slices of this many lines so that no task has to process an entire file.
LINES_PER_SLICE = 16_384


def parse_line_records(lines: DataFrame) -> DataFrame:
    """Parse one record per line, with backslash-escaped quotes.

    Lines that are not ``well_formed`` are retained with all values set to null.
    """
    records = parse_records(lines, BACKSLASH_QUOTES).filter("is_data")
    return records.select("file_name", "line_no", "well_formed", *INPUT_COLUMNS)


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines, including headers, that :func:`parse_line_records` cannot parse."""
    return lines.filter(~BACKSLASH_QUOTES.is_well_formed(F.col("line")))


def parse_multiline_records(
    lines: DataFrame, lines_per_slice: int = LINES_PER_SLICE
) -> DataFrame:
    """Parse records whose quoted fields may span lines, with quotes escaped by doubling.

    ``line_no`` is the record's first line and ``line_count`` is the number of lines it spans.
    """
    assembled = materialize(_assemble_records(lines, lines_per_slice), "records")
    records = parse_records(assembled, DOUBLED_QUOTES).filter("is_data")
    return records.select(
        "file_name", "line_no", "line_count", "well_formed", *INPUT_COLUMNS
    )


def parse_lenient_records(lines: DataFrame) -> DataFrame:
    """Parse one record per line on a best-effort basis with Spark's permissive CSV parser."""
    headers = materialize(_extract_headers(lines, F.col("line")), "headers")
    max_delimiters = (
        headers.agg(F.max(F.regexp_count("header", F.lit(",")))).first()[0] or 0
    )
    names = [f"field_{index}" for index in range(max_delimiters + 1)]

    def split_fields(line: Column) -> Column:
        parsed = F.from_csv(
            line, ", ".join(f"{name} string" for name in names), WIDE_LINE_OPTIONS
        )
        return F.transform(
            F.array(parsed), lambda row: F.array(*(row[name] for name in names))
        )[0]

    parsed_headers = headers.withColumn("header", split_fields(F.col("header")))
    records = lookup_join(lines, parsed_headers, ["file_name"]).filter(_is_data())
    with_fields = records.withColumn("fields", split_fields(F.col("line")))
    with_values = with_columns_once(
        with_fields, {name: _field(name) for name in INPUT_COLUMNS}
    )
    return with_values.select("file_name", "line_no", *INPUT_COLUMNS)


def parse_records(records: DataFrame, dialect: Dialect) -> DataFrame:
    """Split every ``line``, including blank lines and headers, and extract values by header name.

    Adds the file's ``header`` names, the line's ``fields`` (each null if malformed), the flags
    ``is_data`` and ``well_formed``, and the four string columns.
    """
    names = F.transform(dialect.split(F.col("line")), dialect.unquote)
    parsed = lookup_join(
        records, _extract_headers(records, names), ["file_name"], "left"
    ).withColumns({"is_data": _is_data(), "fields": dialect.split(F.col("line"))})
    values = {
        name: empty_as_null(dialect.unquote(_field(name))) for name in INPUT_COLUMNS
    }
    return with_columns_once(parsed, {"well_formed": F.isnotnull("fields"), **values})


def _extract_headers(records: DataFrame, header: Column) -> DataFrame:
    """Return one row per file, with ``header`` evaluated on its first non-blank record."""
    first = first_per_group(
        records.filter(has_content(F.col("line"))), ["file_name"], ["line_no"]
    )
    return first.select(
        "file_name", F.col("line_no").alias("header_line"), header.alias("header")
    )


def _is_data() -> Column:
    return has_content(F.col("line")) & (F.col("line_no") > F.col("header_line"))


def _field(name: str) -> Column:
    return F.get("fields", (F.array_position("header", name) - 1).cast("int"))


def _assemble_records(lines: DataFrame, lines_per_slice: int) -> DataFrame:
    """Return one row per record, with its full text in ``line``.

    Only a line with an odd number of quotes opens or closes a multiline record. A prefix count of
    those lines therefore determines which multiline record, if any, each line belongs to.
    """
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    annotated = with_prefix_sum(
        lines.withColumn("odd", quote_count % 2),
        ["file_name"],
        order="line_no",
        value="odd",
        slice_of=F.floor(F.col("line_no") / lines_per_slice),
    ).withColumns(
        {
            "starts_inside": F.col("sum_before") % 2 == 1,
            "ends_inside": (F.col("sum_before") + F.col("odd")) % 2 == 1,
            "record": F.shiftright("sum_before", 1),
        }
    )
    is_multiline = F.col("starts_inside") | F.col("ends_inside")
    single_line_records = annotated.filter(~is_multiline).select(
        "file_name", "line_no", "line"
    )
    multiline_records = _merge_multiline_parts(annotated.filter(is_multiline))
    return multiline_records.unionByName(
        single_line_records.withColumn("line_count", F.lit(1))
    )


def _merge_multiline_parts(parts: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record.

    An unmatched quote can turn much of a file into one record, so each line is validated
    separately with its quotes balanced, and only well-formed records are concatenated. Other
    records keep just their first line, which is itself malformed.
    """
    opening_quote, closing_quote = (
        F.when(F.col(flag), '"').otherwise("")
        for flag in ("starts_inside", "ends_inside")
    )
    is_well_formed = DOUBLED_QUOTES.is_well_formed(
        F.concat(opening_quote, "line", closing_quote)
    )
    with_totals = with_group_totals(
        parts,
        ["file_name", "record"],
        spread_by="line_no",
        line_count=F.lit(1),
        odd_lines="odd",
        faults=(~is_well_formed).cast("int"),
    )
    is_valid_record = (F.col("faults") == 0) & (F.col("odd_lines") == 2)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return (
        with_totals.filter(is_valid_record | ~F.col("starts_inside"))
        .groupBy("record", "file_name", "line_count")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines, "\n").alias("line"),
        )
        .drop("record")
    )
