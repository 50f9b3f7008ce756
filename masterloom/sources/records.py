"""Reassemble multiline CSV records whose quoted fields contain line breaks.

The result matches a sequential parser: a line either starts a well-formed record with the header's
field count, spanning any number of lines, or it is left as is and parsing resumes on the next line.
To avoid a sequential scan, each line containing a quote is classified for both parser states,
outside and inside a quoted field, and only this small amount of metadata is sorted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masterloom.functions.records import (
    count_separators,
    has_unclosed_quote,
    is_complete_record,
)
from masterloom.operators.joins import attach
from masterloom.operators.ordering import forward_fill, number_rows
from masterloom.sources.sheets import SheetLayout, read_headers
from masterloom.workspace import stage

_FILE_KEYS = ["file_name"]

# Groups consecutive lines into buckets that are processed together.
_LINE_BUCKET_EXPR = "line_no DIV 1024"


def assemble_records(lines_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Merge each multiline record into its first line, passing all other lines through.

    The input ``line_text`` excludes the LF but includes any preceding CR. The CR is preserved
    inside a field and stripped at the end of a record.
    """
    stripped_df = _strip_line_ending(lines_df)
    boundaries_df = stage(
        _filter_boundary_candidates(
            _classify_lines(stripped_df.filter(F.col("line_no") > layout.header_line))
        )
    ).rows
    if boundaries_df.filter("opens").isEmpty():
        return stripped_df

    header_widths_df = read_headers(stripped_df, layout).select("file_name", "width")
    spans_df = attach(
        _find_closed_spans(boundaries_df),
        header_widths_df,
        ["file_name", "width"],
        "semi",
    )
    span_lines_df = _drop_overlapping_spans(stage(spans_df).rows).selectExpr(
        "file_name", "start", "explode(sequence(start, end)) AS line_no"
    )
    tagged_df = _with_record_start(lines_df, span_lines_df)
    multiline_df = (
        tagged_df.filter("start IS NOT NULL")
        .groupBy("file_name", "start")
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "line_text"))).alias(
                "parts"
            )
        )
        .select("file_name", "start", F.array_join("parts.line_text", "\n"))
    )
    single_line_df = tagged_df.filter("start IS NULL").select(
        "file_name", "line_no", "line_text"
    )
    return _strip_line_ending(single_line_df.union(stage(multiline_df).rows))


def _with_record_start(lines_df: DataFrame, span_lines_df: DataFrame) -> DataFrame:
    """Add ``start`` to the lines in a span. One lookup row per bucket repeats file names less."""
    join_keys = [*_FILE_KEYS, "stretch"]
    bucket = F.expr(_LINE_BUCKET_EXPR)
    start_by_line = F.map_from_entries(F.collect_list(F.struct("line_no", "start")))
    lookup_df = (
        span_lines_df.withColumn("stretch", bucket)
        .groupBy(*join_keys)
        .agg(start_by_line.alias("starts"))
    )
    joined_df = attach(lines_df.withColumn("stretch", bucket), lookup_df, join_keys)
    return joined_df.select(
        *lines_df.columns, F.try_element_at("starts", "line_no").alias("start")
    )


def _strip_line_ending(lines_df: DataFrame) -> DataFrame:
    text = F.col("line_text")
    # Slice as binary to avoid the cost of counting characters.
    without_last_byte = F.substring(
        text.cast("binary"), 1, F.octet_length(text) - 1
    ).cast("string")
    stripped_text = F.when(text.endswith("\r"), without_last_byte).otherwise(text)
    return lines_df.withColumn("line_text", stripped_text)


def _classify_lines(lines_df: DataFrame) -> DataFrame:
    """Flag whether a line ``opens`` a quoted field or, if inside one, ``continues`` or ``closes``."""
    text = F.col("line_text")
    in_quote_text = F.concat(F.lit('"'), text)
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    is_odd = F.col("is_odd")
    flags = {
        "opens": is_odd & has_unclosed_quote(text),
        "continues": ~is_odd & has_unclosed_quote(in_quote_text),
        "closes": is_odd & is_complete_record(in_quote_text),
    }
    quoted_df = lines_df.filter(text.contains('"')).withColumn(
        "is_odd", quote_count % 2 == 1
    )
    return quoted_df.withColumns(flags).select(
        "file_name",
        "line_no",
        *flags,
        F.when(F.col("opens"), count_separators(text)).alias("separators_outside"),
        F.when(F.expr("continues OR closes"), count_separators(in_quote_text)).alias(
            "separators"
        ),
    )


def _filter_boundary_candidates(classified_df: DataFrame) -> DataFrame:
    """Drop lines that do not open a quoted field and are known to be outside one."""
    bucket_window = Window.partitionBy(F.expr(_LINE_BUCKET_EXPR), *_FILE_KEYS).orderBy(
        "line_no"
    )
    may_be_inside = F.lag(F.expr("opens OR continues"), default=True).over(
        bucket_window
    )
    return (
        classified_df.withColumn("inside", may_be_inside)
        .filter("opens OR inside")
        .drop("inside")
    )


def _find_closed_spans(boundaries_df: DataFrame) -> DataFrame:
    """Return the ``start``, ``end`` and ``width`` of each candidate multiline record.

    A span runs from an opening line to the next non-continuation line, and is a record if that line
    closes it. An opening line has an odd number of quotes and is never a continuation, so spans can
    overlap only at their endpoints.
    """
    # A non-continuation line appears twice: it ends the previous span, then starts the next.
    starts_df = boundaries_df.filter("NOT continues").selectExpr(
        "file_name",
        "line_no",
        "line_no AS start",
        "opens",
        "separators_outside AS separators",
    )
    bodies_df = boundaries_df.select("file_name", "line_no", "closes", "separators")
    combined_df = bodies_df.unionByName(starts_df, allowMissingColumns=True)
    return (
        forward_fill(combined_df, _FILE_KEYS, ["line_no", "opens"], "start")
        .groupBy("file_name", "start")
        .agg(
            F.max("line_no").alias("end"),
            (F.sum("separators") + 1).cast("int").alias("width"),
            (F.bool_or("opens") & F.bool_or("closes")).alias("is_record"),
        )
        .filter("is_record")
        .drop("is_record")
    )


def _drop_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Keep every other span in a chain, since a line that ends a record cannot start another."""
    ends_df = spans_df.selectExpr("file_name", "end AS start", "true AS follows")
    chained_df = spans_df.join(ends_df, ["file_name", "start"], "left")
    if chained_df.filter("follows").isEmpty():
        return spans_df
    numbered_df = number_rows(chained_df, _FILE_KEYS, ["start"], "nth")
    chain_heads_df = numbered_df.withColumn("head", F.expr("IF(follows, NULL, nth)"))
    return forward_fill(chain_heads_df, _FILE_KEYS, ["start"], "head").filter(
        "(nth - head) % 2 = 0"
    )
