"""Read CSV records from disk in parallel, by file split.

Files are read line by line. A multiline quoted field starts and ends on lines with an odd number of quotes, so a
running count of those lines, first within each split and then across the file, assigns every line to its record.
Only the lines of multiline records are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from cytotally.functions.csv_text import (
    closes_quoted_field,
    has_odd_quotes,
    opens_quoted_field,
)
from cytotally.functions.expressions import UNBOUNDED_FRAME, alias_exprs, over
from cytotally.operators.ordering import build_binary_search
from cytotally.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``record``, with its position (``file``, ``split``, ``line``) and ``odd`` quote count flag."""
    position_cols = alias_exprs(
        file="_metadata.file_path",
        split="_metadata.file_block_start",
        line="monotonically_increasing_id()",
    )
    return spark.read.text(path, lineSep="\n").select(
        *position_cols, *alias_exprs(record="value", odd=has_odd_quotes("value"))
    )


def rejoin_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into a single row.

    If a file has unbalanced quotes, line breaks inside fields can't be identified. Each of its lines then remains a
    separate record, so that an unclosed quote doesn't corrupt subsequent rows.
    """
    lines_df = materialize(lines_df)
    boundaries_df = materialize(_find_quote_boundaries(lines_df))
    max_marks = boundaries_df.agg(F.max(size("marks"))).first()[0] or 0
    search_steps, preceding_marks = build_binary_search("line - 1", "marks", max_marks)
    indexed_df = lines_df.join(boundaries_df, ["file", "split"], "left").select(
        "*", *search_steps
    )
    indexed_df = indexed_df.selectExpr(
        *lines_df.columns, f"marks_before + {preceding_marks} AS marks_passed"
    )

    is_multiline = "marks_passed IS NOT NULL AND (odd OR marks_passed % 2 = 1)"
    multiline_df = (
        indexed_df.filter(is_multiline)
        .groupBy("file", expr("marks_passed div 2"))
        .agg(
            *alias_exprs(pieces="sort_array(collect_list(struct(split, line, record)))")
        )
        .selectExpr(
            "file",
            "pieces[0].split",
            "pieces[0].line",
            r"array_join(pieces.record, '\n')",
            "false",
        )
    )
    return (
        indexed_df.filter(f"NOT ({is_multiline})")
        .select(lines_df.columns)
        .union(multiline_df)
    )


def _find_quote_boundaries(lines_df: DataFrame) -> DataFrame:
    """Return the quote boundaries of each split, for files with balanced quotes.

    ``marks`` lists the split's lines with an odd quote count; ``marks_before`` counts those in earlier splits.
    """
    mark_expr = f"struct(line, {opens_quoted_field('record')} AS opens, {closes_quoted_field('record')} AS closes)"
    alternation_checks = "transform(marks, (mark, i) -> if((marks_before + i) % 2 = 0, mark.opens, mark.closes))"
    file_window = over(["file"], "split", UNBOUNDED_FRAME)
    is_balanced = f"bool_and(NOT array_contains({alternation_checks}, false)) {file_window} AND sum(size(marks)) {file_window} % 2 = 0"
    return (
        lines_df.groupBy("file", "split")
        .agg(
            *alias_exprs(marks=f"sort_array(collect_list(if(odd, {mark_expr}, NULL)))")
        )
        .selectExpr(
            "*",
            f"sum(size(marks)) {over(['file'], 'split')} - size(marks) AS marks_before",
        )
        .selectExpr("*", f"{is_balanced} AS paired")
        .filter("paired")
        .selectExpr("file", "split", "marks.line AS marks", "marks_before")
    )
