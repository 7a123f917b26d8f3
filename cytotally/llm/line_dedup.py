"""Deduplicate repeated runs of lines using a suffix array. No Python workers are started on the executors.

Each line that occurs more than once gets an id, and each contiguous span of such lines becomes a sequence of ids.
In the suffix array of these sequences, suffixes that begin with the same ``d`` lines are adjacent: they form an
interval whose longest common prefix (LCP) lengths are all at least ``d``. The interval's earliest occurrence is kept
and the others are duplicates. Overlapping or adjacent duplicates are merged into maximal runs.
"""

from pyspark.sql import DataFrame

from cytotally.functions.expressions import (
    UNBOUNDED_FRAME,
    PRECEDING_FRAME,
    join_exprs,
    alias_exprs,
    over,
)
from cytotally.llm.checkpoints import checkpoint_dataframe
from cytotally.llm.corpus import DOCUMENT_KEY, with_document_key, unnest_row
from cytotally.llm.prefix_sums import with_prefix_sum
from cytotally.llm.suffix_array import RANGE_BITS, build_suffix_array
from cytotally.operators.ordering import KEY_RANGE

# Shorter runs, such as a lone "Yes.", recur by chance and aren't treated as duplicates.
MIN_CHARS = 20

_POSITION = (*DOCUMENT_KEY, "first_line")


def remove_repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove from each ``text`` every run of whole lines that also starts at an earlier position in the corpus.

    Only runs of at least ``min_chars`` characters are removed, counting each line as its length plus one. Lines are
    split on line feeds and compared exactly. Positions are ordered by ``doc_id`` (nulls last), then line number, so
    duplicates within a document are removed too, and the first occurrence of a line is always kept.

    Returns all rows, with ``removed_runs`` (0-based ``first_line``, exclusive ``end_line``) and a ``removed_lines``
    count. Existing columns with these names are replaced. A null text stays null, and a fully duplicated text becomes
    empty. Rows with the same id and text are treated as one document and get the same result; different texts with
    the same id are ordered by hash. There is no limit on text length.
    """
    keyed_docs = with_document_key(docs)
    runs = find_repeated_runs(docs, min_chars).groupBy(*DOCUMENT_KEY)
    runs = runs.agg(
        *alias_exprs(
            runs="sort_array(collect_list(struct(first_line, end_line)))",
            removed="sum(end_line - first_line)",
        )
    )
    start = "coalesce(get(runs, i - 1).end_line, 0)"
    end = "coalesce(get(runs, i).first_line, size(lines))"
    retained_lines_expr = f"flatten(transform(sequence(0, size(runs)), i -> slice(lines, {start} + 1, {end} - {start})))"
    # The single-element transform binds `lines`, so the text is split once rather than once per run.
    deduped_text_expr = rf"transform(array(split(row.text, '\n')), lines -> array_join({retained_lines_expr}, '\n'))[0]"
    return unnest_row(
        keyed_docs.join(runs, list(DOCUMENT_KEY), "left"),
        text=f"if(runs IS NULL, string(row.text), {deduped_text_expr})",
        removed_lines="coalesce(removed, 0)",
        removed_runs="coalesce(runs, array())",
    )


def find_repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the document key, ``first_line`` and ``end_line`` of each maximal run that duplicates earlier lines."""
    if min_chars < 1:
        raise ValueError("A run has at least one character.")
    spans = checkpoint_dataframe(
        _find_duplicate_line_spans(docs).filter(f"chars >= {min_chars}")
    )

    # Identical spans have identical suffixes, so only the earliest is sorted. This reduces skew from heavy duplication.
    distinct_spans = spans.groupBy("symbols", "weights").agg(
        *alias_exprs(place=f"min(struct({join_exprs(_POSITION)}))")
    )
    sequences = checkpoint_dataframe(
        distinct_spans.selectExpr(
            "monotonically_increasing_id() AS sequence", "symbols", "weights", "place.*"
        )
    )
    duplicate_spans = spans.selectExpr(*_POSITION, "size(symbols) AS num_lines")
    duplicate_spans = duplicate_spans.join(sequences, list(_POSITION), "left_anti")

    duplicates = duplicate_spans.unionByName(
        _find_later_occurrences(sequences, min_chars)
    )
    return _merge_overlapping_runs(
        duplicates.selectExpr(*_POSITION, "first_line + num_lines AS end_line")
    )


def _find_duplicate_line_spans(docs: DataFrame) -> DataFrame:
    """Return each span's position, line ids as ``symbols``, line ``weights`` and their sum as ``chars``.

    Unique lines can't be in a repeated run. Lines are identified by a 128-bit hash, so their text isn't shuffled.
    """
    lines = with_document_key(docs).selectExpr(
        *DOCUMENT_KEY, r"posexplode(split(string(row.text), '\n')) AS (line_no, line)"
    )
    line_cols = alias_exprs(
        high="xxhash64(line)", low="xxhash64(1, line)", weight="length(line) + 1"
    )
    lines = checkpoint_dataframe(lines.select(*DOCUMENT_KEY, "line_no", *line_cols))
    duplicate_hashes = lines.groupBy("high", "low").count().filter("count > 1")
    line_ids = checkpoint_dataframe(
        duplicate_hashes.selectExpr(
            "high", "low", "monotonically_increasing_id() AS symbol"
        )
    )

    # Gaps and islands: line number minus rank is constant within a contiguous span.
    span_id_expr = f"line_no - dense_rank() OVER (PARTITION BY {join_exprs(DOCUMENT_KEY)} ORDER BY line_no)"
    return (
        lines.join(line_ids, ["high", "low"])
        .select(
            *DOCUMENT_KEY,
            "line_no",
            "symbol",
            "weight",
            *alias_exprs(stretch=span_id_expr),
        )
        .distinct()
        .groupBy(*DOCUMENT_KEY, "stretch")
        .agg(
            *alias_exprs(
                lines="sort_array(collect_list(struct(line_no, symbol, weight)))",
                chars="sum(weight)",
            )
        )
        .select(
            "*",
            *alias_exprs(
                first_line="lines[0].line_no",
                symbols="lines.symbol",
                weights="lines.weight",
            ),
        )
        .drop("stretch", "lines")
    )


def _find_later_occurrences(sequences: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and ``num_lines`` of all but the earliest occurrence in each LCP interval."""
    suffixes = _find_candidate_depths(sequences, min_chars).join(
        build_suffix_array(sequences), ["sequence", "offset"]
    )
    boundary_cols = alias_exprs(
        opens="int(lcp < num_lines)", **{KEY_RANGE: f"rank >> {RANGE_BITS}"}
    )
    suffixes = checkpoint_dataframe(
        suffixes.select(*_POSITION, "num_lines", "rank", *boundary_cols)
    )
    first_occurrences = (
        with_prefix_sum(suffixes, "opens", "rank", group="num_lines")
        .groupBy("num_lines", *alias_exprs(interval="total_before + opens"))
        .agg(*alias_exprs(place=f"min(struct({join_exprs(_POSITION)}))"))
        .select("place.*", "num_lines")
    )
    return suffixes.select(first_occurrences.columns).join(
        first_occurrences, first_occurrences.columns, "left_anti"
    )


def _find_candidate_depths(sequences: DataFrame, min_chars: int) -> DataFrame:
    """Return each suffix's position, once per prefix length (in lines) at which its LCP interval must be checked.

    Candidates are runs that reach ``min_chars``, but wouldn't without their first line, or without their last.
    They cover every longer run, and there are at most two per line on average. Whether a run is a candidate
    depends only on its lines, so an interval is either checked in full or skipped.
    """
    lines = sequences.selectExpr(
        "sequence", *_POSITION, "posexplode(weights) AS (offset, weight)"
    )
    lines = lines.selectExpr(
        "*", f"sum(weight) {over(['sequence'], 'offset')} - weight AS at_char"
    )
    lookahead_window = over(
        ["sequence"],
        "at_char",
        f"RANGE BETWEEN CURRENT ROW AND {min_chars - 1} FOLLOWING",
    )
    lines = lines.select(
        "*",
        *alias_exprs(
            fewest=f"if(sum(weight) {lookahead_window} >= {min_chars}, int(count(*) {lookahead_window}), NULL)",
            remaining=f"int(count(*) {over(['sequence'], 'at_char', UNBOUNDED_FRAME)}) - offset",
        ),
    )
    max_lines_expr = "greatest(fewest, coalesce(lead(fewest) OVER (PARTITION BY sequence ORDER BY at_char), remaining))"
    run_starts = lines.select("*", *alias_exprs(most=max_lines_expr)).filter(
        "fewest IS NOT NULL"
    )
    run_cols = alias_exprs(
        first_line="first_line + offset", num_lines="explode(sequence(fewest, most))"
    )
    return run_starts.select("sequence", "offset", *DOCUMENT_KEY, *run_cols)


def _merge_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs within each document."""
    order_by = "first_line, end_line"
    is_run_start = f"int(first_line > coalesce(max(end_line) {over(DOCUMENT_KEY, order_by, PRECEDING_FRAME)}, -1))"
    return (
        runs.select("*", *alias_exprs(opens=is_run_start))
        .selectExpr(
            "*",
            f"sum(opens) OVER (PARTITION BY {join_exprs(DOCUMENT_KEY)} ORDER BY {order_by}) AS run",
        )
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(*alias_exprs(first_line="min(first_line)", end_line="max(end_line)"))
        .drop("run")
    )
