"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit its target. To fill the remainder, each document gets an
exponential random key divided by its quality weight, and documents are selected in key order until the target is met.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, when

from cytotally.functions.arrays import constant_array
from cytotally.functions.expressions import alias_exprs
from cytotally.llm.checkpoints import checkpoint_dataframe
from cytotally.llm.corpus import WORD_PATTERN, nest_row, unnest_row
from cytotally.llm.prefix_sums import with_prefix_sum
from cytotally.operators.keys import join_summary
from cytotally.operators.ordering import KEY_RANGE, sample_split_points, with_key_range

# Takes a DataFrame with one row per ``source`` and returns those sources with their ``weight``.
SourceWeights = Callable[[DataFrame], DataFrame]

# Non-null string key that sorts sources by code point, nulls last.
_SOURCE_KEY = "coalesce('0' || string(source), '1')"

_FEWEST_RANGES_PER_UNIT = 128
_SIZE_PER_RANGE = 10_000_000


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add each text's word count as ``size`` and a heuristic ``quality`` weight, replacing columns of those names.

    The weight is the fourth power of the fraction of letters and whitespace, so symbol-heavy text is sampled less
    often. A null or empty text has size 0 and weight 0.
    """
    symbol_count_expr = r"length(regexp_replace(string(text), r'[\p{L}\p{M}\s]++', ''))"
    return unnest_row(
        nest_row(
            docs,
            size=f"bigint(coalesce(regexp_count(string(text), r'{WORD_PATTERN}'), 0))",
            quality=f"coalesce(pow(1 - try_divide({symbol_count_expr}, length(text)), 4), 0D)",
        ),
        size="size",
        quality="quality",
    )


def cyclic_weights(pattern: Sequence[float]) -> SourceWeights:
    """Return a function that assigns ``pattern`` weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keys = sources.select("source", *alias_exprs(source_key=_SOURCE_KEY))
        bucketed = with_key_range(
            keys, "source_key", sample_split_points(keys, "source_key")
        )
        ranked = with_prefix_sum(bucketed, "1", "source_key")
        weight = constant_array(pattern, "double")[
            expr(f"int(total_before % {len(pattern)})")
        ]
        return ranked.select("source", weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row is sampled, from its ``doc_id``, ``source``, ``size`` and ``quality``.

    A budget of ``budget_share`` times the total size is split across sources by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed. Adds ``source_size``, the source's
    ``target``, the row's ``copies`` and their total size as ``taken``, replacing columns of those names. Documents are
    never split, so a source misses its target by at most half of its longest document. The result is deterministic
    given the rows and the seed.

    Null is treated as its own source, and a source without a positive weight gets no budget. A null or negative size
    counts as 0. Rows without a positive quality are sampled last, and ties are broken by ``doc_id``. Duplicate rows
    are counted separately. Empty input returns an empty result.
    """
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}, doc_id, size), 12) + 0.5D) / {2**52}"
    )
    quality_expr = "least(greatest(nanvl(double(quality), 0D), 1e-300), 1e300)"
    size_expr = "greatest(bigint(size), 0)"
    # Taking the log of the key preserves its order and keeps it finite for every weight.
    keyed_docs = checkpoint_dataframe(
        nest_row(
            docs,
            source_key=_SOURCE_KEY,
            size=size_expr,
            key=f"ln(-ln({uniform_expr})) - ln({quality_expr})",
        )
    )
    targets = _compute_source_targets(keyed_docs, weights, budget_share, max_epochs)

    # For any weights, a key interval of width 1 holds at most 1/e of a source in expectation.
    max_source_size = targets.agg(F.max("source_size")).first()[0] or 0
    ranges_per_unit = max(_FEWEST_RANGES_PER_UNIT, max_source_size // _SIZE_PER_RANGE)
    bucketed = keyed_docs.selectExpr(
        "*", f"floor(key * {ranges_per_unit}) AS {KEY_RANGE}"
    )
    running_totals = with_prefix_sum(
        bucketed, "size", "key, row.doc_id", "source_key", per_group=targets
    )
    epochs_expr = "coalesce(floor(try_divide(target, source_size)), 0)"
    copies_expr = f"int({epochs_expr}) + int(total_before + size / 2 < target - {epochs_expr} * source_size)"
    return unnest_row(
        running_totals,
        source_size="source_size",
        target="target",
        copies=copies_expr,
        taken=f"size * ({copies_expr})",
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Repeat each row of the plan ``copies`` times, adding a 0-based ``epoch``."""
    repeated = nest_row(plan.filter("copies > 0")).selectExpr(
        "row", "explode(sequence(0, row.copies - 1)) AS epoch"
    )
    return unnest_row(repeated, epoch="epoch")


def _compute_source_targets(
    keyed_docs: DataFrame,
    weights: SourceWeights,
    budget_share: float,
    max_epochs: float,
) -> DataFrame:
    """Compute source sizes and targets by water-filling: raise the target per unit weight until the budget is used."""
    sizes = checkpoint_dataframe(
        keyed_docs.groupBy("source_key", "row.source").agg(
            *alias_exprs(source_size="sum(size)")
        )
    )
    weighted_sources = join_summary(
        sizes, weights(sizes.select("source")), ["source"], "left"
    )
    weight_and_cap_cols = alias_exprs(
        weight="greatest(nanvl(double(weight), 0D), 0D)",
        most=f"source_size * double({max_epochs})",
    )
    sources = checkpoint_dataframe(
        weighted_sources.select("source_key", "source_size", *weight_and_cap_cols)
    )

    target_per_weight = 0.0
    while True:
        is_capped = col("weight") * target_per_weight >= col("most")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("most"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_target_per_weight = (
            (budget_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else target_per_weight
        )
        if next_target_per_weight <= target_per_weight:
            target = least(col("weight") * target_per_weight, col("most"))
            return sources.select("source_key", "source_size", target.alias("target"))
        target_per_weight = next_target_per_weight
