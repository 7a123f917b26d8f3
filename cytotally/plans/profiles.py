"""Data profiling of the wide-format sample sheet."""

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.expressions import join_exprs, alias_exprs
from cytotally.operators.composition import DOUBLE_ROW_TOTAL
from cytotally.operators.load_rules import NEGATIVE_COUNT
from cytotally.operators.reshape import to_long
from cytotally.schema import INTEGER_COLUMNS, POPULATIONS, TRIAL_COLUMNS
from cytotally.sources.scratch import materialize
from cytotally.sources.sizing import tasks_sized_for
from cytotally.sources.tables import read_sheet

# A theta sketch of 2**14 hashes is exact up to that many values, and has a standard error of 0.8% beyond.
SKETCH_BITS = 14

# Approximate quartiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def unpivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sample sheet counts to long format: five rows per input row, with nothing dropped."""
    return to_long(read_sheet(spark, data_dir), ["row_id", "sample"])


def sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null count, exact distinct count and numeric range of each trial column.

    Distinct integers are counted with bitmaps, 64 consecutive values per word, to reduce the shuffle size.
    """
    sheet = read_sheet(spark, data_dir)
    string_columns = [name for name in TRIAL_COLUMNS if name not in INTEGER_COLUMNS]
    string_stats = (
        sheet.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name")
        .agg(
            *alias_exprs(
                num_rows="count(*)",
                num_nulls="count_if(value IS NULL)",
                num_distinct="count(DISTINCT value)",
            )
        )
    )
    numeric_stats = (
        sheet.unpivot([], list(INTEGER_COLUMNS), "column_name", "value")
        .groupBy("column_name", *alias_exprs(word="shiftright(value, 6)"))
        .agg(
            *alias_exprs(
                n="count(*)",
                bits="bit_or(shiftleft(1L, int(value & 63)))",
                low="min(value)",
                high="max(value)",
            )
        )
        .groupBy("column_name")
        .agg(
            *alias_exprs(
                num_rows="sum(n)",
                num_nulls="sum(if(word IS NULL, n, 0))",
                num_distinct="coalesce(sum(bit_count(bits)), 0)",
                min_value="min(low)",
                max_value="max(high)",
            )
        )
    )
    column_names = spark.range(1, numPartitions=1).selectExpr(
        f"explode(array({join_exprs(map(repr, TRIAL_COLUMNS))})) AS column_name"
    )
    profile = column_names.join(
        numeric_stats.unionByName(string_stats, allowMissingColumns=True),
        "column_name",
        "left",
    )
    with tasks_sized_for(sheet):
        return materialize(profile.fillna(0, ["num_rows", "num_nulls", "num_distinct"]))


def approx_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct subjects and samples, per project and overall.

    Uses fixed-size sketches in a single pass. IDs are hashed first because theta sketches ignore empty strings.
    """
    id_columns = ("subject", "sample")
    sketch_exprs = {
        name: f"theta_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {SKETCH_BITS})"
        for name in id_columns
    }
    estimate_exprs = {
        f"num_{name}s": f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS}))"
        for name in id_columns
    }
    project_sketches = (
        read_sheet(spark, data_dir)
        .groupBy("project")
        .agg(*alias_exprs(n="count(*)", **sketch_exprs))
    )
    agg_exprs = alias_exprs(num_rows="coalesce(sum(n), 0)", **estimate_exprs)
    project_stats = (
        project_sketches.groupBy("project")
        .agg(*agg_exprs)
        .selectExpr("'project' AS scope", "*")
    )
    return project_stats.union(
        project_sketches.agg(*agg_exprs).selectExpr("'all'", "NULL", "*")
    )


def approx_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the unrounded percentages per project and population, directly from the sample sheet.

    The five populations are aggregated in wide format and only the results are unpivoted.
    """
    sheet_with_totals = read_sheet(spark, data_dir).selectExpr(
        "*", f"{DOUBLE_ROW_TOTAL} AS total"
    )
    valid_rows = sheet_with_totals.filter(
        f"project IS NOT NULL AND NOT {NEGATIVE_COUNT} AND total > 0"
    )
    percentages = valid_rows.select(
        "project",
        *alias_exprs(**{name: f"100D * {name} / total" for name in POPULATIONS}),
    )
    stats_structs = join_exprs(
        f"struct({name!r} AS population, count({name}) AS n, min({name}) AS min_value, max({name}) AS max_value, "
        f"percentile_approx({name}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) AS quartiles)"
        for name in POPULATIONS
    )
    quartiles = alias_exprs(q1="quartiles[0]", median="quartiles[1]", q3="quartiles[2]")
    return (
        percentages.groupBy("project")
        .agg(*alias_exprs(boxes=f"array({stats_structs})"))
        .selectExpr("project", "inline(boxes)")
        .filter("n > 0")
        .select("project", "population", "n", "min_value", *quartiles, "max_value")
    )
