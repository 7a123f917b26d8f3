"""Streaming jobs over wide-format sample sheet deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cytotally.cohort import (
    HAS_VALID_RESPONSE,
    STUDY_COHORT,
    Cohort,
    restrict_to_baseline,
    build_cohort_filter,
)
from cytotally.functions.arithmetic import round_half_even
from cytotally.functions.distributions import ALPHA
from cytotally.functions.expressions import alias_exprs
from cytotally.operators.composition import unpivot_shares
from cytotally.operators.keys import get_latest_per_key
from cytotally.operators.load_rules import NEGATIVE_COUNT, split_by_row_rules
from cytotally.operators.normalize import (
    join_tables,
    get_latest_samples,
    get_latest_subjects,
    build_projects_table,
    build_trial_tables,
)
from cytotally.operators.quantiles import (
    find_outliers,
    compute_box_plot_stats,
    value_counts,
)
from cytotally.operators.rank_tests import mann_whitney
from cytotally.plans.comparisons import MEDIAN_COLUMNS
from cytotally.plans.selection import build_response_histogram, get_valid_frequencies
from cytotally.schema import (
    POPULATIONS,
    SHEET_VERSION_COLUMNS,
    TABLE_SCHEMAS,
    build_schema,
)
from cytotally.sources.buckets import repartition_into_buckets
from cytotally.sources.journal import Journal, Table
from cytotally.sources.releases import Release, latest_release, publishing
from cytotally.sources.scratch import cached, create_scratch_folder
from cytotally.sources.sizing import tasks_sized_for
from cytotally.sources.tables import STREAMED_TABLES, Store, write_by_sample
from cytotally.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    deduplicate_stream,
    read_stream,
    run_stream,
)

QUARANTINE = Table(
    "quarantine", build_schema(*TABLE_SCHEMAS["sample_sheet"].names, "reason")
)

LATEST_ROWS = Table(
    "latest_rows",
    build_schema("sample", *SHEET_VERSION_COLUMNS, "response", *POPULATIONS),
    key=["sample"],
    version=SHEET_VERSION_COLUMNS,
)
HISTOGRAM = Table("histogram", "population string, value long, n_yes long, n_no long")
STATISTICS = Table(
    "statistics",
    "population string, n_yes long, n_no long, statistic double, p_value double, "
    "responders_median double, non_responders_median double, significant boolean",
)

TOTALS = Table("totals", "dimension string, label string, total long")

ALERTS = Table(
    "alerts",
    "row_id long, population string, sample string, sample_type string, "
    "percentage double, lower_limit double, upper_limit double",
)
_LIMITS_SCHEMA = (
    "sample_type string, population string, lower_limit double, upper_limit double"
)


def stream_sheet_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert incoming deliveries into the four trial tables, and return the joined result.

    Rows that fail validation are quarantined. Stored rows are versioned, so a late-arriving older row never
    overwrites a newer one. Batch queries can use the output location as their data folder at any time.
    """
    sheet_df = read_stream(spark, data_dir, "sample_sheet", pace)
    store = Store.of_journal(run_stream(sheet_df, _upsert_tables, output_dir, pace))
    return join_tables(store.counts, store.samples, store.subjects)


def _upsert_tables(rows: DataFrame, before: Journal, release: Release) -> None:
    valid_df, rejected_df = split_by_row_rules(rows)
    latest_df = get_latest_samples(valid_df, SHEET_VERSION_COLUMNS)
    # The first batch contains the entire backlog, so bucket it like a batch load to avoid a shuffle on read.
    bucketed_names = () if before.releases else ("counts", "samples")
    with tasks_sized_for(rows), cached(
        repartition_into_buckets(latest_df, "sample") if bucketed_names else latest_df
    ) as samples_df:
        changes = build_trial_tables(
            get_latest_subjects(valid_df, SHEET_VERSION_COLUMNS),
            samples_df,
            keep=SHEET_VERSION_COLUMNS,
        )
        changes["projects"] = build_projects_table(valid_df)
        bucketed = {name: changes.pop(name) for name in bucketed_names}
        unbucketed = {
            name: before.upserted(STREAMED_TABLES[name], changes_df, release)
            for name, changes_df in changes.items()
        }
        write_by_sample(release, bucketed, **unbucketed, quarantine=rejected_df)


def stream_response_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = STUDY_COHORT,
    alpha: float = ALPHA,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally compare the cohort's responders and non-responders, and return the latest statistics.

    Each batch updates a histogram of percentages for its own samples only: a correction retracts the sample's old
    values and adds the new ones. The Mann-Whitney U test is then computed from the histogram.
    """
    valid_df = read_stream(spark, data_dir, "sample_sheet", pace).filter(
        f"sample IS NOT NULL AND NOT {NEGATIVE_COUNT}"
    )
    # A row excluded from the comparison still supersedes older versions of its sample, so keep it with null values.
    flagged_df = valid_df.withColumn(
        "compared", build_cohort_filter(cohort) & expr(HAS_VALID_RESPONSE)
    )
    masked_exprs = {
        name: f"if(compared, {name}, NULL)" for name in ("response", *POPULATIONS)
    }
    stream_df = flagged_df.select(
        "sample", *SHEET_VERSION_COLUMNS, *alias_exprs(**masked_exprs)
    )
    return run_stream(
        stream_df, partial(_refresh_statistics, alpha), output_dir, pace
    ).last(STATISTICS)


def _refresh_statistics(
    alpha: float, rows: DataFrame, before: Journal, release: Release
) -> None:
    def build_histogram(wide_df: DataFrame) -> DataFrame:
        return build_response_histogram(
            unpivot_shares(wide_df.filter(HAS_VALID_RESPONSE), ["response"])
        )

    existing_df = before.current(LATEST_ROWS, rows.select("sample"))
    with cached(
        get_latest_per_key(
            rows.unionByName(existing_df), ["sample"], SHEET_VERSION_COLUMNS
        )
    ) as latest_df:
        histogram_df = (
            before.last(HISTOGRAM)
            .union(build_histogram(latest_df))
            .union(
                build_histogram(existing_df).selectExpr(
                    "population", "value", "-n_yes", "-n_no"
                )
            )
            .groupBy("population", "value")
            .agg(*alias_exprs(n_yes="sum(n_yes)", n_no="sum(n_no)"))
            .filter("n_yes + n_no > 0")
        )
        release.write(
            histogram=histogram_df,
            latest_rows=before.upserted(LATEST_ROWS, latest_df, release),
        )
    results_df = mann_whitney(
        release.read(HISTOGRAM.name, HISTOGRAM.schema), ["population"], exact=False
    )
    output_cols = alias_exprs(
        p_value=round_half_even("p_value", 4),
        **{name: f"{name} / 100" for name in MEDIAN_COLUMNS},
        significant=f"p_value < {float(alpha)!r}D",
    )
    release.write(
        statistics=results_df.filter("pairs > 0").select(
            "population", "n_yes", "n_no", "statistic", *output_cols
        )
    )


def stream_baseline_breakdown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = STUDY_COHORT,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Keep running counts of the cohort's baseline samples by project, and of their subjects by response and sex."""
    members_df = (
        read_stream(spark, data_dir, "sample_sheet", pace)
        .filter(build_cohort_filter(restrict_to_baseline(cohort)))
        .filter("sample IS NOT NULL AND subject IS NOT NULL")
        .selectExpr("""stack(3, 'project', project, sample,
                        'response', response, subject,
                        'sex', sex, subject) AS (dimension, label, member)""")
        .filter("label IS NOT NULL")
    )
    return run_stream(
        deduplicate_stream(members_df, members_df.columns),
        _update_totals,
        output_dir,
        pace,
    ).last(TOTALS)


def _update_totals(members: DataFrame, before: Journal, release: Release) -> None:
    totals_df = members.selectExpr("dimension", "label", "1L AS total").union(
        before.last(TOTALS)
    )
    release.write(
        totals=totals_df.groupBy("dimension", "label").agg(
            *alias_exprs(total="sum(total)")
        )
    )


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Emit an alert for each incoming percentage outside the stored data's box plot limits, and return all alerts.

    Limits are computed per sample type and population on the first run and saved, so a resumed stream uses the same
    thresholds.
    """
    location = output_dir or create_scratch_folder(spark)
    group_cols = ["sample_type", "population"]
    limits_release = latest_release(spark, f"{location}/limits")
    if limits_release is None:
        reference_df = get_valid_frequencies(Store.open(spark, tables_dir or data_dir))
        box_stats_df = compute_box_plot_stats(
            value_counts(reference_df, group_cols, "basis_points"), group_cols
        )
        with publishing(spark, f"{location}/limits") as limits_release:
            limits_release.write(
                limits=box_stats_df.select(*group_cols, "lower_limit", "upper_limit")
            )

    sheet_df = read_stream(spark, data_dir, "sample_sheet", pace)
    shares_df = unpivot_shares(sheet_df, ["row_id", "sample", "sample_type"])
    alerts_df = find_outliers(
        shares_df, limits_release.read("limits", _LIMITS_SCHEMA), group_cols
    ).select(
        "row_id",
        "population",
        "sample",
        "sample_type",
        "percentage",
        "lower_limit",
        "upper_limit",
    )
    return run_stream(alerts_df, _append_alerts, location, pace).appended(ALERTS)


def _append_alerts(alerts: DataFrame, before: Journal, release: Release) -> None:
    release.write(alerts=alerts)
