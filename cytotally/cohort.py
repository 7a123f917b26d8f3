"""Cohort definitions and filters that select the subjects and samples for an analysis."""

from collections.abc import Mapping
from functools import reduce
from operator import and_
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from cytotally.functions.expressions import is_in
from cytotally.schema import DAY, RESPONSES

# A cohort maps subject or sample attributes to their required values.
Cohort = Mapping[str, str | int]

ALL_SUBJECTS: Cohort = MappingProxyType({})

# The default cohort for analyses.
STUDY_COHORT: Cohort = MappingProxyType(
    {"condition": "melanoma", "treatment": "miraclib", "sample_type": "PBMC"}
)

# The cohort for the mean baseline B-cell count report, across all treatments and sample types.
MALE_MELANOMA_RESPONDERS: Cohort = MappingProxyType(
    {"condition": "melanoma", "sex": "M", "response": "yes"}
)

# True for rows in one of the two response arms.
HAS_VALID_RESPONSE = is_in("response", RESPONSES)


def restrict_to_baseline(cohort: Cohort) -> Cohort:
    """Return the cohort restricted to baseline (day 0) samples."""
    return {**cohort, DAY: 0}


def build_cohort_filter(cohort: Cohort) -> Column:
    """Build a predicate matching the cohort's rows. String comparisons are exact, and nulls never match."""
    return reduce(
        and_, (col(name) == value for name, value in cohort.items()), lit(True)
    )
