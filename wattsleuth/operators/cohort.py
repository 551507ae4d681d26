"""Select the violator cohort: accounts with confirmed violations, excluding chronic violators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from wattsleuth.operators.accounts import (
    ACCOUNT_KEY,
    aggregate_by_account,
    total_violations,
)
from wattsleuth.operators.features import basic_features
from wattsleuth.operators.selection import filter_positive_cases
from wattsleuth.operators.skew import SkewAwareLookup


@dataclass(frozen=True)
class Cohort:
    """Accounts with a violation count between `fewest` and `most`, inclusive."""

    fewest: int = 1
    most: int = 7

    def __str__(self) -> str:
        return f"{self.fewest}-{self.most}"

    @classmethod
    def parse(cls, text: str) -> "Cohort":
        """Parse bounds from a string such as `1-7`."""
        min_violations, max_violations = map(int, text.split("-"))
        return cls(min_violations, max_violations)

    def admits(self, violation_count: Column) -> Column:
        return violation_count.between(self.fewest, self.most)


VIOLATOR_COHORT = Cohort()


def count_violations_per_account(
    readings: DataFrame, cohort: Cohort = VIOLATOR_COHORT
) -> DataFrame:
    """Count rows and violations per account and flag cohort membership. Supports streaming."""
    totals_df = aggregate_by_account(
        readings, row_count=count("*"), violations=total_violations()
    )
    return totals_df.withColumn("in_cohort", cohort.admits(col("violations")))


def get_cohort_accounts(
    readings: DataFrame, cohort: Cohort = VIOLATOR_COHORT
) -> DataFrame:
    """Return the accounts in the cohort with their violation counts."""
    # Violations are rare, so the scan can skip most rows unless zero-violation accounts qualify.
    candidates_df = filter_positive_cases(readings) if cohort.fewest > 0 else readings
    return (
        count_violations_per_account(candidates_df, cohort)
        .filter("in_cohort")
        .select("ca", "violations")
    )


def filter_cohort_readings(
    readings: DataFrame, cohort: Cohort = VIOLATOR_COHORT
) -> DataFrame:
    """Return all readings for accounts in the cohort, including those without a violation."""
    return SkewAwareLookup(get_cohort_accounts(readings, cohort), ACCOUNT_KEY).filter(
        readings
    )


def cohort_features(readings: DataFrame, cohort: Cohort = VIOLATOR_COHORT) -> DataFrame:
    """Compute `basic_features` for the cohort's readings. The cohort filter adds no shuffle."""
    features_df = basic_features(readings, violations=total_violations())
    return features_df.filter(cohort.admits(col("violations"))).drop("violations")
