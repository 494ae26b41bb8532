"""Census profiling jobs over the ``census`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import census as C
from tessera.sources.tables import read_table


def _census(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "census")


def census_preview(spark, folder, n: int = 5, cols=None) -> DataFrame:
    """First ``n`` rows in (fnlwgt, then every column) order."""
    return C.preview(_census(spark, folder), n=n, cols=cols)


def census_sex_counts(spark, folder) -> DataFrame:
    """People per sex, most frequent first."""
    return C.value_counts(_census(spark, folder), "sex")


def census_male_mean_age(spark, folder, sex: str = "Male") -> DataFrame:
    """Mean age of men."""
    return C.filtered_mean(_census(spark, folder), "age", F.col("sex") == sex, "mean_age")


def census_us_share(spark, folder, country: str = "United-States") -> DataFrame:
    """Share of people whose native country is ``country``."""
    return C.share_of_rows(_census(spark, folder), F.col("native_country") == country)


def census_age_by_salary(spark, folder) -> DataFrame:
    """Mean and sample deviation of age per salary class."""
    return C.mean_std_by_group(_census(spark, folder), "salary", "age", "mean_age", "std_age")


def census_high_earner_degrees(spark, folder, degrees=None) -> DataFrame:
    """Whether every high earner holds a higher-education degree."""
    return C.all_in_set(_census(spark, folder), "education", degrees or C.HIGHER_DEGREES,
                        C.is_high_earner())


def census_age_by_race_sex(spark, folder) -> DataFrame:
    """Descriptive statistics of age per (race, sex)."""
    return C.describe_by_group(_census(spark, folder), ["race", "sex"], "age")


def census_api_male_max_age(spark, folder, race: str = "Asian-Pac-Islander",
                            sex: str = "Male") -> DataFrame:
    """Maximum age among men of one race."""
    return C.group_statistic(_census(spark, folder), {"race": race, "sex": sex}, "age", "max",
                             "max_age")


def census_married_high_earner_rate(spark, folder) -> DataFrame:
    """High-earner share of married men versus other men."""
    return C.rate_by_prefix(_census(spark, folder))


def census_max_hours_profile(spark, folder) -> DataFrame:
    """Longest weekly hours, how many work them and their high-earner percent."""
    return C.profile_at_max(_census(spark, folder))


def census_hours_by_country_salary(spark, folder) -> DataFrame:
    """Mean weekly hours per (native country, salary class)."""
    return C.mean_by_groups(_census(spark, folder), ["native_country", "salary"],
                            "hours_per_week", "mean_hours")


def census_age_groups(spark, folder) -> DataFrame:
    """Every row labelled with its age band."""
    return C.with_age_group(_census(spark, folder))


def census_high_earners_by_age_group(spark, folder) -> DataFrame:
    """High earners per age band, empty bands as 0."""
    return C.count_by_age_group(_census(spark, folder))


def census_top_age_group_by_rate(spark, folder) -> DataFrame:
    """The age band with the highest high-earner share."""
    return C.top_age_group_by_rate(_census(spark, folder))


def census_occupation_sizes(spark, folder) -> DataFrame:
    """People per occupation in occupation order."""
    return C.group_sizes(_census(spark, folder), "occupation")


def census_occupation_filter(spark, folder, max_mean_age: float = 40,
                             min_hours_above: float = 5) -> DataFrame:
    """All rows of occupations with a young mean age and no short hours."""
    return C.filter_groups(_census(spark, folder), "occupation", max_mean_age, min_hours_above)


def census_occupation_sizes_after_filter(spark, folder, max_mean_age: float = 40,
                                         min_hours_above: float = 5) -> DataFrame:
    """People per passing occupation after the occupation filter."""
    kept = C.filter_groups(_census(spark, folder), "occupation", max_mean_age, min_hours_above)
    return C.group_sizes(kept, "occupation")


def census_age_quantiles_approx(spark, folder, accuracy: int = 10000) -> DataFrame:
    """Approximate age quartiles per (race, sex)."""
    return C.approx_quartiles_by_group(_census(spark, folder), ["race", "sex"], "age", accuracy)
