"""Whole census jobs: the full profile in one run, and the salary classifier."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import census as C
from tessera.operators import classifier
from tessera.session import fresh_dir
from tessera.sources.files import read_csv_table
from tessera.sources.tables import read_table

CENSUS_SCHEMA = T.StructType([
    T.StructField("age", T.IntegerType()), T.StructField("workclass", T.StringType()),
    T.StructField("fnlwgt", T.LongType()), T.StructField("education", T.StringType()),
    T.StructField("education_num", T.IntegerType()), T.StructField("marital_status", T.StringType()),
    T.StructField("occupation", T.StringType()), T.StructField("relationship", T.StringType()),
    T.StructField("race", T.StringType()), T.StructField("sex", T.StringType()),
    T.StructField("capital_gain", T.IntegerType()), T.StructField("capital_loss", T.IntegerType()),
    T.StructField("hours_per_week", T.IntegerType()), T.StructField("native_country", T.StringType()),
    T.StructField("salary", T.StringType()),
])


def read_census_csv(spark: SparkSession, path) -> DataFrame:
    """A census CSV extract (header row) read with the declared schema."""
    return read_csv_table(spark, path, CENSUS_SCHEMA)


def profile_sections(census: DataFrame) -> dict[str, DataFrame]:
    """Every profiling answer over one census DataFrame, by question name."""
    return {
        "preview": C.preview(census),
        "sex_counts": C.value_counts(census, "sex"),
        "male_mean_age": C.filtered_mean(census, "age", F.col("sex") == "Male", "mean_age"),
        "us_share": C.share_of_rows(census, F.col("native_country") == "United-States"),
        "age_by_salary": C.mean_std_by_group(census, "salary", "age", "mean_age", "std_age"),
        "high_earner_degrees": C.all_in_set(census, "education", C.HIGHER_DEGREES,
                                            C.is_high_earner()),
        "age_by_race_sex": C.describe_by_group(census, ["race", "sex"], "age"),
        "api_male_max_age": C.group_statistic(
            census, {"race": "Asian-Pac-Islander", "sex": "Male"}, "age", "max", "max_age"),
        "married_high_earner_rate": C.rate_by_prefix(census),
        "max_hours_profile": C.profile_at_max(census),
        "hours_by_country_salary": C.mean_by_groups(census, ["native_country", "salary"],
                                                    "hours_per_week", "mean_hours"),
        "high_earners_by_age_group": C.count_by_age_group(census),
        "top_age_group_by_rate": C.top_age_group_by_rate(census),
        "occupation_sizes": C.group_sizes(census, "occupation"),
        "occupation_sizes_after_filter": C.group_sizes(C.filter_groups(census), "occupation"),
    }


def profile(census: DataFrame) -> DataFrame:
    """All answers as one table: ``question, answer`` (each answer row as JSON).

    A question whose answer has no rows appears once with a null answer.
    The census rows are persisted once (memory, spilling to disk) and every
    question reads that copy, so the source is scanned a single time.
    """
    cached = census.persist(StorageLevel.MEMORY_AND_DISK)
    sections = profile_sections(cached)
    out = None
    for name, df in sections.items():
        part = df.select(F.lit(name).alias("question"),
                         F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("answer"))
        out = part if out is None else out.unionByName(part)
    questions = census.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(n) for n in sections])).alias("question"))
    return questions.join(out, "question", "left")


def census_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The full census profile over the ``census`` table of ``folder``."""
    census = spark.read.schema(CENSUS_SCHEMA).parquet(f"{folder.rstrip('/')}/census.parquet")
    return profile(census)


def census_salary_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train the salary classifier, keep it at ``model_path`` and report held-out quality."""
    path = model_path or fresh_dir(spark, "salary-model")
    return classifier.train_and_evaluate(read_table(spark, folder, "census"), path)
