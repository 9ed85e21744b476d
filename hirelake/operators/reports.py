"""Warehouse reports. All rankings break ties by ascending name, so results are deterministic."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    struct,
    trunc,
    when,
)

from hirelake.functions.ratios import percentage, rounded_mean, rounded_ratio
from hirelake.operators.groups import exact_medians, medians_from_counts, value_counts
from hirelake.star import StarSchema

WORK_MODES = ("remote", "hybrid", "onsite")

DEMAND_KEY = ["load_date", "skill_name"]
SALARY_KEY = ["load_date", "experience_level", "salary_avg"]


def _mean_salary() -> Column:
    return rounded_mean("salary_avg").cast("double").alias("avg_salary")


def is_remote() -> Column:
    """Return whether a posting's work mode is remote."""
    return col("work_mode") == "remote"


def top_skills(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return the top skills by posting count."""
    demand = star.skill_postings().groupBy("skill_name").agg(count("*").alias("demand"))
    return demand.orderBy(desc("demand"), "skill_name").limit(limit)


def highest_paying_skills(
    star: StarSchema, limit: int = 15, min_postings: int = 5
) -> DataFrame:
    """Return the top skills by mean salary, among those with at least ``min_postings`` postings that list a salary."""
    return (
        star.skill_postings()
        .filter(col("salary_avg").isNotNull())
        .groupBy("skill_name")
        .agg(_mean_salary(), count("*").alias("postings"))
        .filter(col("postings") >= min_postings)
        .orderBy(desc("avg_salary"), "skill_name")
        .limit(limit)
    )


def skill_demand_daily(star: StarSchema) -> DataFrame:
    """Return the posting count, mean salary and remote count per load date and skill."""
    return demand_report(demand_totals(star))


def demand_totals(star: StarSchema) -> DataFrame:
    """Return additive aggregates per ``DEMAND_KEY``, so loads can update ``skill_demand_daily`` incrementally."""
    counts = {
        "posting_count": count("*"),
        "remote_count": count_if(is_remote()),
        "salaried": count("salary_avg"),
    }
    aggregates = counts | {"salary_sum": F.sum("salary_avg")}
    return (
        star.skill_postings()
        .groupBy(DEMAND_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )


def demand_report(totals: DataFrame) -> DataFrame:
    """Build ``skill_demand_daily`` from the output of ``demand_totals``."""
    avg_salary = rounded_ratio(col("salary_sum"), "salaried", 0).cast("double")
    return totals.select(
        *DEMAND_KEY, "posting_count", avg_salary.alias("avg_salary"), "remote_count"
    )


def diff_demand_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of ``skill_demand_daily`` with a full outer join, labelling each row's ``outcome``."""
    join_keys = DEMAND_KEY
    metrics = struct("posting_count", "avg_salary", "remote_count")
    outcome = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "removed")
        .when(col("before") == col("after"), "unchanged")
        .otherwise("updated")
    )
    joined = before.select(*join_keys, metrics.alias("before")).join(
        after.select(*join_keys, metrics.alias("after")), join_keys, "full"
    )
    return joined.select(
        *join_keys,
        coalesce("before.posting_count", lit(0)).alias("count_before"),
        coalesce("after.posting_count", lit(0)).alias("count_after"),
        "after.avg_salary",
        "after.remote_count",
        outcome.alias("outcome"),
    )


def work_mode_by_skill(star: StarSchema) -> DataFrame:
    """Return work mode counts per month and skill, with the remote percentage for that month and the previous one."""
    has_known_mode = coalesce(col("work_mode").isin(*WORK_MODES), lit(False))
    monthly = (
        star.skill_postings()
        .groupBy(trunc("load_date", "month").alias("month_start"), "skill_name")
        .agg(
            *(count_if(col("work_mode") == mode).alias(mode) for mode in WORK_MODES),
            count_if(~has_known_mode).alias("unstated"),
            percentage(count_if(is_remote()), count("*")).alias("remote_pct"),
        )
    )
    window = Window.partitionBy("skill_name").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(window) == add_months(
        "month_start", -1
    )
    return monthly.withColumn(
        "prev_remote_pct", when(is_consecutive_month, lag("remote_pct").over(window))
    )


def median_salary_by_level(postings: DataFrame) -> DataFrame:
    """Return the exact median salary per experience level, highest first."""
    return (
        exact_medians(postings, ["experience_level"], "salary_avg")
        .select(
            "experience_level",
            col("median").cast("double").alias("median_salary"),
            col("n").alias("postings"),
        )
        .orderBy(desc("median_salary"), "experience_level")
    )


def salary_by_level_daily(postings: DataFrame) -> DataFrame:
    """Return the count, min, median, mean and max of non-null salaries per load date and experience level."""
    return salary_report(salary_totals(postings))


def salary_totals(postings: DataFrame) -> DataFrame:
    """Return additive counts per ``SALARY_KEY``, so loads can update ``salary_by_level_daily`` incrementally."""
    return value_counts(postings, SALARY_KEY[:-1], "salary_avg")


def salary_report(totals: DataFrame) -> DataFrame:
    """Build ``salary_by_level_daily`` from the output of ``salary_totals``."""
    metrics = {
        "min_salary": F.round("least"),
        "median_salary": F.round("median"),
        "avg_salary": rounded_ratio(col("total"), "n", 0),
        "max_salary": F.round("greatest"),
    }
    return medians_from_counts(totals, SALARY_KEY[:-1], "salary_avg").select(
        "load_date",
        "experience_level",
        col("n").alias("posting_count"),
        *(expr.cast("double").alias(name) for name, expr in metrics.items()),
    )


def work_mode_share(postings: DataFrame) -> DataFrame:
    """Return the number and percentage of postings per work mode."""
    counts = postings.groupBy("work_mode").agg(count("*").alias("postings"))
    total = counts.select(F.sum("postings")).scalar()
    return counts.withColumn("pct", percentage(col("postings"), total)).orderBy(
        desc("postings"), "work_mode"
    )


def daily_load_volume(postings: DataFrame, num_dates: int = 30) -> DataFrame:
    """Return the posting count, distinct company count and mean skill count for each of the latest load dates.

    The dates are found first by reading only ``load_date``, so the main scan can skip all earlier postings.
    """
    latest_dates = (
        postings.select("load_date")
        .distinct()
        .orderBy(desc("load_date"))
        .limit(num_dates)
    )
    return (
        postings.filter(
            col("load_date") >= latest_dates.agg(F.min("load_date")).scalar()
        )
        .groupBy("load_date")
        .agg(
            count("*").alias("jobs_loaded"),
            count_distinct("company_id").alias("companies"),
            rounded_mean("skill_count", 1).cast("double").alias("avg_skills_per_job"),
        )
        .orderBy(desc("load_date"))
        .limit(num_dates)
    )


def running_total_jobs(postings: DataFrame) -> DataFrame:
    """Return the posting count per load date and its running total. The window input has one row per day."""
    daily = postings.groupBy("load_date").agg(count("*").alias("jobs"))
    return daily.withColumn(
        "running_jobs", F.sum("jobs").over(Window.orderBy("load_date"))
    )


def top_hiring_companies(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Rank all hiring companies by posting count, including their mean salary and latest load date."""
    return (
        _company_totals(postings, companies)
        .select(
            "company_name",
            col("postings").alias("open_postings"),
            rounded_ratio(col("salary_sum"), "salaried", 0)
            .cast("double")
            .alias("avg_salary"),
            "last_seen",
        )
        .orderBy(desc("open_postings"), "company_name")
    )


def top_senior_employers(
    postings: DataFrame, companies: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top companies by number of senior-level postings."""
    return (
        _company_totals(postings.filter(col("experience_level") == "senior"), companies)
        .select("company_name", col("postings").alias("senior_roles"))
        .orderBy(desc("senior_roles"), "company_name")
        .limit(limit)
    )


def _company_totals(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate postings per company name, pre-aggregating by id so that high-volume agencies do not skew the join."""
    totals_by_id = postings.groupBy("company_id").agg(
        count("*").alias("postings"),
        F.sum("salary_avg").alias("salary_sum"),
        count("salary_avg").alias("salaried"),
        F.max("load_date").alias("last_seen"),
    )
    sums = (F.sum(name).alias(name) for name in ("postings", "salary_sum", "salaried"))
    return (
        totals_by_id.join(companies, "company_id")
        .groupBy("company_name")
        .agg(*sums, F.max("last_seen").alias("last_seen"))
    )


def warehouse_freshness(
    postings: DataFrame, today: date, max_lag_days: int = 1
) -> DataFrame:
    """Return one row with the latest load date, its lag in days, and whether the lag is within ``max_lag_days``."""
    return (
        postings.agg(F.max("load_date").alias("last_load_date"))
        .withColumn("lag_days", datediff(lit(today), "last_load_date"))
        .withColumn("on_time", (col("lag_days") <= max_lag_days).eqNullSafe(True))
    )
