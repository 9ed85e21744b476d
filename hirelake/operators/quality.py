"""Data quality: row-level validation rules and a batch-level quality gate.

A row with a null ``record_pos`` is only a batch marker. It lets an empty file be evaluated, and pass the gate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnan,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from hirelake.functions.evaluation import once
from hirelake.functions.times import parse_iso_timestamp, whole_days_between
from hirelake.operators.groups import (
    count_distinct_rows,
    top_n_per_group,
    null_safe_join,
)
from hirelake.operators.lookups import with_shuffle_hint
from hirelake.schemas import ROW_KEY

SALARY_COLUMNS = ("salary_min", "salary_avg", "salary_max")
VALIDATION_COLUMNS = ("valid", "problems", "freshness", "warning")


@dataclass(frozen=True)
class QualityRules:
    """Validation rules and thresholds for rows and batches.

    ``max_age_days=None`` disables date warnings. ``typed_fields`` applies to rows parsed from JSON that
    have a ``wrong_types`` column; see ``operators.deliveries``.
    """

    required: Sequence[str] = ("job_id", "title", "company")
    min_salary: float = 1_000
    max_salary: float = 2_000_000
    max_age_days: int | None = 90
    min_pass_rate: float = 0.8
    listed_rows: int = 50
    typed_fields: Sequence[str] = ()


DEFAULT_RULES = QualityRules()


def _checks(rules: QualityRules) -> dict[str, Column]:
    """Map each error code to a non-null condition that is true when a row violates the rule."""
    checks = {
        f"missing_{name}": isnull(name) | (octet_length(name) == 0)
        for name in rules.required
    }
    checks |= {
        f"{name}_wrong_type": array_contains("wrong_types", name)
        for name in rules.typed_fields
    }
    # Spark orders NaN above every number, so exclude it from the comparison.
    min_exceeds_max = (col("salary_min") > col("salary_max")) & ~isnan("salary_min")
    checks["min_above_max"] = min_exceeds_max.eqNullSafe(True)
    for name in SALARY_COLUMNS:
        in_bounds = col(name).between(rules.min_salary, rules.max_salary)
        checks[f"{name}_out_of_bounds"] = in_bounds.eqNullSafe(False)
    return checks


def is_valid(rules: QualityRules = DEFAULT_RULES) -> Column:
    """Return whether a row passes every rule. Dates never make a row invalid."""
    return ~reduce(or_, _checks(rules).values())


def validate(rows: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Add a ``valid`` flag and ``problems``, the error codes of all rules the row violates."""
    checks = _checks(rules)
    problems = array_compact(
        array(*(when(is_violated, code) for code, is_violated in checks.items()))
    )
    return rows.withColumns(
        {"valid": ~reduce(or_, checks.values()), "problems": problems}
    )


def with_freshness(
    validated: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``age_days`` at landing time, a ``freshness`` status, and a ``warning`` flag set only on valid rows."""
    age = col("age_days")
    freshness = (
        when(col("posted_at").isNull() | (col("posted_at") == ""), "missing")
        .when(age.isNull(), "unreadable")
        .when(age < 0, "future")
        .when(age > lit(rules.max_age_days), "stale")
        .otherwise("fresh")
    )
    has_date_warning = ~col("freshness").isin("missing", "fresh") & lit(
        rules.max_age_days is not None
    )
    return (
        validated.withColumn(
            "posted_instant", once(parse_iso_timestamp(col("posted_at")))
        )
        .withColumn("age_days", whole_days_between("posted_instant", "landed_at"))
        .withColumn("freshness", freshness)
        .withColumn("warning", col("valid") & has_date_warning)
        .drop("posted_instant")
    )


def evaluate_quality_gate(
    rows: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return one result per batch with its row counts, ``pass_rate`` and ``accepted`` flag."""
    counts = count_distinct_rows(
        rows, ["batch_id"], {"total": lit(True), "valid": is_valid(rules)}
    )
    return _with_gate_result(counts, rules)


def _with_gate_result(counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the gate result. The threshold applies to the reported pass rate, rounded half-even to four decimals."""
    return (
        counts.withColumn("invalid", col("total") - col("valid"))
        .withColumn(
            "pass_rate", coalesce(bround(try_divide("valid", "total"), 4), lit(1.0))
        )
        .withColumn("accepted", col("pass_rate") >= rules.min_pass_rate)
    )


def rejected_batches(rows: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the ``batch_id`` of every batch that fails the quality gate."""
    return (
        evaluate_quality_gate(rows, rules).filter(~col("accepted")).select("batch_id")
    )


def loadable_rows(
    rows: DataFrame, rejected: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid rows, excluding ``rejected`` batches. Duplicates are kept because merges are idempotent.

    Rejected batches are few. Pass them as a materialised table so that Spark broadcasts them, size
    permitting, instead of shuffling the rows.
    """
    return rows.filter(col("record_pos").isNotNull() & is_valid(rules)).join(
        rejected, "batch_id", "left_anti"
    )


def quality_reports(rows: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the quality gate results with ``warning_count`` and each batch's first ``errors`` and ``warnings``.

    Each entry holds a row's ``record_pos``, ``job_id`` and ``problems``. The lists are capped; the counts are not.
    """
    return summarise_validation(with_freshness(validate(rows, rules), rules), rules)


def summarise_validation(
    validated: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Build ``quality_reports`` from rows that are already validated.

    The input must have the ``VALIDATION_COLUMNS`` added by ``validate`` and ``with_freshness``.
    """
    conditions = {
        "total": lit(True),
        "valid": col("valid"),
        "warning_count": col("warning"),
    }
    gate_results = _with_gate_result(
        count_distinct_rows(validated, ["batch_id"], conditions), rules
    )

    problems = when(col("valid"), array("freshness")).otherwise(col("problems"))
    flagged = validated.filter(
        col("record_pos").isNotNull() & (~col("valid") | col("warning"))
    )
    entries = flagged.select(
        *ROW_KEY, "valid", "job_id", problems.alias("problems")
    ).distinct()
    entry = struct("record_pos", "job_id", "problems")
    issue_samples = (
        top_n_per_group(
            entries, ["batch_id", "valid"], [col("record_pos")], rules.listed_rows
        )
        .groupBy("batch_id")
        .agg(
            sort_array(collect_list(when(~col("valid"), entry))).alias("errors"),
            sort_array(collect_list(when(col("valid"), entry))).alias("warnings"),
        )
    )
    return gate_results.join(
        with_shuffle_hint(issue_samples), "batch_id", "left"
    ).withColumns({name: coalesce(name, array()) for name in ("errors", "warnings")})


def problems_by_source(
    rows: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the failed row count, failure rate and affected batch counts per week, source and error code."""
    weekly = rows.withColumn("week_start", trunc(to_date("landed_at"), "week"))
    checked_counts = count_distinct_rows(
        weekly, ["week_start", "source"], {"checked": lit(True)}
    )
    violations = (
        validate(weekly, rules)
        .filter(~col("valid"))
        .withColumn("problem", explode("problems"))
    )
    failures = (
        count_distinct_rows(
            violations,
            ["week_start", "source", "problem", "batch_id"],
            {"failed": lit(True)},
        )
        .join(
            evaluate_quality_gate(rows, rules).select("batch_id", "accepted"),
            "batch_id",
        )
        .groupBy("week_start", "source", "problem")
        .agg(
            F.sum("failed").alias("failed"),
            count("*").alias("batches"),
            count_if(~col("accepted")).alias("rejected_batches"),
        )
    )
    return null_safe_join(failures, checked_counts, ["week_start", "source"]).select(
        "week_start",
        "source",
        "problem",
        "failed",
        "checked",
        (col("failed") / col("checked")).alias("failure_rate"),
        "batches",
        "rejected_batches",
    )


def load_metrics(gate_results: DataFrame) -> DataFrame:
    """Return three metrics per batch: pass rate, invalid row count, and either rows loaded or a rejection."""

    def build_metric(name: str, value: Column, unit: str = "Count") -> Column:
        return struct(
            lit(name).alias("metric"),
            value.cast("double").alias("value"),
            lit(unit).alias("unit"),
        )

    metrics = array(
        build_metric("dq_pass_rate", col("pass_rate"), unit="None"),
        build_metric("dq_invalid_records", col("invalid")),
        when(col("accepted"), build_metric("rows_loaded", col("valid"))).otherwise(
            build_metric("dq_batch_rejected", lit(1))
        ),
    )
    return gate_results.select(
        "batch_id", col("landed_at").alias("ts"), inline(metrics)
    ).select("batch_id", "metric", "ts", "value", "unit")
