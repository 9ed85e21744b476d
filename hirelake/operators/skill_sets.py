"""Skill co-occurrence and frequent itemset analysis.

A posting's skill set is bounded by the skill dimension, and there are far fewer distinct sets than postings.
Postings are therefore pre-aggregated by skill set, so the combinatorial work runs once per set.
"""

import json
import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    count,
    desc,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    product,
    size,
    sort_array,
    when,
    xxhash64,
)

from hirelake.sources.scratch import Materialise, materialise
from hirelake.sources.tables import empty_table, literal_table

FREQUENT_SETS_SCHEMA = {
    "skill_set": "string",
    "set_size": "int",
    "postings": "bigint",
    "support": "double",
    "lift": "double",
}
LEARNING_STEPS_SCHEMA = {
    "step": "int",
    "skill_name": "string",
    "newly_reached": "bigint",
    "total_reached": "bigint",
}


def _skills_per_posting(job_skills: DataFrame) -> DataFrame:
    by_posting = (
        job_skills.select("job_id", "skill_name")
        .repartition("job_id")
        .groupBy("job_id")
    )
    return by_posting.agg(sort_array(collect_set("skill_name")).alias("skills")).select(
        "skills"
    )


def skill_profiles(job_skills: DataFrame) -> DataFrame:
    """Count the ``postings`` for each distinct, sorted set of ``skills``."""
    return (
        _skills_per_posting(job_skills)
        .groupBy("skills")
        .agg(count("*").alias("postings"))
    )


def cooccurrence(job_skills: DataFrame, limit: int = 20) -> DataFrame:
    """Return the skill pairs that co-occur in the most postings, with ``skill_a < skill_b``."""
    subsequent_skills = F.slice("skills", col("position") + 2, size("skills"))
    return (
        skill_profiles(job_skills)
        .select("*", posexplode("skills").alias("position", "skill_a"))
        .select("skill_a", explode(subsequent_skills).alias("skill_b"), "postings")
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("postings").alias("together"))
        .orderBy(desc("together"), "skill_a", "skill_b")
        .limit(limit)
    )


def frequent_sets(
    job_skills: DataFrame, min_support: float = 0.01, keep: Materialise = materialise
) -> DataFrame:
    """Return sets of two or more skills that meet ``min_support`` among postings with skills, and their lift."""
    baskets = keep(_skills_per_posting(job_skills))
    total = baskets.count()
    if total == 0:
        return empty_table(job_skills.sparkSession, FREQUENT_SETS_SCHEMA)
    # Subtract 0.5 from the minimum count so that floating-point error cannot exclude a set exactly at the threshold.
    min_count = math.ceil(Fraction(str(min_support)) * total)
    fp_growth = FPGrowth(itemsCol="skills", minSupport=(min_count - 0.5) / total)
    itemsets = keep(fp_growth.fit(baskets).freqItemsets)

    skill_support = itemsets.filter(size("items") == 1).select(
        col("items")[0].alias("skill"), (col("freq") / total).alias("share")
    )
    support = col("freq") / total
    return (
        itemsets.filter(size("items") > 1)
        .select(
            sort_array("items").alias("skills"), "freq", explode("items").alias("skill")
        )
        .join(skill_support, "skill")
        .groupBy("skills", "freq")
        .agg(product("share").alias("support_by_chance"))
        .select(
            array_join("skills", ",").alias("skill_set"),
            size("skills").alias("set_size"),
            col("freq").alias("postings"),
            support.alias("support"),
            (support / col("support_by_chance")).alias("lift"),
        )
    )


def learning_order(job_skills: DataFrame, keep: Materialise = materialise) -> DataFrame:
    """Order skills greedily, choosing at each step the one that covers the most additional postings.

    A posting is covered once all its skills are learned. Ties are broken by highest total posting count,
    then by skill name in ascending order.

    Two counts per skill are collected up front, one row per output row. Each step then reads only the sets containing
    the chosen skill from a table sorted by skill, and skips the lookup if all of those sets are now covered.
    """
    by_skill = skill_profiles(job_skills).withColumn("skill", explode("skills"))
    index = keep(
        by_skill.repartitionByRange("skill", xxhash64("skills")).sortWithinPartitions(
            "skill"
        )
    )
    single_skill_count = F.sum(when(size("skills") == 1, col("postings")).otherwise(0))
    counts = index.groupBy("skill").agg(single_skill_count, F.sum("postings")).collect()
    gains, mentions = ({row.skill: row[column] for row in counts} for column in (1, 2))

    steps, total_covered = [], 0
    while gains:
        best_skill = min(
            gains, key=lambda skill: (-gains[skill], -mentions[skill], skill)
        )
        total_covered += (newly_covered := gains.pop(best_skill))
        steps.append((len(steps) + 1, best_skill, newly_covered, total_covered))
        if newly_covered < mentions[best_skill]:
            learned = from_json(
                lit(json.dumps([step[1] for step in steps])), "array<string>"
            )
            affected = index.filter(col("skill") == best_skill).withColumn(
                "missing", array_except("skills", learned)
            )
            gain_increments = (
                affected.filter(size("missing") == 1)
                .groupBy(get("missing", 0))
                .sum("postings")
            )
            for skill, posting_count in gain_increments.collect():
                gains[skill] += posting_count
    return literal_table(job_skills.sparkSession, LEARNING_STEPS_SCHEMA, steps)
