"""Extract skills, seniority and work mode from posting text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_union,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    lit,
    lower,
    size,
)

from hirelake.functions.matching import match_all_labels, match_first_label
from hirelake.functions.text import null_if_empty
from hirelake.functions.times import format_iso_timestamp
from hirelake.schemas import ROW_KEY
from hirelake.vocabulary import DEFAULT_VOCABULARY, UNKNOWN, Labels, Vocabulary

SEARCHED_COLUMNS = ("title", "description", "location")


def search_text() -> Column:
    """Return the non-empty title, description and location, joined with spaces and lower-cased."""
    return lower(concat_ws(" ", *map(null_if_empty, SEARCHED_COLUMNS)))


def enrich(
    postings: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add the feature columns without a shuffle, using ``landed_at`` as the extraction timestamp."""
    text = col("search_text")
    return (
        postings.withColumn("search_text", search_text())
        .withColumns(
            {
                "skills": match_all_labels(text, vocabulary.skills),
                "experience_level": match_first_label(text, vocabulary.levels, UNKNOWN),
                "work_mode": match_first_label(text, vocabulary.modes, UNKNOWN),
                "feature_extracted_at": format_iso_timestamp("landed_at"),
            }
        )
        .withColumn("skill_count", size("skills"))
        .drop("search_text")
    )


def vocabulary_impact(postings: DataFrame, before: Labels, after: Labels) -> DataFrame:
    """For each skill in either vocabulary, count the postings matched before and after, and those gained and lost."""
    changed = {
        skill: terms
        for skill, terms in after.items()
        if set(terms) != set(before.get(skill, ()))
    }
    unchanged = lit([skill for skill in after if skill not in changed]).cast(
        "array<string>"
    )
    text = col("search_text")
    tagged = (
        postings.select(*ROW_KEY, search_text().alias("search_text"))
        .select(
            *ROW_KEY,
            match_all_labels(text, before).alias("before"),
            match_all_labels(text, changed).alias("retagged")
        )
        .distinct()
        .withColumn("after", concat(array_intersect("before", unchanged), "retagged"))
        .withColumn("skill", explode(array_union("before", "after")))
    )
    was_tagged = array_contains("before", col("skill"))
    is_tagged = array_contains("after", col("skill"))
    all_skills = postings.sparkSession.range(1).select(
        explode(lit([*before, *after])).alias("skill")
    )
    return (
        tagged.unionByName(all_skills, allowMissingColumns=True)
        .groupBy("skill")
        .agg(
            count_if(was_tagged).alias("postings_before"),
            count_if(is_tagged).alias("postings_after"),
            count_if(is_tagged & ~was_tagged).alias("gained"),
            count_if(was_tagged & ~is_tagged).alias("lost"),
        )
    )
