"""Spark ML models that impute missing posting values and cluster postings into role families."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    array_size,
    asinh,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    mode,
    regexp_extract_all,
    sinh,
    sort_array,
    transform,
    when,
)

from hirelake.operators.groups import null_safe_join
from hirelake.session import run_concurrently
from hirelake.sources.scratch import Materialise, materialise
from hirelake.vocabulary import LEVEL_PATTERNS

LEVELS = list(LEVEL_PATTERNS)

# Feature hashing keeps every token. Using many more buckets than tokens makes collisions rare, and the cap
# on the number of features bounds the model size.
_HASH_BUCKETS_PER_TOKEN = 64
_MAX_FEATURES = 1 << 22

# Regularisation strength as a pseudo-count of postings, so the penalty shrinks as the training set grows.
_PRIOR_POSTINGS = 10


@dataclass(frozen=True)
class ModelResult:
    """A model's per-posting predictions and a small table of evaluation metrics."""

    predictions: DataFrame
    evaluation: DataFrame


def estimate_salaries(
    postings: DataFrame,
    links: DataFrame,
    test_start_date: date,
    keep: Materialise = materialise,
) -> ModelResult:
    """Predict each posting's salary from its skills, experience level, work mode, location and title.

    Uses ridge regression on log salary, since features affect salary multiplicatively. The model is trained
    on postings loaded before ``test_start_date`` and evaluated on the rest against a baseline that predicts
    the mean salary for the posting's level.
    """
    tokens = concat(
        _common_feature_tokens(),
        array(_feature_token("experience_level")),
        _words("title"),
    )
    dataset = keep(
        _with_skill_ids(postings, links, "left").select(
            "job_id",
            _split(col("salary_avg").isNotNull(), test_start_date),
            "salary_avg",
            "experience_level",
            tokens.alias("traits"),
            asinh(col("salary_avg").cast("double")).alias("label"),
        )
    )
    train = dataset.filter(col("split") == "train")
    train_size, min_label, mean_label, max_label = train.agg(
        count("*"), F.min("label"), avg("label"), F.max("label")
    ).first()
    if train_size and min_label < max_label:
        encoder = _build_token_encoder(train)
        ridge = LinearRegression(
            regParam=_PRIOR_POSTINGS / train_size,
            standardization=False,
            solver="l-bfgs",
        )
        predictions = ridge.fit(encoder.transform(train)).transform(
            encoder.transform(dataset)
        )
        estimate = least(greatest("prediction", lit(min_label)), lit(max_label))
    else:
        predictions = dataset
        estimate = lit(mean_label or 0.0)
    scored = keep(
        predictions.select(
            "job_id",
            "split",
            "salary_avg",
            "experience_level",
            sinh(estimate).alias("predicted_salary"),
        )
    )
    return ModelResult(scored.drop("experience_level"), _salary_errors(scored))


def _salary_errors(scored: DataFrame) -> DataFrame:
    salary = col("salary_avg").cast("double")
    train, test = (scored.filter(col("split") == name) for name in ("train", "test"))
    level_means = train.groupBy("experience_level").agg(avg(salary).alias("level_mean"))
    baseline = coalesce("level_mean", train.select(avg(salary)).scalar())
    return (
        null_safe_join(test, level_means, ["experience_level"], "left")
        .withColumn("baseline", baseline)
        .agg(
            count("*").alias("test_rows"),
            avg(F.abs(salary - col("predicted_salary"))).alias("model_mae"),
            avg(F.abs(salary - col("baseline"))).alias("baseline_mae"),
        )
    )


def infer_levels(
    postings: DataFrame,
    links: DataFrame,
    test_start_date: date,
    keep: Materialise = materialise,
) -> ModelResult:
    """Predict each posting's seniority from its salary, skills, work mode and location, never from its title.

    Uses multinomial logistic regression. The model is trained on postings loaded before ``test_start_date``
    and evaluated on the rest against a majority-class baseline.
    """
    level = col("experience_level")
    salary = coalesce(
        "salary_avg",
        (col("salary_min") + col("salary_max")) / 2,
        "salary_min",
        "salary_max",
    )
    # Skills and location are weak predictors of seniority on their own; they give context to a known salary.
    tokens = when(salary.isNull(), lit(["no_pay"])).otherwise(_common_feature_tokens())
    dataset = keep(
        _with_skill_ids(postings, links, "left").select(
            "job_id",
            _split(level.isin(LEVELS), test_start_date),
            level,
            tokens.alias("traits"),
            asinh(salary.cast("double")).alias("log_pay"),
            coalesce(array_size("skill_ids"), lit(0)).alias("skills"),
            (array_position(lit(LEVELS), level) - 1).alias("label"),
        )
    )
    train = dataset.filter(col("split") == "train")
    train_size, mean_log_pay = train.agg(count("*"), avg("log_pay")).first()
    if train_size:
        dataset = dataset.withColumn(
            "log_pay", coalesce(col("log_pay") - (mean_log_pay or 0.0), lit(0.0))
        )
        stages = [
            _build_token_encoder(train).setOutputCol("trait_vector"),
            VectorAssembler(
                inputCols=["log_pay", "skills", "trait_vector"], outputCol="features"
            ),
            LogisticRegression(family="multinomial", regParam=1 / train_size, tol=1e-4),
        ]
        predictions = (
            Pipeline(stages=stages)
            .fit(dataset.filter(col("split") == "train"))
            .transform(dataset)
        )
    else:
        predictions = dataset.withColumn("prediction", lit(0))
    predicted_level = lit(LEVELS)[col("prediction").cast("int")].alias(
        "predicted_level"
    )
    scored = keep(predictions.select("job_id", "split", level, predicted_level))
    return ModelResult(scored, _level_accuracy(scored))


def _level_accuracy(scored: DataFrame) -> DataFrame:
    level = col("experience_level")
    train, test = (scored.filter(col("split") == name) for name in ("train", "test"))
    majority_class = train.select(mode(level, deterministic=True)).scalar()
    return test.withColumn("baseline", majority_class).agg(
        count("*").alias("test_rows"),
        avg((level == col("predicted_level")).cast("int")).alias("model_accuracy"),
        avg((level == col("baseline")).cast("int")).alias("baseline_accuracy"),
    )


def cluster_profiles(
    postings: DataFrame,
    links: DataFrame,
    num_clusters: int = 6,
    restarts: int = 4,
    keep: Materialise = materialise,
) -> ModelResult:
    """Cluster postings that have skill links by their skill set, using k-means.

    Identical sets are first deduplicated into weighted points, so iteration cost depends only on the number
    of distinct sets. The restart with the lowest training cost is used. The evaluation reports each
    cluster's size and the share of its postings that list each skill.
    """
    posting_skills = keep(_with_skill_ids(postings.select("job_id"), links, "inner"))
    profiles = keep(
        posting_skills.groupBy("skill_ids").agg(count("*").alias("postings"))
    )
    if num_skills := profiles.select(explode("skill_ids")).distinct().count():
        encoder = CountVectorizer(
            inputCol="skill_ids",
            outputCol="features",
            binary=True,
            vocabSize=num_skills,
        )
        points = encoder.fit(profiles).transform(profiles)
        estimators = [
            KMeans(k=num_clusters, weightCol="postings", seed=seed)
            for seed in range(restarts)
        ]
        models = run_concurrently(
            points.sparkSession,
            *(partial(estimator.fit, points) for estimator in estimators),
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(points)
    else:
        assignments = profiles.withColumn("prediction", lit(0))
    assignments = keep(
        assignments.select(
            "skill_ids", "postings", col("prediction").alias("cluster_id")
        )
    )
    predictions = posting_skills.join(assignments, "skill_ids").select(
        "job_id", "link_count", "cluster_id"
    )
    return ModelResult(predictions, _summarise_clusters(assignments))


def _summarise_clusters(assignments: DataFrame) -> DataFrame:
    sizes = assignments.groupBy("cluster_id").agg(
        F.sum("postings").alias("cluster_size")
    )
    return (
        assignments.withColumn(
            "skill_id", explode(col("skill_ids").cast("array<bigint>"))
        )
        .groupBy("cluster_id", "skill_id")
        .agg(F.sum("postings").alias("postings"))
        .join(sizes, "cluster_id")
        .select(
            "cluster_id",
            "cluster_size",
            "skill_id",
            (col("postings") / col("cluster_size")).alias("share"),
        )
    )


def _with_skill_ids(postings: DataFrame, links: DataFrame, how: str) -> DataFrame:
    skill_ids = (
        sort_array(collect_set("skill_id")).cast("array<string>").alias("skill_ids")
    )
    per_posting = (
        links.repartition("job_id")
        .groupBy("job_id")
        .agg(skill_ids, count("*").alias("link_count"))
    )
    return postings.join(per_posting, "job_id", how)


def _split(is_labelled: Column, test_start_date: date) -> Column:
    by_date = when(col("load_date") < test_start_date, "train").otherwise("test")
    return when(is_labelled, by_date).otherwise("unlabelled").alias("split")


def _feature_token(column: str) -> Column:
    return concat_ws("=", lit(column), column)


def _words(column: str) -> Column:
    words = regexp_extract_all(
        lower(coalesce(column, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    return transform(words, lambda word: concat(lit(f"{column}~"), word))


def _common_feature_tokens() -> Column:
    return concat(
        coalesce("skill_ids", array()),
        array(_feature_token("work_mode")),
        _words("location"),
    )


def _build_token_encoder(train: DataFrame) -> HashingTF:
    (vocab_size,) = (
        train.select(explode("traits").alias("trait"))
        .agg(approx_count_distinct("trait"))
        .first()
    )
    num_features = min(
        1 << (_HASH_BUCKETS_PER_TOKEN * vocab_size).bit_length(), _MAX_FEATURES
    )
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features, binary=True
    )
