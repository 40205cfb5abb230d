"""A passage reranker trained on gold labels, combining similarity from both embedding models with text features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, pushdown_barrier
from parcelyard.functions.vectors import cosine_similarity, dot
from parcelyard.plans.retrieval.ranking import MODELS
from parcelyard.scratch import materialize
from parcelyard.sources.warehouse import read_table


def build_passage_features(questions: DataFrame) -> DataFrame:
    """Return one row per passage with its ``is_gold`` label and label-independent numeric features in ``signals``."""
    entities = F.transform(
        F.flatten(F.array_compact("sub_questions.entities")), lambda name: F.lower(name)
    )
    query_features = F.struct(
        _words("question").alias("words"),
        F.filter(entities, lambda name: name != "").alias("entities"),
        *(_cosines(model).alias(model) for model in MODELS),
    )
    candidates = F.arrays_zip(
        "contexts.title",
        "contexts.text",
        "contexts.is_gold",
        *(f"asked.{m}" for m in MODELS),
    )
    passages = (
        questions.withColumn("asked", pushdown_barrier(query_features))
        .withColumn(
            "best",
            pushdown_barrier(
                F.struct(*(F.array_max(f"asked.{m}").alias(m) for m in MODELS))
            ),
        )
        .select(
            "question_id",
            "asked.words",
            "asked.entities",
            "best",
            candidates.alias("candidates"),
        )
        .select("*", F.posexplode("candidates").alias("index", "passage"))
    )

    features = []
    for model in MODELS:
        score = F.col("passage")[model]
        features += [
            score,
            score == 0,
            F.when(score != 0, score - F.col("best")[model]),
        ]
    title = F.lower("passage.title")
    text = F.lower("passage.text")
    for field in (title, text):
        word_overlap = F.array_size(F.array_intersect("words", _words(field)))
        features += [
            _mentions_entity(field),
            F.try_divide(word_overlap, F.array_size("words")),
            F.log1p(F.length(field)),
        ]
    features.append(F.array_contains("entities", title))
    feature_array = F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )
    passage_no = (F.col("index") + 1).alias("passage_no")
    return passages.select(
        "question_id", passage_no, "passage.is_gold", feature_array.alias("signals")
    )


def passage_reranker(
    spark: SparkSession, warehouse: str, num_folds: int = 2
) -> DataFrame:
    """Predict each passage's out-of-fold probability of being a gold passage.

    Questions are hashed into folds, and each fold is scored by a logistic regression fitted on the other folds,
    which prevents label leakage within a question.
    """
    features = build_passage_features(read_table(spark, warehouse, "qa_samples"))
    passages = materialize(
        features.withColumn(
            "fold", F.pmod(F.xxhash64("question_id"), F.lit(num_folds))
        ),
        "passages",
    )
    fold = F.col("fold")
    labelled = passages.filter(F.col("is_gold").isNotNull())
    log_odds = F.coalesce(
        *(
            F.when(fold == i, _fit_log_odds(labelled.filter(fold != i)))
            for i in range(num_folds)
        )
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("gold_probability")
    return passages.select("question_id", "passage_no", probability, "is_gold")


def _fit_log_odds(training_data: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds expression over ``signals``, or 0 for empty training data."""
    if training_data.isEmpty():
        return F.lit(0.0)
    examples = training_data.select(
        array_to_vector(F.col("signals")).alias("features"),
        F.col("is_gold").cast("double").alias("label"),
    )
    model = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(examples)
    return (
        dot("signals", F.lit(model.coefficients.toArray().tolist())) + model.intercept
    )


def _cosines(model: str) -> Column:
    return F.transform(
        f"contexts.{model}_vec",
        lambda vector: cosine_similarity(f"{model}_vec", vector),
    )


def _words(text: ColumnOrName) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _mentions_entity(text: Column) -> Column:
    return F.exists("entities", lambda entity: text.contains(entity))
