"""The retrieval reports in DuckDB SQL."""

_ENTITIES = "[e FOR e IN sub_questions[1].entities IF e IS NOT NULL]"


def _cosine_similarity_sql(left: str, right: str) -> str:
    def dot(a: str, b: str) -> str:
        return f"list_sum([coalesce(pair[1]::DOUBLE * pair[2]::DOUBLE, 'NaN') FOR pair IN list_zip({a}, {b})])"

    similarity = (
        f"{dot(left, right)} / (sqrt({dot(left, left)}) * sqrt({dot(right, right)}))"
    )
    return f"[if(isfinite(value), value, 0) FOR value IN [{similarity}]][1]"


def _letter_counts_sql(text: str) -> str:
    without_letter = f"replace(replace({text}, chr((97 + i)::INTEGER), ''), chr((65 + i)::INTEGER), '')"
    return f"[(strlen({text}) - strlen({without_letter}))::FLOAT FOR i IN range(26)]"


def _rank_passages_sql(query_vector: str, passage_vector: str) -> str:
    return f"""(
    SELECT *, {_cosine_similarity_sql("asked", "offered")} AS score, coalesce(passage.is_gold, false) AS is_gold,
           entity <> '' AND length(passage.title) < 20 AND contains(lower(passage.title), lower(entity)) AS is_target,
           (row_number() OVER (PARTITION BY question_id, model ORDER BY round(score, 6) DESC, passage_no))::INTEGER
               AS passage_rank
    FROM (
        SELECT question_id, model, passage_no, passage, len({_ENTITIES}) > 0 AS has_query,
               sub_questions[1].entities[1] AS entity, {query_vector} AS asked, {passage_vector} AS offered
        FROM (SELECT * EXCLUDE (contexts), unnest(contexts) AS passage,
                     generate_subscripts(contexts, 1)::INTEGER AS passage_no
              FROM (SELECT *, unnest(['base', 'challenger']) AS model FROM qa_samples))
    ))"""


def _metrics_sql(ranked_sql: str) -> str:
    return f"""(
    SELECT question_id, model, count(*) FILTER (is_gold) AS gold, count(*) FILTER (NOT is_gold) AS distractors,
           avg(score) FILTER (is_gold) AS gold_mean, avg(score) FILTER (NOT is_gold) AS distractor_mean,
           gold_mean - distractor_mean AS separation, count(*) FILTER (is_gold AND passage_rank <= 5) AS hits,
           hits / nullif(gold, 0) AS recall, min(passage_rank) FILTER (is_target) AS target_rank, has_query
    FROM {ranked_sql} GROUP BY question_id, model, has_query)"""


def _join_model_metrics_sql(ranked_sql: str) -> str:
    return f"""{_metrics_sql(ranked_sql)} b JOIN {_metrics_sql(ranked_sql)} c USING (question_id)
    WHERE b.model = 'base' AND c.model = 'challenger' AND b.gold > 0 AND b.distractors > 0"""


def _model_choice_sql(ranked_sql: str) -> str:
    return f"""
SELECT count(*) AS questions, avg(b.recall) AS base_recall, avg(c.recall) AS challenger_recall,
       round(challenger_recall - base_recall, 9) AS recall_gain,
       avg(b.separation) AS base_separation, avg(c.separation) AS challenger_separation,
       round(challenger_separation - base_separation, 9) AS separation_gain,
       if(least(recall_gain, separation_gain) > 0 OR recall_gain > 0.05, 'challenger', 'base') AS choice
FROM {_join_model_metrics_sql(ranked_sql)} AND b.has_query
"""


def _is_valid_vector_sql(vector: str) -> str:
    max_abs = f"list_max([abs(x) FOR x IN {vector}])"
    return f"len({vector}) = 32 AND list_count({vector}) = 32 AND {max_abs} > 0 AND isfinite({max_abs})"


RANKED_PASSAGES = _rank_passages_sql(
    "if(model = 'base', base_vec, challenger_vec)",
    "if(model = 'base', passage.base_vec, passage.challenger_vec)",
)

_RANKED_BY_TEXT = _rank_passages_sql(
    _letter_counts_sql(
        f"if(model = 'base', '', 'query: ') || array_to_string({_ENTITIES}, ' ')"
    ),
    _letter_counts_sql(
        "if(model = 'base', '', 'passage: ') || coalesce(passage.text, '')"
    ),
)

ENTITY_QUERIES = f"""
SELECT question_id, array_to_string({_ENTITIES}, ' ') AS query_text, len({_ENTITIES})::INTEGER AS entities
FROM qa_samples WHERE len({_ENTITIES}) > 0
"""

PASSAGE_EMBEDDING = f"""
SELECT question_id, passage_no, model, {_letter_counts_sql("if(model = 'base', '', prefix) || text")} AS vector
FROM (
    SELECT *, unnest(['base', 'challenger']) AS model FROM (
        SELECT question_id, 0 AS passage_no, 'query: ' AS prefix, query_text AS text FROM ({ENTITY_QUERIES})
        UNION ALL
        SELECT question_id, generate_subscripts(contexts, 1)::INTEGER, 'passage: ', unnest(contexts).text
        FROM qa_samples
    )
) WHERE text IS NOT NULL
"""

TOP_PASSAGES = f"""
SELECT question_id, model, passage_rank, passage_no, score, left(passage.title, 50) AS title,
       if(is_gold, '[GOLD]', '[DIST]') AS marker
FROM {RANKED_PASSAGES} WHERE passage_rank <= 5
"""

TARGET_PASSAGE_RANK = f"""
SELECT question_id, model, passage_rank AS target_rank, score AS target_score, passage_no
FROM (SELECT question_id, unnest(['base', 'challenger']) AS model FROM qa_samples
      WHERE sub_questions[1].entities[1] <> '')
LEFT JOIN (SELECT * FROM {RANKED_PASSAGES} WHERE is_target) USING (question_id, model)
QUALIFY row_number() OVER (PARTITION BY question_id, model ORDER BY passage_rank) = 1
"""

QUESTION_METRICS = (
    f"SELECT * EXCLUDE (target_rank, has_query) FROM {_metrics_sql(RANKED_PASSAGES)}"
)

RETRIEVAL_MODEL_CHOICE = _model_choice_sql(RANKED_PASSAGES)

RETRIEVAL_EVAL_FROM_TEXT = f"""
SELECT unnest(['base', 'challenger']) AS model, questions, unnest([base_recall, challenger_recall]) AS mean_recall,
       unnest([base_separation, challenger_separation]) AS mean_separation,
       unnest([choice = 'base', choice = 'challenger']) AS chosen
FROM ({_model_choice_sql(_RANKED_BY_TEXT)})
"""

RETRIEVAL_MODEL_VOTE = f"""
SELECT question_id, b.target_rank - c.target_rank AS rank_gain, c.separation - b.separation AS separation_gain,
       (c.hits - b.hits)::INTEGER AS hit_gain,
       if(rank_gain > 0, 1, 0) + if(round(separation_gain, 9) > 0, 1, 0) + if(hit_gain > 0, 1, 0) AS votes,
       if(votes >= 2, 'challenger', 'base') AS winner
FROM {_join_model_metrics_sql(RANKED_PASSAGES)}
"""

RECALL_CURVE = f"""
SELECT model, k, count(*) AS questions, avg(hits / gold) AS mean_recall, avg((hits > 0)::INTEGER) AS hit_rate
FROM (
    SELECT model, k, count(*) FILTER (is_gold) AS gold, count(*) FILTER (is_gold AND passage_rank <= k) AS hits
    FROM (SELECT question_id, model, is_gold, passage_rank, unnest(range(1, 11))::INTEGER AS k FROM {RANKED_PASSAGES})
    GROUP BY question_id, model, k HAVING gold BETWEEN 1 AND count(*) - 1
) GROUP BY model, k
"""

POOLED_PASSAGE_SEARCH = f"""
WITH pool AS MATERIALIZED (
    SELECT source_question_id, passage_no, passage.is_gold, passage.challenger_vec::DOUBLE[] AS vector FROM (
        SELECT question_id AS source_question_id, generate_subscripts(contexts, 1)::INTEGER AS passage_no,
               unnest(contexts) AS passage
        FROM qa_samples
    ) WHERE {_is_valid_vector_sql("passage.challenger_vec")}
),
queries AS MATERIALIZED (
    SELECT question_id, challenger_vec::DOUBLE[] AS vector FROM qa_samples WHERE {_is_valid_vector_sql("challenger_vec")}
)
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, source_question_id, passage_no))
           ::INTEGER AS passage_rank,
       source_question_id, passage_no, score, source_question_id = question_id AND is_gold IS TRUE AS own_gold
FROM (SELECT * EXCLUDE (vector), list_cosine_similarity(queries.vector, pool.vector) AS score FROM queries, pool)
QUALIFY passage_rank <= 5
"""
