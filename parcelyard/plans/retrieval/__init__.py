"""Evaluation of text-embedding models on questions with labelled candidate passages."""

from parcelyard.plans.retrieval.embedding import (
    entity_queries,
    passage_embedding,
    retrieval_eval_from_text,
    run_passage_embedding,
)
from parcelyard.plans.retrieval.metrics import (
    question_metrics,
    recall_curve,
    retrieval_model_choice,
    retrieval_model_vote,
)
from parcelyard.plans.retrieval.pool import pooled_passage_search, pooled_search_approx
from parcelyard.plans.retrieval.ranking import target_passage_rank, top_passages
from parcelyard.plans.retrieval.reranker import passage_reranker

__all__ = [
    "entity_queries",
    "passage_embedding",
    "passage_reranker",
    "pooled_passage_search",
    "pooled_search_approx",
    "question_metrics",
    "recall_curve",
    "retrieval_eval_from_text",
    "retrieval_model_choice",
    "retrieval_model_vote",
    "run_passage_embedding",
    "target_passage_rank",
    "top_passages",
]
