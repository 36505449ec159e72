"""A toxicity classifier trained by weak supervision.

Labeling functions (lexicons and regex patterns) vote on every document. Seed lexicons are supplemented by lexicons
mined from labelled documents, if any. A label model estimates the functions' accuracies and correlations from their
votes on the whole corpus, and a linear classifier is trained on its posterior labels. Scoring needs only the classifier.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, isnull, xxhash64

from countyworks.llm.batches import map_text_batches, sanitize_text
from countyworks.llm.label_model import LabelModel, fit_label_model
from countyworks.llm.near_copies import add_near_duplicate_weights
from countyworks.llm.terms import (
    LinearClassifier,
    TermMatrix,
    fit_classifier,
    mine_lexicons,
    build_term_matrix,
    whole_word_keys,
)
from countyworks.llm.voters import SEED_LEXICONS, SEED_PATTERNS, LabelingFunctions
from countyworks.operators.frames import empty_frame, union_by_name
from countyworks.scratch import materialize, scratch_scope

# Posterior labels are quantized to this step so that their sums do not depend on the order of addition.
_LABEL_STEP = 2.0**-16


@dataclass(frozen=True)
class TrainingSettings:
    """Lexicons are mined from at most ``max_labelled`` labelled documents, and the classifier is fitted to at most
    ``max_examples`` distinct texts with their posterior labels. Both steps select up to ``max_terms`` terms per pass
    and repeat until no high-precision term remains for any uncovered toxic example. The classifier's features also
    include every term used by the labeling functions.
    """

    lexicons: Mapping[str, str] = field(default_factory=SEED_LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=SEED_PATTERNS.copy)
    mined_lexicons: int = 8
    min_precision: float = 0.8
    max_labelled: int = 20_000
    max_examples: int = 30_000
    max_terms: int = 4096
    penalty: float = 0.3
    ridge: float = 0.01


class ToxicityModel(NamedTuple):
    """The trained classifier, with the labeling functions and label model kept for inspection."""

    voters: LabelingFunctions
    label_model: LabelModel
    classifier: LinearClassifier

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts get the minimum score."""
        return map_text_batches(text, self.classifier.probabilities, "double")


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a model on ``documents`` (``doc_id``, ``text``) and optional ``labels`` (``doc_id``, ``toxic``).

    Null labels and labels with no matching document are ignored, and conflicts resolve to toxic. Identical texts are
    deduplicated, near-duplicates are weighted as one document during term selection, and other columns are ignored.
    With no evidence of toxicity, as in an empty corpus, the model classifies nothing as toxic. The result does not
    depend on row order or partitioning.
    """
    with scratch_scope(documents.sparkSession):
        labelled = materialize(
            _sample_labelled_documents(documents, labels, settings.max_labelled)
        )
        labeling_functions = _build_labeling_functions(labelled, settings)
        vote_mask = map_text_batches(
            "text", labeling_functions.ballots, "bigint"
        ).alias("ballot")
        votes = materialize(documents.select(_digest(), vote_mask))
        label_model = _fit_label_model_from_votes(
            labeling_functions,
            union_by_name([votes, labelled.select(vote_mask, "label")]),
        )

        sample = (
            votes.distinct().orderBy("digest").limit(settings.max_examples).toArrow()
        )
        posterior = label_model.posterior(
            labeling_functions.votes(sample["ballot"].to_numpy())
        )
        soft_labels = pa.table(
            {
                "digest": sample["digest"],
                "label": np.round(posterior / _LABEL_STEP) * _LABEL_STEP,
            }
        )
        examples = _select_examples(
            documents, documents.sparkSession.createDataFrame(soft_labels), "digest"
        )
        matrix = _build_weighted_matrix(
            materialize(examples), labeling_functions.terms.keys, settings
        )
    return ToxicityModel(
        labeling_functions,
        label_model,
        fit_classifier(matrix, settings.penalty, settings.ridge),
    )


def _digest() -> Column:
    return xxhash64(sanitize_text("text")).alias("digest")


def _select_examples(
    documents: DataFrame, labels: DataFrame, join_key: str
) -> DataFrame:
    """Join documents to labels and return distinct (``text``, ``label``) rows. The labels must fit in a broadcast."""
    texts = documents.select("doc_id", _digest(), sanitize_text("text").alias("text"))
    return texts.join(broadcast(labels), join_key).select("text", "label").distinct()


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame | None, sample_size: int
) -> DataFrame:
    if labels is None:
        return empty_frame(documents.sparkSession, "text string, label double")
    label = F.max("toxic").cast("double").alias("label")
    resolved_labels = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(label)
    )
    matched_labels = resolved_labels.join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    return _select_examples(
        documents,
        matched_labels.orderBy(xxhash64("doc_id")).limit(sample_size),
        "doc_id",
    )


def _build_weighted_matrix(
    sample: DataFrame, known_keys: np.ndarray, settings: TrainingSettings
) -> TermMatrix:
    return build_term_matrix(
        add_near_duplicate_weights(sample),
        known_keys,
        settings.max_terms,
        settings.min_precision,
    )


def _build_labeling_functions(
    labelled: DataFrame, settings: TrainingSettings
) -> LabelingFunctions:
    matrix = _build_weighted_matrix(labelled, np.zeros(0, np.uint64), settings)
    mined = mine_lexicons(matrix, settings.mined_lexicons, settings.min_precision)
    lexicons = {f"mined_{index}": terms for index, terms in enumerate(mined, 1)}
    lexicons |= {
        name: whole_word_keys(words) for name, words in settings.lexicons.items()
    }
    return LabelingFunctions(lexicons, settings.patterns)


def _fit_label_model_from_votes(
    labeling_functions: LabelingFunctions, votes: DataFrame
) -> LabelModel:
    label_conditions = isnull("label"), col("label") < 0.5, col("label") >= 0.5
    counts = (
        votes.groupBy("ballot")
        .agg(*map(count_if, label_conditions))
        .toArrow()
        .sort_by("ballot")
    )
    vote_masks, corpus_counts, *counts_by_label = (
        column.to_numpy() for column in counts.columns
    )
    return fit_label_model(
        labeling_functions.votes(vote_masks), corpus_counts, np.stack(counts_by_label)
    )
