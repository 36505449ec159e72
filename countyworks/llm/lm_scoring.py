"""Score texts with language models trained on the corpus. Junk and foreign-language text have high bits per byte."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, octet_length

from countyworks.llm.batches import sanitize_text
from countyworks.llm.context_tree import byte_grams, compute_code_lengths
from countyworks.llm.key_counts import (
    BROADCAST_KEYS,
    KeyExtractor,
    Weights,
    sum_key_weights,
    count_keys,
)
from countyworks.scratch import materialize

# Cannot collide with a real word, because A-Z is lowercased before tokenizing.
_END_TOKEN = "END"


def score_texts(
    documents: DataFrame,
    is_training: Column,
    *,
    depth: int = 4,
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Score every row of ``doc_id`` and ``text`` with two models trained on the rows where ``is_training`` is true.

    The context tree model, over ``depth`` bytes, gives the text's log10 probability as ``score``, and
    ``bits_per_byte`` with the end marker counted as a byte. The baseline is a unigram model with add-one smoothing
    over words split on ASCII whitespace, plus an end token. ``base_score`` is its log10 probability, ``n_known`` is
    how many of the text's ``n_tokens`` were seen in training, and ``train_tokens`` is the training token count.
    Non-training rows are marked ``held_out``. Both models lowercase A-Z.

    Null texts are treated as empty, and empty texts are scored on the end marker alone. Duplicate rows are counted
    and scored separately, ids may be null, and other columns are ignored. With no training rows, every byte costs
    eight bits. ``broadcast_keys`` limits the broadcast size and does not affect the results.
    """
    word_extractor = KeyExtractor(_tokenize_with_end_token, "string")
    ngram_extractor = byte_grams(depth)
    word_counts = materialize(count_keys(documents, is_training, word_extractor))
    train_count = col("training_count")
    train_tokens, vocab_size = word_counts.agg(
        coalesce(F.sum(train_count), lit(0)), count_if(train_count > 0)
    ).first()
    word_weights = {
        "n_tokens": lit(1),
        "n_known": (train_count > 0).cast("int"),
        "log_counts": log10(train_count + 1),
    }
    ngram_bits = materialize(
        compute_code_lengths(
            materialize(count_keys(documents, is_training, ngram_extractor)), depth
        )
    )

    is_held_out = ~coalesce(is_training, lit(False))
    keep_columns = [
        col("doc_id"),
        is_held_out.alias("held_out"),
        octet_length(sanitize_text("text")).alias("n_bytes"),
    ]
    weights = [
        Weights(
            word_extractor, word_counts.withColumns(word_weights), list(word_weights)
        ),
        Weights(ngram_extractor, ngram_bits, ["bits"]),
    ]
    return sum_key_weights(documents, keep_columns, weights, broadcast_keys).select(
        "doc_id",
        "held_out",
        col("n_tokens").cast("bigint"),
        col("n_known").cast("bigint"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            col("log_counts")
            - col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        (-col("bits") * math.log10(2)).alias("score"),
        (col("bits") / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _tokenize_with_end_token(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    terminated_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), _END_TOKEN, " "
    )
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated_texts))
    return words.flatten(), words.offsets.to_numpy()
