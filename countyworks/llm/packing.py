"""Pack tokenized documents into training sequences by concatenating them and splitting at a fixed length.

The first pass tokenizes each document and stores it with its offset within its partition. A prefix sum over the
partition totals gives each partition's base offset, and the second pass splits at multiples of the sequence length.
Token ids are encoded as little-endian 32-bit integers and are not shuffled until full sequences are assembled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from countyworks.llm.batches import (
    sizes_to_offsets,
    share,
    iter_slices,
    expand_run_indices,
    sanitize_text,
)
from countyworks.llm.tokens import Encoder
from countyworks.scratch import materialize

ID_BYTES = 4

# Long documents are stored as several runs, so that extracting a piece never copies the whole document.
_RUN_TOKENS = 1 << 16
_SLICE_BYTES = 4 << 20


def pack_pieces(
    documents: DataFrame, encoder: Encoder, *, end_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Tokenize each row of ``doc_id`` and ``text``, append ``end_id``, and split the tokens into sequence pieces.

    Each piece has its token ``ids`` and boundary metadata: ``doc_id``, ``start`` within the document, ``length``,
    the document's ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Every token belongs to exactly
    one piece, input order is preserved, and only the last sequence can be short. A null or empty text yields only
    ``end_id``, duplicate rows are packed separately, ``doc_id`` may be null, and other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    runs = materialize(_tokenize_into_runs(documents, encoder, end_id))
    # The offsets table has only one row per first-pass task, so it is safe to broadcast.
    runs_with_offsets = runs.join(
        broadcast(_compute_partition_offsets(runs)), "partition"
    )
    run_start = col("base") + col("position")
    run_end = run_start + col("n_tokens")
    sequence_ids = sequence(
        *(
            call_function("div", pos, lit(sequence_length))
            for pos in (run_start, run_end - 1)
        )
    )

    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(run_start, sequence_start)
    length = least(run_end, sequence_start + sequence_length) - piece_start
    return runs_with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (col("start") + piece_start - run_start).alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        substring(
            "ids", (piece_start - run_start) * ID_BYTES + 1, length * ID_BYTES
        ).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ordered ``boundaries`` and padded ``ids``.

    A short sequence is padded to ``sequence_length``, unless its length is already a power of two.
    """
    boundary_columns = ["offset", "length", "doc_id", "start"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*boundary_columns, "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
        rpad(
            ids,
            (padded_length * ID_BYTES).cast("int"),
            lit(pad_id.to_bytes(ID_BYTES, "little")),
        ).alias("ids"),
    )


def _tokenize_into_runs(
    documents: DataFrame, encoder: Encoder, end_id: int
) -> DataFrame:
    broadcast_encoder = share(documents.sparkSession, encoder)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for rows in (
            batch[part]
            for batch in batches
            for part in iter_slices(batch["text"], _SLICE_BYTES)
        ):
            encoded = broadcast_encoder.value.encode(rows["text"])
            ids = encoded.values.to_numpy()
            doc_offsets = encoded.offsets.to_numpy()
            ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
            doc_tokens = np.diff(doc_offsets) + 1
            doc_indices, run_indices = expand_run_indices(-(-doc_tokens // _RUN_TOKENS))
            n_tokens = np.minimum(
                doc_tokens[doc_indices] - run_indices * _RUN_TOKENS, _RUN_TOKENS
            )
            run_offsets = sizes_to_offsets(n_tokens)
            buffers = [
                None,
                pa.py_buffer((run_offsets * ID_BYTES).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "doc_tokens": doc_tokens[doc_indices],
                    "start": run_indices * _RUN_TOKENS,
                    "partition": np.full(len(run_indices), partition_id),
                    "position": token_offset + run_offsets[:-1],
                    "n_tokens": n_tokens,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(run_indices), buffers
                    ),
                }
            )
            token_offset += len(ids)
            pa.default_memory_pool().release_unused()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    bigint_fields = ", ".join(
        f"{name} bigint"
        for name in ("doc_tokens", "start", "partition", "position", "n_tokens")
    )
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        tokenize_partition, f"doc_id {id_type}, {bigint_fields}, ids binary"
    )


def _compute_partition_offsets(runs: DataFrame) -> DataFrame:
    """Return each partition's ``base`` offset: the total number of tokens in all preceding partitions."""
    totals = (
        runs.groupBy("partition")
        .agg(F.sum("n_tokens").alias("total"))
        .toArrow()
        .sort_by("partition")
    )
    offsets = pa.table(
        {
            "partition": totals["partition"],
            "base": sizes_to_offsets(totals["total"].to_numpy())[:-1],
        }
    )
    return runs.sparkSession.createDataFrame(offsets)
