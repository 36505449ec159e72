"""Build training sequences from raw documents: filter toxicity, deduplicate, decontaminate, redact secrets, and pack.

Each stage takes a session, the previous stage's output, and the directory containing the other input tables.
Its output is checkpointed as Parquet in the session's checkpoint directory, so executor loss never reruns earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from countyworks.llm import jobs
from countyworks.llm.decontamination import drop_contaminated
from countyworks.llm.secret_ledger import SecretLedger
from countyworks.llm.simhash import drop_near_duplicates
from countyworks.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and their labels, and drop those it flags as toxic. Null texts are kept."""
    model = jobs.toxicity_model(docs, jobs.read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() < jobs.TOXIC_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(
        docs, shingle_words=jobs.SHINGLE_WORDS, max_distance=jobs.MAX_BIT_DISTANCE
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. Null texts stay null."""
    return (
        SecretLedger(spark)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequence pieces. Null text is treated as empty."""
    return jobs.piece_records(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequence pieces."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
