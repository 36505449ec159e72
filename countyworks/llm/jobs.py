"""Jobs that run each corpus operator on a directory of Parquet tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from countyworks.llm.chat_format import ChatTemplate, format_reply_trees
from countyworks.llm.decontamination import find_leaks
from countyworks.llm.licenses import scan_licenses
from countyworks.llm.lm_scoring import score_texts
from countyworks.llm.neighbors import nearest_neighbors
from countyworks.llm.packing import pack_pieces
from countyworks.llm.page_templates import extract_main_text
from countyworks.llm.reply_trees import convert_turns_to_messages
from countyworks.llm.secret_ledger import SecretLedger
from countyworks.llm.secret_rules import BASE_RULES, REPORT_RULES
from countyworks.llm.simhash import find_near_duplicate_groups
from countyworks.llm.tokens import WordEncoder
from countyworks.llm.toxicity import ToxicityModel, train_toxicity_model

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_LENGTH = 4096
TOXIC_SCORE = 0.5


def read_corpus_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` or ``conversations`` from Parquet."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash as 16 hex digits and the minimum ID in its near-duplicate group."""
    documents = read_corpus_table(spark, location, "documents")
    groups = find_near_duplicate_groups(
        documents, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Return each matching (document, benchmark item) pair with the similarity and span of the match."""
    return find_leaks(
        *(
            read_corpus_table(spark, location, name)
            for name in ("documents", "benchmark")
        )
    )


def packed_pieces(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token IDs."""
    return piece_records(
        read_corpus_table(spark, location, "documents"), tokenizer_dir
    ).drop("ids")


def piece_records(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per piece with its token IDs.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    encoder = WordEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    pieces = pack_pieces(
        documents, encoder, end_id=END_OF_DOCUMENT_ID, sequence_length=SEQUENCE_LENGTH
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def secret_findings(
    spark: SparkSession, location: str, ledger: str | None = None
) -> DataFrame:
    """Return the spans of all secrets in each document, plus counts and a digest of the base rule findings.

    The span of an assignment runs from its keyword to the end of its value.
    With a ``ledger`` directory, runs are incremental: new texts are scanned with all rules, and previously scanned
    texts only with new or modified rules.
    """
    scan_results = SecretLedger(spark, ledger, REPORT_RULES).scan(
        read_corpus_table(spark, location, "documents")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def serialize_findings(findings: Column | str) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scan_results.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_findings(filter_findings(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_findings("findings").alias("spans"),
    )


def embedding_neighbors(
    spark: SparkSession, location: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours by cosine similarity, excluding self-matches.

    Only vectors whose ID is divisible by ``query_every`` are used as queries.
    """
    vectors = read_corpus_table(spark, location, "embeddings")
    return nearest_neighbors(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )


def formatted_conversations(spark: SparkSession, location: str) -> DataFrame:
    """Format each conversation as a single training text with its loss spans."""
    return format_reply_trees(
        convert_turns_to_messages(read_corpus_table(spark, location, "conversations"))
    )


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Round-trip conversations through the template and return counts and digests to reconcile with the source."""
    parsed = format_reply_trees(convert_turns_to_messages(turns), template).withColumns(
        {
            "turns": template.read_turns("formatted"),
            "trained": array_join(template.read_spans("formatted", "loss_spans"), ""),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's toxicity score, its predicted class and whether its label was held out from training."""
    documents = read_corpus_table(spark, location, "documents")
    score = toxicity_model(
        documents, read_corpus_table(spark, location, "labels")
    ).score()
    scored = documents.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= TOXIC_SCORE).cast("int"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out one fifth of the labels for evaluation."""
    return train_toxicity_model(documents, labels.filter(~_in_fold(0, 5)))


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document with a context-tree model and a word-level baseline, holding out one seventh from both."""
    return score_texts(read_corpus_table(spark, location, "documents"), ~_in_fold(2, 7))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, location, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def license_findings(spark: SparkSession, location: str) -> DataFrame:
    """Return the licences each document names or quotes, their maximum coverage, and every match with its span."""
    return scan_licenses(read_corpus_table(spark, location, "documents")).select(
        "doc_id",
        array_join(array_sort(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        "matches",
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
