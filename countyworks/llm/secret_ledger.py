"""Incrementally scan all document versions for secrets without rescanning identical content.

Each version is content-addressed by the SHA-256 of its text, its *blob*. The ledger is a Parquet directory that
records which rule versions have scanned each blob and what they found. A run scans only the (blob, rule version)
pairs missing from the ledger, appends the results, and joins the findings back to every path with that blob. The
ledger stores offsets, never secrets. Each row is self-contained, so interrupted or concurrent runs can at worst
duplicate work.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    inline,
    isnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from countyworks.filesystem import Folder
from countyworks.llm.batches import sanitize_text
from countyworks.llm.secret_rules import DEFAULT_RULES, Rule
from countyworks.llm.sieve import split_by_bitmap_filter
from countyworks.llm.spans import replace_spans
from countyworks.operators.joins import lookup_join
from countyworks.scratch import materialize, scratch_folder

PLACEHOLDER = "[REDACTED]"

_RULE_MATCHES_SCHEMA = "array<struct<rule: string, start: bigint, end: bigint>>"
_FINDINGS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def content_hash(text: Column | str) -> Column:
    """Return the SHA-256 of the text as bytes, treating null as an empty string."""
    return unhex(sha2(sanitize_text(text), 256))


class SecretLedger:
    """A scan ledger and its active rules. Without a ``location``, it lasts only as long as the Spark application."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> None:
        folder = Folder(spark, location or scratch_folder(spark))
        folder.create("scans")
        self._spark = spark
        self._location = folder.resolve("scans")
        self._rules = tuple(rules)
        self._in_force = lit([rule.version for rule in rules]).cast("array<string>")

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the ``rules`` applied and the matches ``found``."""
        return self._spark.read.schema(
            f"blob binary, rules array<string>, found {_RULE_MATCHES_SCHEMA}"
        ).parquet(self._location)

    def scan(
        self, versions: DataFrame, path_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Scan each row's ``text`` and return its ``path_columns``, ``blob`` and ``findings``.

        A finding has a ``kind`` and ``start`` and ``end`` offsets in code points. Findings are sorted by start, then
        rule, and those from different rules may overlap. Null or empty text has no findings. Duplicate rows are
        preserved, path columns may be null, and other columns are ignored.
        """
        paths = lookup_join(
            self._catch_up(versions, path_columns), self._findings(), ["blob"], "left"
        )
        return paths.select(
            "path.*",
            "blob",
            coalesce("findings", array().cast(_FINDINGS_SCHEMA)).alias("findings"),
        )

    def redact(
        self, versions: DataFrame, path_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Replace each contiguous span of ``text`` found by ``scan`` with a placeholder, keeping all rows and columns.

        Null texts and texts without findings are unchanged.
        """
        self._catch_up(versions, path_columns)
        findings = materialize(self._findings())
        rows = versions.select(
            content_hash("text").alias("blob"), struct("*").alias("row")
        )
        clean_rows, candidates = split_by_bitmap_filter(rows, findings, "blob")
        redacted_text = replace_spans(
            sanitize_text("row.text"), "findings", PLACEHOLDER
        )
        text = when(isnull("findings"), col("row.text")).otherwise(redacted_text)
        redacted_rows = lookup_join(candidates, findings, ["blob"], "left").select(
            col("row").withField("text", text)
        )
        return clean_rows.select("row").union(redacted_rows).select("row.*")

    def _catch_up(self, versions: DataFrame, path_columns: Sequence[str]) -> DataFrame:
        """Run the scans missing from the ledger, and return the ``path`` and ``blob`` of every version."""
        hash_columns = [
            content_hash("text").alias("blob"),
            xxhash64(*path_columns).alias("copy"),
        ]
        paths = materialize(
            versions.select(struct(*path_columns).alias("path"), *hash_columns)
        )
        scanned_blobs = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("done"))
        )
        distinct_blobs = paths.groupBy("blob").agg(
            F.min("copy").alias("copy"), count("*").alias("n_copies")
        )
        pending_rules = coalesce(
            array_except(self._in_force, "done"), self._in_force
        ).alias("rules")
        is_new_and_unique = (isnull("done") & (col("n_copies") == 1)).alias(
            "is_new_and_lone"
        )
        blobs = materialize(
            distinct_blobs.join(scanned_blobs, "blob", "left").select(
                "blob", "copy", pending_rules, is_new_and_unique
            )
        )
        texts = _get_pending_texts(
            versions.select(*hash_columns, sanitize_text("text").alias("text")),
            blobs,
            self._in_force,
        )
        if texts is not None:
            scans = texts.select(
                "blob",
                "rules",
                _apply_rules(self._rules, "text", "rules").alias("found"),
            )
            scans.write.parquet(self._location, mode="append")
        return paths

    def _findings(self) -> DataFrame:
        """Return the active rules' ``findings`` for each ``blob`` that has any."""
        matches = self.entries().select("blob", inline("found"))
        ranked = matches.withColumn(
            "rank", array_position(self._in_force, col("rule"))
        ).filter("rank > 0")
        sorted_matches = sort_array(collect_set(struct("start", "rank", "end")))
        kinds = lit([rule.kind for rule in self._rules]).cast("array<string>")
        findings = transform(
            sorted_matches,
            lambda x: struct(kinds[(x["rank"] - 1).cast("int")], x["start"], x["end"]),
        )
        return ranked.groupBy("blob").agg(
            findings.cast(_FINDINGS_SCHEMA).alias("findings")
        )


def _get_pending_texts(
    texts: DataFrame, blobs: DataFrame, all_rules: Column
) -> DataFrame | None:
    """Return one text and the pending ``rules`` for each blob that needs scanning, or ``None`` if there are none.

    One representative ``copy`` is selected per blob, so heavily duplicated blobs do not cause skew. Most texts avoid
    the shuffle: the initial run scans them in their input partitions, and incremental runs filter them out.
    """
    is_pending = size("rules") > 0
    n_blobs, n_pending, n_new_unique = blobs.agg(
        count("*"), count_if(is_pending), count_if("is_new_and_lone")
    ).first()
    if not n_pending:
        return None
    pending = blobs.filter(is_pending).drop("is_new_and_lone")
    if 2 * n_new_unique < n_blobs:
        return split_by_bitmap_filter(texts, pending, "blob")[1].join(
            pending, ["blob", "copy"]
        )
    new_unique_texts, candidates = split_by_bitmap_filter(
        texts, blobs.filter("NOT is_new_and_lone"), "blob"
    )
    return new_unique_texts.withColumn("rules", all_rules).unionByName(
        candidates.join(pending, ["blob", "copy"])
    )


def _apply_rules(
    rules: Sequence[Rule], text_column: str, pending_rules_column: str
) -> Column:
    def scan_batch(texts: pa.Array, pending_versions: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        row_indices = pc.list_parent_indices(pending_versions)
        versions = pending_versions.flatten()
        for rule in rules:
            version = rule.version
            pending_indices = row_indices.filter(pc.equal(versions, version)).to_numpy()
            pending_texts = (
                texts
                if len(pending_indices) == len(texts)
                else texts.take(pending_indices)
            )
            # RE2 filters out most texts in linear time, but does not return match offsets.
            for index in pending_indices[
                np.asarray(pc.match_substring_regex(pending_texts, rule.pattern))
            ]:
                matches[index] += [
                    (version, *span) for span in rule.spans(texts[index].as_py())
                ]
        return pa.array(
            matches,
            pa.list_(
                pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
            ),
        )

    return arrow_udf(scan_batch, _RULE_MATCHES_SCHEMA)(
        text_column, pending_rules_column
    )
