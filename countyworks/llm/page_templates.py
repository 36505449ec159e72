"""Extract the main text of web pages by inferring each host's template (based on Arasu and Garcia-Molina, 2003).

A token's *occurrence vector* holds its count on each page of its host. Tokens generated by the same template
fragment share a vector, so frequent tokens are grouped by vector into equivalence classes. The valid classes,
nested by their elements, form the template, and the remaining text fills its slots.

Each vector is encoded as a sum of hashes and partially aggregated before the shuffle, so a host's pages are never
collected in one task. A template contains only frequent tokens, so it is no larger than a few of its host's pages.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    octet_length,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh32_intdigest

from countyworks.llm.batches import iter_slices, sanitize_text
from countyworks.llm.html_blocks import ROOT, Page
from countyworks.llm.page_slots import Slot, Template, extract_article_text
from countyworks.operators.joins import lookup_join
from countyworks.scratch import materialize

BROADCAST_BYTES = 32 << 20

_TOKEN_COLUMNS = {
    "host": "string",
    "token": "bigint",
    "parent": "bigint",
    "is_element": "boolean",
}
_SIZE_COLUMNS = ["chars", "link_chars"]
_SUM_COLUMNS = ["support", "vector", "occurrences", "places"]


def extract_main_text(
    pages: DataFrame,
    *,
    min_pages: int = 3,
    min_share: float = 0.1,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Blocks are in page order, separated by blank lines. Character references are decoded, and whitespace within a
    block, including a single ``<br>``, collapses to one space. Pages with no host or no host template fall back
    to their own markup. Null or empty HTML yields an empty string, duplicate rows are preserved, and other
    columns are ignored. Templates are broadcast if their total size is at most ``broadcast_bytes``.
    """
    templates = materialize(
        infer_templates(pages, min_pages=min_pages, min_share=min_share)
    )
    size_bytes = (
        templates.agg(F.sum(octet_length("host") + octet_length("template"))).first()[0]
        or 0
    )
    joined = lookup_join(
        _with_host(pages),
        broadcast(templates) if size_bytes <= broadcast_bytes else templates,
        ["host"],
        "left",
    )
    return joined.select(
        "page_id",
        "url",
        arrow_udf(_extract_text_batch, "string")("html", "template").alias("text"),
    )


def infer_templates(
    pages: DataFrame, *, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Infer a JSON ``template`` per ``host`` from tokens on at least ``min_pages`` and ``min_share`` of its pages."""
    tokens = materialize(
        _aggregate_host_tokens(_with_host(pages).filter(col("host") != ""))
    )
    page_counts = tokens.filter(col("token") == ROOT).select(
        "host", col("support").alias("n_pages")
    )
    frequent_tokens = lookup_join(
        tokens.filter(col("support") >= min_pages), page_counts, ["host"]
    )
    frequent_tokens = frequent_tokens.filter(
        col("support") >= min_share * col("n_pages")
    )

    slot_stats = (
        tokens.filter(~col("is_element"))
        .groupBy("host", col("parent").alias("token"))
        .agg(
            F.sum(col("chars") * col("support")).alias("all_chars"),
            F.sum("chars").alias("distinct_chars"),
            F.sum("link_chars").alias("linked_chars"),
        )
    )
    page_means = [
        coalesce(name, lit(0)) / col("support")
        for name in slot_stats.drop("host", "token").columns
    ]
    element = struct(
        "token",
        "parent",
        array(col("occurrences") / col("support"), *page_means).alias("means"),
    )
    text = struct("places", "token")
    classes = (
        frequent_tokens.join(slot_stats, ["host", "token"], "left")
        .groupBy("host", "vector", "support", "occurrences")
        .agg(
            sort_array(collect_list(when(col("is_element"), element))).alias(
                "elements"
            ),
            sort_array(collect_list(when(~col("is_element"), text)))["token"].alias(
                "texts"
            ),
        )
    )
    # Texts that co-occur without any markup of their own are a duplicated article, not a template.
    valid_classes = classes.filter(size("elements") > 0)
    template = to_json(sort_array(collect_list(struct("elements", "texts"))))
    return valid_classes.groupBy("host").agg(template.alias("template"))


def nest_classes(template: str | None) -> Template:
    """Nest the equivalence classes from ``infer_templates`` into one template.

    A class that repeats within its enclosing class and has multiple text slots represents records, such as
    comments or teasers, whereas the paragraphs of an article repeat individually.
    """
    classes = json.loads(template or "[]")
    mean_counts = {
        element["token"]: element["means"][0]
        for eq_class in classes
        for element in eq_class["elements"]
    }
    slots, records = {}, {}
    for eq_class in classes:
        class_slots = {
            element["token"]: Slot(*element["means"][1:])
            for element in eq_class["elements"]
        }
        roots = [
            element
            for element in eq_class["elements"]
            if element["parent"] not in class_slots
        ]
        if len(roots) == 1 and sum(slot.chars > 0 for slot in class_slots.values()) > 1:
            records[roots[0]["token"]] = max(
                mean_counts[roots[0]["token"]] / mean_counts[roots[0]["parent"]], 1
            )
        slots |= class_slots
    fixed = {
        token: (class_id, position)
        for class_id, eq_class in enumerate(classes)
        for position, token in enumerate(eq_class["texts"])
    }
    return Template(slots, records, fixed)


def _with_host(pages: DataFrame) -> DataFrame:
    host = regexp_extract(
        lower(sanitize_text("url")),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)",
        1,
    )
    return pages.select(
        "page_id", "url", host.alias("host"), sanitize_text("html").alias("html")
    )


def _aggregate_host_tokens(pages: DataFrame) -> DataFrame:
    """Aggregate the ``support`` (page count), ``vector`` and total ``occurrences`` of each token per host."""
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (
            _TOKEN_COLUMNS | dict.fromkeys(_SIZE_COLUMNS + _SUM_COLUMNS, "bigint")
        ).items()
    )
    tokens = pages.select(
        "host", xxhash64("page_id", "url").alias("page"), "html"
    ).mapInArrow(_tokenize, schema)
    return tokens.groupBy(*_TOKEN_COLUMNS, *_SIZE_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["html"])
    ):
        rows = [row for page in pages.to_pylist() for row in _tokenize_page(**page)]
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))),
            [*_TOKEN_COLUMNS, *_SIZE_COLUMNS, *_SUM_COLUMNS],
        )


def _tokenize_page(host: str, page: int, html: str) -> Iterator[tuple]:
    def build_sum_values(occurrences: int, position: int) -> tuple[int, int, int, int]:
        return (
            1,
            xxh32_intdigest(b"%d %d" % (page, occurrences)) - 2**31,
            occurrences,
            position,
        )

    parsed = Page(html)
    for path, element in parsed.elements.items():
        yield host, path, element.parent, True, 0, 0, *build_sum_values(
            parsed.occurrences[path], 0
        )
    for position, (block, occurrences) in enumerate(Counter(parsed.blocks).items()):
        yield host, block.token, block.slot, False, len(
            block.text
        ), block.link_chars, *build_sum_values(occurrences, position)


def _extract_text_batch(html: pa.Array, templates: pa.Array) -> pa.Array:
    parse_template = lru_cache(1024)(nest_classes)
    texts = (
        extract_article_text(Page(page.as_py()), parse_template(template.as_py()))
        for page, template in zip(html, templates)
    )
    return pa.array(texts, pa.string(), size=len(html))
