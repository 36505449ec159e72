"""Extract the article from a page by selecting the content slots of its host's template.

A template also has slots for menus, ads and comments. The article is the subtree whose slots contain the most
text that is neither linked nor repeated elsewhere on the host, excluding elements marked up as boilerplate.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

from countyworks.llm.html_blocks import ROOT, Block, Element, Page

# Tags, and keywords in class, id and role attributes, that identify boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer invisible masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)
_CONTAINER_TAGS = {
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "table",
    "td",
    "tr",
}
# These tags structure an article, and their text often repeats across articles.
_STRUCTURAL_TAGS = {"dl", "h2", "h3", "h4", "h5", "h6", "li", "table"}

_DOMINANT_WEIGHT_RATIO = 2 / 3
_LINK_DENSITY_THRESHOLD = 0.7
# Text directly inside a container, with no enclosing paragraph, is less likely to be article content.
_LOOSE_TEXT_WEIGHT = 1 / 3
# A slot whose variety is below this fraction of the article body's holds canned content, such as ads.
_MIN_VARIETY_RATIO = 0.25


class Slot(NamedTuple):
    """Average per-page character counts for an element's direct text: total, deduplicated and linked."""

    chars: float
    distinct_chars: float
    linked_chars: float

    @property
    def variety(self) -> float:
        return self.distinct_chars / self.chars if self.chars else 1.0


class Template(NamedTuple):
    """A host's ``slots`` and ``records`` repeat counts by path, and the class and position of each ``fixed`` text."""

    slots: dict[int, Slot]
    records: dict[int, float]
    fixed: dict[int, tuple[int, int]]


def extract_article_text(page: Page, template: Template) -> str:
    """Return the article's text blocks, starting at its title and separated by blank lines."""
    template_blocks, slots = _find_template_blocks(page, template), _resolve_slots(
        page, template
    )
    weights = {
        path: _content_weight(page.elements[path], slot) for path, slot in slots.items()
    }
    boilerplate = _find_boilerplate(page, weights)
    root = _find_article_root(page, template, weights, boilerplate)
    article_paths = _find_descendants(page, root) - boilerplate
    if not (candidate_paths := [path for path in slots if path in article_paths]):
        return ""

    body = max(candidate_paths, key=weights.get)
    # If most of the article repeats across pages, they are duplicates, so shared text does not indicate a template.
    if (
        2 * sum(len(block.text) for block in template_blocks if block.slot == body)
        > slots[body].chars
    ):
        template_blocks = set()
    structural_paths = _find_structural_elements(page, article_paths - {root})
    content_paths = {body} | {
        path
        for path in candidate_paths
        if _is_prose(
            page.elements[path], slots[path], slots[body], path in structural_paths
        )
    }
    blocks = [
        block
        for block in page.blocks
        if block not in template_blocks or block.slot in structural_paths
    ]
    return "\n\n".join(
        block.text
        for block in _select_blocks_with_title(page, blocks, content_paths, boilerplate)
    )


def _find_template_blocks(page: Page, template: Template) -> set[Block]:
    """Return the template-generated blocks. An equivalence class matches only if its texts appear in class order."""
    blocks_by_class = defaultdict(dict)
    for block in page.blocks if template.fixed else ():
        if member := template.fixed.get(block.token):
            blocks_by_class[member[0]].setdefault(member[1], block)
    return {
        block
        for by_position in blocks_by_class.values()
        if list(by_position) == sorted(by_position)
        for block in by_position.values()
    }


def _resolve_slots(page: Page, template: Template) -> dict[int, Slot]:
    """Return the page's populated slots, falling back to the page's own counts for slots missing from the template."""
    chars, linked_chars = Counter(), Counter()
    for block in page.blocks:
        chars[block.slot] += len(block.text)
        linked_chars[block.slot] += block.link_chars
    return {
        path: template.slots.get(path) or Slot(n, n, linked_chars[path])
        for path, n in chars.items()
    }


def _content_weight(element: Element, slot: Slot) -> float:
    return (slot.distinct_chars - slot.linked_chars) * (
        _LOOSE_TEXT_WEIGHT if element.tag in _CONTAINER_TAGS else 1
    )


def _sum_subtree_weights(
    page: Page, weights: dict[int, float], repeat_counts: dict[int, float]
) -> Counter:
    """Sum the weights in each element's subtree. Repeated records are averaged so that they count as one."""
    totals = Counter(weights)
    for path, element in reversed(page.elements.items()):
        if path != ROOT:
            totals[path] /= repeat_counts.get(path, 1)
            totals[element.parent] += totals[path]
    return totals


def _find_descendants(page: Page, *roots: int) -> set[int]:
    descendants = set(roots)
    for path, element in page.elements.items():
        if element.parent in descendants:
            descendants.add(path)
    return descendants


def _has_article_tag(element: Element) -> bool:
    return element.tag in ("article", "main")


def _find_boilerplate(page: Page, weights: dict[int, float]) -> set[int]:
    """Find boilerplate by its markup, excluding an article's own header and wrappers around the title and most text."""
    totals = _sum_subtree_weights(page, weights, {})
    title_counts = _sum_subtree_weights(
        page,
        {
            path: 1
            for path, element in page.elements.items()
            if element.tag in ("h1", "main")
        },
        {},
    )
    article_paths = _find_descendants(
        page,
        *(path for path, element in page.elements.items() if _has_article_tag(element)),
    )

    def is_boilerplate(path: int, element: Element) -> bool:
        has_marker = (
            element.tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_NAMES.isdisjoint(element.names)
        )
        return has_marker and not (
            title_counts[path]
            and (path in article_paths or 2 * totals[path] > totals[ROOT])
        )

    return _find_descendants(
        page,
        *(
            path
            for path, element in page.elements.items()
            if is_boilerplate(path, element)
        ),
    )


def _find_article_root(
    page: Page, template: Template, weights: dict[int, float], boilerplate: set[int]
) -> int:
    """Return the highest-weight ``article``, falling back to the deepest container with most of the weight."""
    similar_siblings = _find_similar_siblings(page, weights)
    content_weights = {
        path: weight for path, weight in weights.items() if path not in boilerplate
    }
    totals = _sum_subtree_weights(
        page, content_weights, template.records | similar_siblings
    )
    tags = {
        path: element.tag
        for path, element in page.elements.items()
        if path != ROOT and totals[path] > 0
    }
    root = max(
        (path for path, tag in tags.items() if tag == "main"),
        key=totals.get,
        default=ROOT,
    )
    descendants = _find_descendants(page, root)
    if articles := [
        path for path, tag in tags.items() if tag == "article" and path in descendants
    ]:
        return max(articles, key=totals.get)

    heaviest_child = {
        page.elements[path].parent: path for path in sorted(tags, key=totals.get)
    }
    title_counts = _sum_subtree_weights(
        page, {path: 1 for path, tag in tags.items() if tag == "h1"}, {}
    )
    # Stop at an element that directly contains the title or paragraphs, even if one child holds most of its weight.
    prose_parents = {
        page.elements[path].parent for path, tag in tags.items() if tag in ("h1", "p")
    } - {ROOT}
    while (
        root not in prose_parents
        and tags.get(child := heaviest_child.get(root)) in _CONTAINER_TAGS
        and child not in similar_siblings
    ):
        if (
            totals[child]
            < (
                0.5
                if child in prose_parents or title_counts[child]
                else _DOMINANT_WEIGHT_RATIO
            )
            * totals[root]
        ):
            break
        root = child
    return root


def _find_similar_siblings(page: Page, weights: dict[int, float]) -> dict[int, int]:
    """Find records with no shared name: map structurally identical, multi-slot siblings to their group size."""
    n_slots = _sum_subtree_weights(page, dict.fromkeys(weights, 1), {})
    child_signatures = defaultdict(set)
    sibling_groups = defaultdict(list)
    for path, element in reversed(page.elements.items()):
        signature = hash(
            (element.tag, element.names, frozenset(child_signatures[path]))
        )
        child_signatures[element.parent].add(signature)
        if n_slots[path] > 1:
            sibling_groups[element.parent, signature].append(path)
    return {
        path: len(paths)
        for paths in sibling_groups.values()
        if len(paths) > 1
        for path in paths
    }


def _find_structural_elements(page: Page, article_paths: set[int]) -> set[int]:
    """Return the article's subheading, list and table subtrees. Those that wrap the title count as layout only."""
    title_counts = _sum_subtree_weights(
        page, {path: 1 for path in article_paths if page.elements[path].tag == "h1"}, {}
    )
    return _find_descendants(
        page,
        *(
            path
            for path in article_paths
            if page.elements[path].tag in _STRUCTURAL_TAGS and not title_counts[path]
        ),
    )


def _is_prose(element: Element, slot: Slot, body: Slot, allow_repeats: bool) -> bool:
    is_link_heavy = slot.linked_chars > _LINK_DENSITY_THRESHOLD * slot.distinct_chars
    return element.tag == "h1" or (
        not is_link_heavy
        and (allow_repeats or slot.variety >= _MIN_VARIETY_RATIO * body.variety)
    )


def _select_blocks_with_title(
    page: Page, blocks: list[Block], content_paths: set[int], boilerplate: set[int]
) -> list[Block]:
    """Return the blocks in the content slots, prepending the nearest preceding title if they have none."""
    article = [block for block in blocks if block.slot in content_paths]
    if not article or any(page.elements[block.slot].tag == "h1" for block in article):
        return article
    preceding = blocks[: blocks.index(article[0])]
    titles = [
        block
        for block in preceding
        if page.elements[block.slot].tag == "h1" and block.slot not in boilerplate
    ]
    return titles[-1:] + article
