"""Extract the main text of web pages using tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (CIKM 2013): an article's blocks share a few paths from
the DOM root, and those paths contain long, punctuated text, while menus and notices have separate paths with
little text. For each page:

1. Aggregate non-link text and punctuation counts for each root-to-leaf path of tags and class names.
2. Combine the path's per-block text and punctuation ratios with its text length into one score.
3. Smooth the scores over the tree, so that a heading or short list next to the paragraphs shares their score.
4. Keep the blocks whose path scores at least a given fraction of the page's highest score.

Blocks that the markup identifies as boilerplate, such as ``nav`` or a "comments" class, are excluded from all paths.
Pages are processed independently, so there is no shuffle and a page's text does not depend on any other page.
"""

import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from aquatally.llm.columns import with_struct_fields
from aquatally.llm.markup import HEADINGS, Block, Element, parse_blocks

# Decay factor applied when a score propagates across a layout container's boundary.
BORDER_DECAY = 0.3
# Score multipliers for text inside the marked-up article and inside the headline's section.
ARTICLE_WEIGHT = 100
HEADLINE_WEIGHT = 8

_MAX_BYLINE_CHARS = 200
_CONTAINER_TAGS = frozenset("article div form main section td".split())
_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")
# A container whose first block fully matches this pattern is boilerplate, regardless of its markup.
_BOILERPLATE_CAPTION = re.compile(
    r"[\W\d]*((reader )?comments?|responses|replies|leave a (comment|reply)|kommentare|commentaires|comentarios"
    r"|related (articles|posts|stories)|advertisement|sponsored|anzeige|publicité|publicidad)[\W\d]*",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Extract each page's article from the html column, adding text and n_chars (its length in code points).

    A path is content if its smoothed score is at least ``threshold`` times the page's highest. Character references
    are decoded, whitespace is collapsed, and blocks are joined with single spaces in document order. Unclosed and
    stray tags are tolerated. Null, empty and boilerplate-only pages produce an empty string.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")

    @arrow_udf("text string, n_chars bigint")
    def extract(batch: pa.Array) -> pa.Array:
        texts = pa.array(
            (extract_article_text(html.as_py() or "", threshold) for html in batch),
            pa.string(),
            size=len(batch),
        )
        return pa.StructArray.from_arrays(
            [texts, pc.utf8_length(texts).cast(pa.int64())], ["text", "n_chars"]
        )

    return with_struct_fields(pages, extract("html"))


def extract_article_text(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single HTML page."""
    title, elements, blocks = parse_blocks(html)
    elements, blocks = _remove_boilerplate(elements, blocks)
    containers = _find_containers(elements, blocks)
    headline_section = _find_headline_section(elements, blocks, title, containers)
    paths = _build_tag_paths(elements, blocks, containers, headline_section)
    scores = _smooth_scores(elements, dict.fromkeys(paths), headline_section)
    min_score = threshold * max(scores.values(), default=0.0)
    selected = [scores[path] >= min_score > 0 for path in paths]
    # A heading is often just outside the container that holds its paragraphs.
    for index in reversed(range(len(blocks) - 1)):
        heading = blocks[index].element
        next_element = blocks[index + 1].element
        if selected[index + 1] and heading.tag in HEADINGS:
            is_near = _common_ancestor(heading, next_element).depth >= max(
                1, heading.depth - 2
            )
            selected[index] |= is_near or title.startswith(blocks[index].text)
    return " ".join(
        block.text
        for block, is_content in zip(blocks, selected, strict=True)
        if is_content
    )


@dataclass(eq=False)
class _TagPath:
    """Statistics for the blocks that share a tag path.

    ``scope`` is their lowest common ancestor, and ``boxes`` holds their containers.
    """

    scope: Element
    weight: float
    boxes: set[Element] = field(default_factory=set)
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0

    def add(self, block: Block, container: Element) -> None:
        self.scope = _common_ancestor(self.scope, block.element)
        self.boxes.add(container)
        self.blocks += 1
        self.chars += len(block.text) - block.link_chars
        self.link_chars += block.link_chars
        self.marks += len(_PUNCTUATION.findall(block.text))

    def is_menu(self) -> bool:
        return self.link_chars > 2 * self.chars

    def fused_score(self) -> float:
        """Return the path's text length per container, weighted by its text and punctuation ratios.

        The ratios saturate, so one long block does not outscore many. Averaging per container prevents a list of
        comments or teasers, each in its own container, from outscoring the article.
        """
        text_ratio = self.chars / self.blocks
        punctuation_ratio = self.marks / self.blocks
        ratio_weight = (
            text_ratio
            / (text_ratio + 40)
            * (punctuation_ratio + 1)
            / (punctuation_ratio + 2)
        )
        return (
            0.0
            if self.is_menu()
            else self.weight * ratio_weight * self.chars / len(self.boxes)
        )


def _remove_boilerplate(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> tuple[list[Element], list[Block]]:
    boilerplate, visited = {
        element for element in elements if element.is_furniture
    }, set()
    for block in blocks:
        element, is_caption = block.element, _BOILERPLATE_CAPTION.fullmatch(block.text)
        while element and element not in visited:
            visited.add(element)
            if is_caption and element.tag in ("div", "section"):
                boilerplate.add(element)
                is_caption = None
            element = element.parent
    boilerplate = _with_descendants(boilerplate, elements)
    return [e for e in elements if e not in boilerplate], [
        b for b in blocks if b.element not in boilerplate
    ]


def _find_containers(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> dict[Element, Element]:
    """Map each element to its innermost container or list item with multiple blocks, falling back to the root."""
    block_counts = Counter(block.element for block in blocks)
    for element in reversed(elements):
        block_counts[element.parent] += block_counts[element]
    containers = {}
    for element in elements:
        is_container = not element.parent or (
            block_counts[element] > 1
            and (_is_container(element) or element.tag == "li")
        )
        containers[element] = element if is_container else containers[element.parent]
    return containers


def _build_tag_paths(
    elements: Sequence[Element],
    blocks: Sequence[Block],
    containers: Mapping[Element, Element],
    headline_section: set[Element],
) -> list[_TagPath]:
    """Return each block's tag path. An unlabelled multi-block container is treated as having a unique label."""
    id_by_path, path_ids = {}, {None: -1}
    for element in elements:
        label = element.label or (element if containers[element] is element else "")
        path_ids[element] = id_by_path.setdefault(
            (path_ids[element.parent], element.tag, label), len(id_by_path)
        )
    paths: dict[int, _TagPath] = {}
    for block in blocks:
        element = block.element
        weight = (ARTICLE_WEIGHT if element.in_article else 1) * (
            HEADLINE_WEIGHT if element in headline_section else 1
        )
        paths.setdefault(path_ids[element], _TagPath(element, weight)).add(
            block, containers[element]
        )
    return [paths[path_ids[block.element]] for block in blocks]


def _find_headline_section(
    elements: Sequence[Element],
    blocks: Sequence[Block],
    title: str,
    containers: Mapping[Element, Element],
) -> set[Element]:
    """Return the container of the longest heading found in the page title, along with its descendants.

    The result is empty if no heading matches, or if the container is the root or has no more text than a byline.
    """
    headings = [
        block
        for block in blocks
        if block.element.tag in HEADINGS and block.text in title
    ]
    if not headings:
        return set()
    container = containers[max(headings, key=lambda block: len(block.text)).element]
    subtree = _with_descendants({container}, elements)
    body_chars = sum(
        len(block.text)
        for block in blocks
        if block.element in subtree and block.element.tag not in HEADINGS
    )
    return subtree if container.parent and body_chars > _MAX_BYLINE_CHARS else set()


def _with_descendants(roots: set[Element], elements: Sequence[Element]) -> set[Element]:
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _smooth_scores(
    elements: Sequence[Element],
    paths: Collection[_TagPath],
    headline_section: set[Element],
) -> dict[_TagPath, float]:
    """Propagate scores up and then down the tree, and return the maximum that reaches each path.

    Scores propagate up to the headline's container without decay, so a lead paragraph next to the headline is kept.
    """
    scores = dict.fromkeys(elements, 0.0)
    for path in paths:
        scores[path.scope] += path.fused_score()
    edges = [
        (element, element.parent, BORDER_DECAY if _is_container(element) else 1.0)
        for element in elements[1:]
    ]
    for child, parent, decay in reversed(edges):
        scores[parent] = max(
            scores[parent],
            scores[child] * (1.0 if parent in headline_section else decay),
        )
    for child, parent, decay in edges:
        scores[child] = max(scores[child], scores[parent] * decay)
    return {path: 0.0 if path.is_menu() else scores[path.scope] for path in paths}


def _is_container(element: Element) -> bool:
    """Check whether an element is a layout container. Inside an article, non-article tags only format its text."""
    return element.tag in _CONTAINER_TAGS and (
        element.tag == "article" or not element.in_article
    )


def _common_ancestor(left: Element, right: Element) -> Element:
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return left
