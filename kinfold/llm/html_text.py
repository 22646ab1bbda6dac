"""Main text extraction from HTML using two-pass, rule-based block classification (after Pomikálek, 2011)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import regex
from pyspark.sql import DataFrame

from kinfold.llm.batches import annotate, decode
from kinfold.llm.html_blocks import HEADING_TAGS, Block, Element, Page
from kinfold.llm.words import STOP_WORDS

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near-good"
SHORT = "short"
# Minimum fraction of the page's prose for an element without article markup to be treated as the article.
ARTICLE_SHARE = 0.6
# A heading with at least this many link blocks before the next prose is treated as the site name, not a title.
MENU_ITEMS = 3
# Code, table and list tags, whose text is not required to contain stop words.
LISTING_TAGS = frozenset("pre td th li dt dd".split())
# Comment section headings and advert labels in English, German, French and Spanish.
COMMENTS_HEADING = regex.compile(
    r"(?i)(\d+ |readers?'? )?(comments?|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?"
    r"|\d+ (replies|responses)|leave a (comment|reply)"
)
ADVERT_LABELS = frozenset(
    "advertisement sponsored anzeige werbung publicité publicidad".split()
)
COPYRIGHT_MARKS = ("©", "Copyright ©")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass. Lengths are in characters."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def stop_density(self, block: Block) -> float:
        words = block.text.lower().split(" ")
        return sum(map(self.stop_words.__contains__, words)) / len(words)

    def classify(self, block: Block, in_article: bool) -> str:
        """Classify a block independently of its neighbours.

        Inside the article, tables and code lack stop words and prose may contain many links, so a block
        is bad only if it is link-heavy and not prose. Outside the article, copyright lines are also bad.
        """
        if not in_article and block.text.startswith(COPYRIGHT_MARKS):
            return BAD
        is_link_heavy = block.link_density > self.max_link_density
        if len(block.text) < self.short_length:
            return (
                BAD
                if is_link_heavy and not (in_article and block.element.tag == "h1")
                else SHORT
            )
        stop_density = self.stop_density(block)
        if is_link_heavy:
            is_prose = (1 - block.link_density) * len(block.text) >= self.short_length
            return NEAR_GOOD if in_article and is_prose else BAD
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return GOOD
        return NEAR_GOOD if in_article or stop_density >= self.low_stop_density else BAD


def extract_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a `text` column by applying `main_text` to each row's full `html`. Requires no shuffle.

    Null or empty HTML, or a page without main text, yields an empty string. Duplicate rows are preserved.
    """
    return annotate(
        pages,
        lambda batch: [[main_text(decode(html), rules) for html in batch]],
        "text string",
        text="html",
    )


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return a page's good blocks joined by spaces, with HTML entities decoded and whitespace collapsed.

    Boilerplate identified by its markup or label is removed, as are blocks outside an `article` element
    that contains prose and either the title or most of the page's text. The first pass classifies the
    remaining blocks by length, link density and stop-word density. The second resolves each undecided
    block from its nearest good or bad neighbours, treating article boundaries as good and page boundaries
    as bad. Any other article-like container is only a hint: good blocks outside it are retained.
    """
    page = Page(html)
    titles = _find_title_candidates(page, rules)
    blocks = _remove_labelled_boilerplate(
        page, _remove_boilerplate(page, titles, rules), rules
    )
    article_elements, is_explicit = _find_article_elements(page, blocks, titles, rules)
    if is_explicit:
        blocks = _prepend_title(blocks, article_elements, titles)
        keep_mask = _classify_by_neighbours(
            blocks, [rules.classify(block, True) for block in blocks], GOOD
        )
    elif article_elements:
        article_elements |= {
            block.element for block in _prepend_title(blocks, article_elements, titles)
        }
        blocks = _remove_side_content(page, blocks, article_elements, rules)
        keep_mask = _classify_blocks(
            blocks, _expand_article_region(page, blocks, article_elements, rules), rules
        )
    else:
        classes = [rules.classify(block, False) for block in blocks]
        keep_mask = _classify_by_neighbours(
            blocks, classes, BAD if GOOD in classes else GOOD
        )
    return " ".join(block.text for block in compress(blocks, keep_mask))


def _classify_blocks(
    blocks: Sequence[Block], article_mask: Sequence[bool], rules: BlockRules
) -> list[bool]:
    """Return a mask of good blocks, given an `article_mask` of the blocks likely to be in the article.

    Long paragraphs without stop words are bad even in the article, unless the whole page is in an unknown language.
    """
    classes = [
        rules.classify(block, in_article)
        for block, in_article in zip(blocks, article_mask)
    ]
    article_indices = list(compress(range(len(blocks)), article_mask))
    is_known_language = GOOD in classes
    article_keep_mask = _classify_by_neighbours(
        list(compress(blocks, article_mask)),
        list(compress(classes, article_mask)),
        GOOD,
    )
    for i, is_good in zip(article_indices, article_keep_mask):
        block = blocks[i]
        is_paragraph = (
            len(block.text) >= rules.long_length
            and block.element.tag not in LISTING_TAGS
        )
        is_word_list = (
            is_known_language and is_paragraph and not rules.stop_density(block)
        )
        classes[i] = GOOD if is_good and not is_word_list else BAD
    keep_mask = _classify_by_neighbours(blocks, classes, BAD)
    label_mask = (
        block.element.tag == "div" and len(block.text) < rules.short_length
        for block in blocks
    )
    return [
        is_good and (in_article or not is_label)
        for is_good, in_article, is_label in zip(keep_mask, article_mask, label_mask)
    ]


def _expand_article_region(
    page: Page,
    blocks: Sequence[Block],
    article_elements: set[Element],
    rules: BlockRules,
) -> list[bool]:
    """Return a mask of the blocks in the likely article container or in later containers that continue its prose.

    A container with only a title and byline is extended to the next block that is not link-heavy, however short.
    """
    article_mask = [block.element in article_elements for block in blocks]
    start = article_mask.index(True)
    later_indices = [i for i in range(start, len(blocks)) if not article_mask[i]]
    keep_mask = _classify_blocks(blocks, article_mask, rules)
    continuation_indices = [
        i
        for i in later_indices
        if keep_mask[i] and len(blocks[i].text) >= rules.short_length
    ]
    if not _has_prose(compress(blocks, article_mask), rules):
        continuation_indices += [
            i for i in later_indices if rules.classify(blocks[i], True) != BAD
        ][:1]
        continuation_indices = [
            i
            for i in continuation_indices
            if not blocks[i].text.startswith(COPYRIGHT_MARKS)
        ]
    branches = _find_sibling_branches(page, article_elements)
    containers = {
        branches.get(blocks[i].element, blocks[i].element) for i in continuation_indices
    }
    containers |= {container.parent for container in containers if container.tag == "p"}
    containers = {
        container
        for container in containers
        if container.tag not in ("", "html", "body")
    }
    for element in page.elements:
        if element.parent in containers:
            containers.add(element)
    for i in later_indices:
        article_mask[i] = blocks[i].element in containers
    return article_mask


def _has_prose(blocks: Iterable[Block], rules: BlockRules) -> bool:
    return any(
        len(block.text) >= rules.short_length and block.element.tag not in HEADING_TAGS
        for block in blocks
    )


def _find_sibling_branches(
    page: Page, article_elements: set[Element]
) -> dict[Element, Element]:
    """Map each element to the root of its largest enclosing subtree without `article_elements`, if there is one."""
    article_counts = _subtree_totals(page, ((node, 1) for node in article_elements))
    branches = {}
    for element in page.elements:
        if not article_counts[element]:
            branches[element] = branches.get(element.parent, element)
    return branches


def _remove_side_content(
    page: Page,
    blocks: Sequence[Block],
    article_elements: set[Element],
    rules: BlockRules,
) -> list[Block]:
    """Remove side content if the article container has multiple paragraphs and most of the prose.

    Side content is a container of other `article` elements, a container whose heading skips a level below
    the article's headings, or, if the article has no headings, a standalone text-only `div`.
    """
    article_blocks = [block for block in blocks if block.element in article_elements]
    root = page.elements[0]
    has_most_prose = (
        _count_prose_chars(page, article_blocks, rules)[root]
        >= ARTICLE_SHARE * _count_prose_chars(page, blocks, rules)[root]
    )
    if (
        not has_most_prose
        or sum(_has_prose([block], rules) for block in article_blocks) < 2
    ):
        return list(blocks)
    max_level = max(
        (
            int(block.element.tag[1])
            for block in article_blocks
            if block.element.tag in HEADING_TAGS
        ),
        default=0,
    )
    branches = _find_sibling_branches(page, article_elements)
    excluded = {
        branch
        for node, branch in branches.items()
        if node.tag == "article" and node is not branch
    }
    n_blocks = Counter(branches.get(block.element) for block in blocks)
    first_by_branch = {
        branches[block.element]: block.element
        for block in reversed(blocks)
        if block.element in branches
    }
    for branch, first in first_by_branch.items():
        skips_level = (
            first is not branch
            and first.tag in HEADING_TAGS
            and int(first.tag[1]) > max(max_level, 1) + 1
        )
        is_text_only_div = (
            not max_level
            and first is branch
            and branch.tag == "div"
            and n_blocks[branch] == 1
        )
        if (skips_level or is_text_only_div) and not branch.is_article:
            excluded.add(branch)
    return [block for block in blocks if branches.get(block.element) not in excluded]


def _classify_by_neighbours(
    blocks: Sequence[Block], classes: list[str], boundary_class: str
) -> list[bool]:
    """Resolve near-good and then short `classes` in place, and return a mask of good blocks.

    Near-good blocks, and short blocks inside an article, need one good neighbour.
    Other short blocks need two, unless they are the heading of a good block.
    """
    for undecided in (NEAR_GOOD, SHORT):
        before = _forward_fill_classes(classes, boundary_class)
        after = _forward_fill_classes(classes[::-1], boundary_class)[::-1]
        for i, block in enumerate(blocks):
            if classes[i] == undecided:
                n_good = (before[i] == GOOD) + (after[i] == GOOD)
                is_content_heading = (
                    block.element.tag in HEADING_TAGS and after[i] == GOOD
                )
                needs_one_neighbour = (
                    undecided == NEAR_GOOD
                    or boundary_class == GOOD
                    or is_content_heading
                )
                classes[i] = (
                    GOOD if n_good >= (1 if needs_one_neighbour else 2) else BAD
                )
    return [block_class == GOOD for block_class in classes]


def _forward_fill_classes(classes: Sequence[str], fill_value: str) -> list[str]:
    filled = []
    for block_class in classes:
        filled.append(fill_value)
        if block_class in (GOOD, BAD):
            fill_value = block_class
    return filled


def _find_title_candidates(page: Page, rules: BlockRules) -> set[Element]:
    """Return the `h1` elements that are children of an article or have no menu before the next prose."""
    titles, n_links_ahead = set(), 0
    for block in reversed(page.blocks):
        if block.element.tag == "h1" and (
            n_links_ahead < MENU_ITEMS or block.element.parent.is_article
        ):
            titles.add(block.element)
        if block.link_density > rules.max_link_density:
            n_links_ahead += 1
        elif len(block.text) >= rules.short_length:
            n_links_ahead = 0
    return titles


def _subtree_totals(page: Page, values: Iterable[tuple[Element, int]]) -> Counter:
    """Sum the values of each element and all its descendants."""
    totals: Counter = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _count_prose_chars(
    page: Page, blocks: Iterable[Block], rules: BlockRules
) -> Counter:
    """Count the characters in each element's subtree, excluding link-heavy blocks."""
    prose_blocks = (
        block for block in blocks if block.link_density <= rules.max_link_density
    )
    return _subtree_totals(
        page, ((block.element, len(block.text)) for block in prose_blocks)
    )


def _remove_boilerplate(
    page: Page, titles: set[Element], rules: BlockRules
) -> list[Block]:
    """Return the blocks that are not inside a boilerplate element.

    A form or layout element is not boilerplate if it wraps the `main` element or a titled article. If
    no prose remains, fall back to the page's first article, accepting a heading of any level.
    """
    markers = [
        node
        for node in page.elements
        if node.tag == "main" or (node in titles and node.parent.is_article)
    ]
    blocks = _filter_by_ancestors(page, markers, titles, rules)
    if (
        not markers
        and _count_prose_chars(page, blocks, rules)[page.elements[0]]
        < rules.short_length
    ):
        first_article = next((node for node in page.elements if node.is_article), None)
        if headings := [
            node
            for node in page.elements
            if node.tag in HEADING_TAGS and node.parent is first_article
        ]:
            return _filter_by_ancestors(page, headings, titles, rules)
    return blocks


def _filter_by_ancestors(
    page: Page, markers: Sequence[Element], titles: set[Element], rules: BlockRules
) -> list[Block]:
    """Drop blocks in a boilerplate element, unless it wraps one of the `markers`, or a title and most of the prose.

    Headings in an article's own header are retained.
    """
    n_markers = _subtree_totals(page, ((node.parent, 1) for node in markers))
    n_titles = _subtree_totals(page, ((node, 1) for node in titles))
    prose_chars = _count_prose_chars(page, page.blocks, rules)
    min_chars = max(
        ARTICLE_SHARE * prose_chars[page.elements[0]], 2 * rules.long_length
    )
    excluded, in_article, in_article_header = set(), set(), set()
    for element in page.elements[1:]:
        parent = element.parent
        if element.tag in ("article", "main") or parent in in_article:
            in_article.add(element)
        is_article_header = element.is_header and (
            parent in in_article or (parent.is_article and n_titles[element])
        )
        if is_article_header or parent in in_article_header:
            in_article_header.add(element)
        is_wrapper = n_markers[element] or (
            n_titles[element] and prose_chars[element] >= min_chars
        )
        if parent in excluded or (
            element.is_furniture and not is_article_header and not is_wrapper
        ):
            excluded.add(element)
    excluded |= {
        element for element in in_article_header if element.tag not in HEADING_TAGS
    }
    return [block for block in page.blocks if block.element not in excluded]


def _remove_labelled_boilerplate(
    page: Page, blocks: Sequence[Block], rules: BlockRules
) -> list[Block]:
    """Remove advert labels, comment sections and link lists, including their headings."""
    dropped_indices: set[int] = set()
    for start, end in _iter_section_ranges(page, blocks):
        heading, *body = blocks[start:end]
        is_link_list = len(body) > 1 and all(
            block.link_density > rules.max_link_density for block in body
        )
        if heading.element.tag != "h1" and (
            is_link_list or COMMENTS_HEADING.fullmatch(heading.text)
        ):
            dropped_indices.update(range(start, end))
    remaining = (block for i, block in enumerate(blocks) if i not in dropped_indices)
    return [block for block in remaining if block.text.lower() not in ADVERT_LABELS]


def _iter_section_ranges(
    page: Page, blocks: Sequence[Block]
) -> Iterator[tuple[int, int]]:
    """Yield each heading's block range, up to the next same- or higher-level heading or the end of its parent."""
    ends = Counter({block.element: i + 1 for i, block in enumerate(blocks)})
    for element in reversed(page.elements[1:]):
        ends[element.parent] = max(ends[element.parent], ends[element])
    next_heading = dict.fromkeys(HEADING_TAGS, len(blocks))
    for i in reversed(range(len(blocks))):
        element = blocks[i].element
        if element.tag in HEADING_TAGS:
            yield i, min(
                ends[element.parent],
                *(index for tag, index in next_heading.items() if tag <= element.tag),
            )
            next_heading[element.tag] = i


def _prepend_title(
    blocks: Sequence[Block], article_elements: set[Element], titles: set[Element]
) -> list[Block]:
    """Return the article's blocks, prepending the directly preceding title if it has no title or opening heading."""
    start = next(
        i for i, block in enumerate(blocks) if block.element in article_elements
    )
    lacks_heading = (
        blocks[start].element.tag not in HEADING_TAGS and not titles & article_elements
    )
    title = [
        block
        for block in blocks[:start][-1:]
        if lacks_heading and block.element in titles
    ]
    return title + [block for block in blocks if block.element in article_elements]


def _sibling_group_key(element: Element) -> object:
    """Return a key that groups siblings with the same tag, class and attributes, since an article may span them."""
    return (
        (element.parent, element.tag, element.attributes)
        if "class" in element.attributes
        else element
    )


def _find_article_elements(
    page: Page, blocks: Sequence[Block], titles: set[Element], rules: BlockRules
) -> tuple[set[Element], bool]:
    """Return the likely article elements (none if directly in the body) and whether they are explicitly marked up."""
    prose_chars = _count_prose_chars(page, blocks, rules)
    n_blocks = _subtree_totals(page, ((block.element, 1) for block in blocks))
    n_titles = _subtree_totals(
        page, ((block.element, 1) for block in blocks if block.element in titles)
    )
    min_chars = ARTICLE_SHARE * prose_chars[page.elements[0]]

    containers = [
        node
        for node in page.elements[1:]
        if prose_chars[node] and node.tag not in ("html", "body")
    ]
    articles = [node for node in containers if node.tag == "article"]
    title_parents = {title.parent for title in titles if title.parent.is_article}
    titled = [node for node in containers if n_titles[node] and n_blocks[node] > 1]
    group_chars: Counter = Counter()
    for node in containers:
        group_chars[_sibling_group_key(node)] += prose_chars[node]
    titled = [
        node
        for node in titled
        if node in title_parents
        or group_chars[_sibling_group_key(node)]
        >= min(min_chars, 2 * rules.long_length)
    ]
    dominant = [
        node
        for node in containers
        if prose_chars[node] >= min_chars and (n_blocks[node] > 1 or node.is_article)
    ]
    article_like = [node for node in containers if node.is_article]
    # Ordered from strongest to weakest signal. Among nested elements, the last in document order is the innermost.
    candidate_tiers = (
        [
            node
            for node in articles
            if n_titles[node] and prose_chars[node] >= min_chars
        ],
        [node for node in articles if n_titles[node]],
        [node for node in articles if prose_chars[node] >= min_chars],
        titled[-1:],
        articles,
        dominant[-1:],
        article_like,
    )
    article_elements = set(next(filter(None, candidate_tiers), ()))
    group_keys = set(map(_sibling_group_key, article_elements))
    for element in page.elements:
        if (
            element.parent in article_elements
            or _sibling_group_key(element) in group_keys
        ):
            article_elements.add(element)
    return article_elements, any(candidate_tiers[:3]) and _has_prose(
        (block for block in blocks if block.element in article_elements), rules
    )
