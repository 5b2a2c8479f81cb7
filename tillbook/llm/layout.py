"""Locate a page's main article from its markup and block features, and assign each block a `BlockContext`."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import pairwise, takewhile

from tillbook.llm.block_rules import (
    BlockRules,
    Label,
    BlockContext,
    classify_context_free,
)
from tillbook.llm.markup import Outline, BoilerplateHint, TextBlock, ContentZone

# Comment section headings, with and without a comment count, in the languages that have stop word lists.
_COMMENTS_HEADING = re.compile(
    r"\W*((readers?'? |user )?comments|leave a (comment|reply)|kommentare|commentaires|comentarios)\W*",
    re.IGNORECASE,
)
_COMMENT_WORDS = "(comment|response|commentaire|réponse|comentario|respuesta)s?|repl(y|ies)|kommentare?|antworten"
_COMMENTS_COUNT = re.compile(
    rf"\W*(\d+|no|one) (({_COMMENT_WORDS})\W*|({_COMMENT_WORDS}|thoughts?) (to|on|zu|à|a) [\"“„«].*)"
    rf"|({_COMMENT_WORDS}) ?\(\d+\)",
    re.IGNORECASE,
)
# An attribution verb, a time or a date distinguishes a comment byline from a step or question label.
_BYLINE = re.compile(
    r"\b(wrote|says|said|ago|schrieb|écrit|dijo)\b|\d:\d\d|\d{4}-\d\d-\d\d",
    re.IGNORECASE,
)
# Maximum depth to which nested wrappers are unwrapped.
_MAX_WRAPPERS = 4

_PLACEMENT_BY_HINT = {
    BoilerplateHint.NAMED: BlockContext.BESIDE,
    BoilerplateHint.DECLARED: BlockContext.APART,
}


def classify_block_placements(
    outline: Outline, rules: BlockRules
) -> list[BlockContext]:
    """Return the context of each block, in page order."""
    hints = _resolve_boilerplate_hints(outline, rules)
    content_indices = [
        i for i, hint in enumerate(hints) if hint not in _PLACEMENT_BY_HINT
    ]
    contexts = [_PLACEMENT_BY_HINT.get(hint, BlockContext.BESIDE) for hint in hints]
    located = {
        content_indices[i]: context
        for i, context in _locate_article_blocks(
            outline.only(content_indices), rules
        ).items()
    }
    length_by_tag = Counter()
    for i in located:
        length_by_tag[outline.blocks[i].element] += len(outline.blocks[i].text)
    for i, context in located.items():
        is_atypical_div = (
            outline.blocks[i].element == "div"
            and length_by_tag["div"] < length_by_tag["p"]
        )
        contexts[i] = (
            min(context, BlockContext.DOUBTED)
            if is_atypical_div or hints[i]
            else context
        )
    return contexts


def _is_prose(block: TextBlock, rules: BlockRules) -> bool:
    return (
        not block.is_heading
        and len(block.text) >= rules.short_length
        and not rules.is_links(block)
    )


def _resolve_boilerplate_hints(
    outline: Outline, rules: BlockRules
) -> list[BoilerplateHint]:
    """Return the strongest hint among each block's enclosing elements, after checking the hints against the text.

    HINTED is promoted to NAMED if the element contains neither prose nor a section heading. NAMED is cleared
    if the element wraps the article, such as a form around the whole page or a layout with class `sidebar-left`.
    """
    blocks = outline.blocks
    candidates = outline.suspects
    levels = [candidate.suspicion for candidate in candidates]
    has_text = [False] * len(candidates)
    for block, next_block in pairwise([*blocks, None]):
        starts_section = (
            block.is_heading
            and next_block is not None
            and not rules.is_links(next_block)
        )
        has_text[block.suspect] |= starts_section or _is_prose(block, rules)
    for candidate_id in reversed(range(1, len(candidates))):
        has_text[candidates[candidate_id].around] |= has_text[candidate_id]
        if (
            levels[candidate_id] == BoilerplateHint.HINTED
            and not has_text[candidate_id]
        ):
            levels[candidate_id] = BoilerplateHint.NAMED

    def propagate_hints() -> list[BoilerplateHint]:
        max_levels = levels[:1]
        for candidate, level in zip(candidates[1:], levels[1:]):
            max_levels.append(max(level, max_levels[candidate.around]))
        return [max_levels[block.suspect] for block in blocks]

    hints = propagate_hints()
    for _ in range(_MAX_WRAPPERS):
        if not (wrapper_id := _find_article_wrapper(blocks, hints, rules)):
            break
        while wrapper_id:
            levels[wrapper_id], wrapper_id = (
                BoilerplateHint.NONE,
                candidates[wrapper_id].around,
            )
        hints = propagate_hints()
    return hints


def _find_article_wrapper(
    blocks: Sequence[TextBlock], hints: Sequence[BoilerplateHint], rules: BlockRules
) -> int:
    """Return the ID of the NAMED candidate that contains an article when the rest of the page has none, or 0."""
    content_blocks, blocks_by_candidate = [], {}
    for block, hint in zip(blocks, hints):
        if hint < BoilerplateHint.DECLARED and not rules.is_links(block):
            (
                blocks_by_candidate.setdefault(block.suspect, [])
                if hint == BoilerplateHint.NAMED
                else content_blocks
            ).append(block)

    def content_length(group: Sequence[TextBlock]) -> int:
        return sum(
            len(block.text)
            for block in group
            if block.zone == ContentZone.ARTICLE or _is_prose(block, rules)
        )

    has_title = any(block.is_title for block in content_blocks)
    has_article = any(
        block.zone == ContentZone.ARTICLE and not block.is_heading
        for block in content_blocks
    ) or any(
        title.is_title and _is_prose(block, rules)
        for title, block in [
            *pairwise(content_blocks),
            *zip(content_blocks, content_blocks[2:]),
        ]
    )

    def may_be_article(group: Sequence[TextBlock]) -> bool:
        if has_article and (has_title or not any(block.is_title for block in group)):
            return False
        is_prose = [
            _is_prose(block, rules)
            or (block.zone == ContentZone.ARTICLE and not block.is_heading)
            for block in group
        ]
        return (
            sum(is_prose)
            + any(
                block.is_heading or block.zone == ContentZone.ARTICLE for block in group
            )
            > 1
        )

    lengths = {
        candidate_id: content_length(group)
        for candidate_id, group in blocks_by_candidate.items()
        if may_be_article(group)
    }
    best_id = max(lengths, key=lengths.get, default=0)
    return (
        best_id
        if best_id and lengths[best_id] > 2 * content_length(content_blocks)
        else 0
    )


def _locate_article_blocks(
    outline: Outline, rules: BlockRules
) -> dict[int, BlockContext]:
    """Map block indices to contexts for an outline with boilerplate removed. Blocks beside the article are omitted."""
    blocks = outline.blocks
    containers = outline.holders()
    indices, zone = _find_marked_blocks(blocks, rules)
    default_context = (
        BlockContext.ARTICLE if zone > ContentZone.UNMARKED else BlockContext.OPEN
    )
    labels = {
        i: classify_context_free(blocks[i], rules, default_context) for i in indices
    }
    comment_entries = _find_comment_entries(blocks, containers, labels, rules)
    comments_start = _find_comments_start(blocks, labels, rules)
    comments = dict.fromkeys(
        (i for i in indices if containers[i] in comment_entries or i >= comments_start),
        BlockContext.APART,
    )
    labels = {i: label for i, label in labels.items() if i not in comments}
    if zone == ContentZone.ARTICLE:
        return dict.fromkeys(labels, default_context) | comments
    possible, confirmed = _locate_unmarked_article(outline, containers, labels, rules)
    return (
        dict.fromkeys(possible, default_context)
        | {i: BlockContext.ARTICLE for i in confirmed if i in labels}
        | comments
    )


def _find_marked_blocks(
    blocks: Sequence[TextBlock], rules: BlockRules
) -> tuple[Sequence[int], ContentZone]:
    """Return the indices and zone of the most explicitly marked blocks that could be the article.

    If an article has both a title and a body, untitled articles are treated as teasers or reader comments.
    """

    def non_link_length(indices: Sequence[int]) -> int:
        return sum(len(blocks[i].text) - blocks[i].link_length for i in indices)

    all_indices = range(len(blocks))
    titled_article_ids = {
        block.article for block in blocks if block.article and block.is_title
    }
    marked = [i for i in all_indices if blocks[i].article in titled_article_ids]
    if any(
        len(blocks[i].text) >= rules.short_length and not blocks[i].is_heading
        for i in marked
    ):
        return marked, ContentZone.ARTICLE
    for zone in (ContentZone.ARTICLE, ContentZone.CONTENT):
        marked = [i for i in all_indices if blocks[i].zone >= zone]
        if marked and non_link_length(
            marked
        ) >= rules.min_article_share * non_link_length(all_indices):
            return marked, zone
    return all_indices, ContentZone.UNMARKED


def _locate_unmarked_article(
    outline: Outline,
    containers: Sequence[range],
    labels: dict[int, Label],
    rules: BlockRules,
) -> tuple[Iterable[int], Iterable[int]]:
    """Locate an unmarked article from the first-pass labels and return its possible and confirmed block indices.

    The body is the container that directly holds the most text not labeled BAD, and the article root is the smallest
    container with both the body and its title. Outside the root, only subsequent sections are included.
    """
    blocks = outline.blocks
    lengths = Counter()
    possible = list(labels)
    for i, label in labels.items():
        if label is not Label.BAD:
            lengths[containers[i]] += len(blocks[i].text)
    if not lengths:
        return possible, ()
    root = body = max(lengths, key=lengths.get)
    longest_index = max(
        filter(labels.__contains__, body), key=lambda i: len(blocks[i].text)
    )
    title_index = max(
        (i for i in labels if i <= longest_index and blocks[i].is_title),
        default=body.start,
    )
    if blocks[title_index].is_heading:
        root = next(
            span
            for span in outline.parts
            if title_index in span and body[0] in span and body[-1] in span
        )
        sections = {
            span
            for span in lengths
            if span.start >= root.stop and blocks[span.start].element == "h2"
        }
        sections -= {containers[i] for i in labels if _is_boundary(blocks[i], rules)}
        possible = [i for i in labels if i in root or containers[i] in sections]
    return possible, _find_article_span(blocks, [root, body], title_index, rules)


def _is_boundary(block: TextBlock, rules: BlockRules) -> bool:
    return rules.is_links(block) or "©" in block.text


def _find_article_span(
    blocks: Sequence[TextBlock],
    spans: Sequence[range],
    title_index: int,
    rules: BlockRules,
) -> Iterable[int]:
    """Return the first span that does not look like the whole page, or the indices from the title to the next boundary."""
    for span in spans:
        if (
            len(span) < len(blocks)
            and not rules.is_links(blocks[span[0]])
            and "©" not in blocks[span[-1]].text
        ):
            return span
    indices_from_title = (
        range(title_index, len(blocks)) if blocks[title_index].is_heading else ()
    )
    return takewhile(lambda i: not _is_boundary(blocks[i], rules), indices_from_title)


def _find_comment_entries(
    blocks: Sequence[TextBlock],
    containers: Sequence[range],
    labels: dict[int, Label],
    rules: BlockRules,
) -> set[range]:
    """Detect reader comments by structure: adjacent containers that each start with a byline and follow other prose.

    Steps and questions have the same structure, so inside a marked article the byline must also match `_BYLINE`.
    """

    def starts_with_byline(span: range) -> bool:
        first = blocks[span.start]
        if len(first.text) >= rules.short_length or len(span) < 2 or first.is_heading:
            return False
        if first.zone == ContentZone.ARTICLE:
            return bool(_BYLINE.search(first.text))
        return (
            first.element in ("div", "li") and blocks[span[-1]].element != first.element
        )

    entries = sorted(
        filter(starts_with_byline, set(containers)),
        key=lambda span: (span.start, -span.stop),
    )
    adjacent_entries = {
        entry
        for pair in pairwise(entries)
        if pair[0].stop == pair[1].start
        for entry in pair
    }
    prose_indices = (
        i for i, label in labels.items() if label in (Label.GOOD, Label.NEARLY_GOOD)
    )
    prose_start = next(
        (
            i
            for i in prose_indices
            if not blocks[i].is_heading and containers[i] not in adjacent_entries
        ),
        len(blocks),
    )
    return {entry for entry in adjacent_entries if entry.start > prose_start}


def _find_comments_start(
    blocks: Sequence[TextBlock], labels: dict[int, Label], rules: BlockRules
) -> int:
    """Return the index of the comment section heading after the first prose block, or `len(blocks)` if there is none.

    A bare "Comments" heading counts as an article section if a later heading of the same level is followed by prose.
    """
    prose_indices = [i for i in labels if _is_prose(blocks[i], rules)]
    section_starts = (
        i - 1
        for i in prose_indices
        if i and not _COMMENTS_HEADING.fullmatch(blocks[i - 1].text)
    )
    last_section_by_tag = {blocks[i].element: i for i in section_starts}
    for i in (
        i
        for i in labels
        if prose_indices and i > prose_indices[0] and not blocks[i].link_length
    ):
        block = blocks[i]
        if (
            block.is_heading or block.element in ("div", "p")
        ) and _COMMENTS_COUNT.fullmatch(block.text):
            if block.is_heading or len(block.text) < rules.short_length:
                return i
        if (
            block.is_heading
            and last_section_by_tag.get(block.element, 0) < i
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            return i
    return len(blocks)
