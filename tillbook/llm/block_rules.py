"""Two-pass, rule-based classification of page blocks as main content or boilerplate (after Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop word density. The second resolves
undecided blocks using the labels of their nearest decided neighbours. Both passes use the markup, which assigns each
block a `BlockContext` that determines how strictly its text is checked.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, IntEnum

from tillbook.llm.markup import TextBlock
from tillbook.llm.wordlists import STOP_WORDS


class Label(Enum):
    BAD = "bad"
    SHORT = "short"
    NEARLY_GOOD = "nearly good"
    GOOD = "good"


class BlockContext(IntEnum):
    """A block's location in the page structure, ordered from least to most likely to be main content."""

    # Explicitly marked as non-content, such as a footer or reader comments. Always rejected.
    APART = 0
    # Outside the article, or in an element named like boilerplate. Very long prose may inherit its neighbours' label.
    BESIDE = 1
    # No signal from the markup. Long prose is good.
    OPEN = 2
    # In the article, but in an unusual element. Any prose is good, and long text without stop words is bad.
    DOUBTED = 3
    # In the article body, where figures, code and other languages are not rejected for lacking stop words.
    ARTICLE = 4


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for both classification passes. Lengths are in characters.

    Attributes:
        max_link_density: Blocks with a higher fraction of link text are bad.
        short_length: Shorter blocks cannot be classified without their neighbours.
        long_length: Minimum length for a block with high stop word density to be good.
        telling_length: Minimum length for such a block to avoid outright rejection outside the article.
        few_stop_words: Stop word density below which a block is not prose.
        many_stop_words: Stop word density at or above which a block is definitely prose.
        min_article_share: A marked section with no title and a smaller fraction of the page's non-link text is a teaser.
        stop_words: Lowercase stop words for all languages of the input pages.
    """

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 200
    telling_length: int = 800
    few_stop_words: float = 0.08
    many_stop_words: float = 0.16
    min_article_share: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def is_links(self, block: TextBlock) -> bool:
        return block.link_length > self.max_link_density * len(block.text)

    def stop_word_density(self, block: TextBlock) -> float:
        return sum(map(self.stop_words.__contains__, block.words)) / max(
            len(block.words), 1
        )


def classify_blocks(
    blocks: Sequence[TextBlock], contexts: Sequence[BlockContext], rules: BlockRules
) -> list[bool]:
    """Return whether each block is main content.

    The second pass works outwards from the article, so that an inline advert does not separate a short line from
    its paragraph.
    """
    labels = [
        classify_context_free(block, rules, context)
        for block, context in zip(blocks, contexts)
    ]
    if (
        max(contexts, default=BlockContext.APART) == BlockContext.OPEN
        and Label.GOOD not in labels
    ):
        # A short article has no good block to seed the second pass, so promote its longest prose block.
        if prose_indices := [
            i for i, label in enumerate(labels) if label is Label.NEARLY_GOOD
        ]:
            labels[max(prose_indices, key=lambda i: len(blocks[i].text))] = Label.GOOD
    for min_context in (BlockContext.DOUBTED, BlockContext.OPEN, BlockContext.APART):
        indices = [i for i, context in enumerate(contexts) if context >= min_context]
        for i, is_content in zip(
            indices,
            classify_in_context(
                [labels[i] for i in indices], min_context > BlockContext.OPEN
            ),
        ):
            labels[i] = Label.GOOD if is_content else Label.BAD
    return [label is Label.GOOD for label in labels]


def classify_context_free(
    block: TextBlock, rules: BlockRules, context: BlockContext
) -> Label:
    """Label a block independently of its neighbours (first pass)."""
    length = len(block.text)
    if rules.is_links(block) or context == BlockContext.APART:
        return Label.BAD
    if context < BlockContext.ARTICLE and (
        "©" in block.text or (block.link_length and length < rules.short_length)
    ):
        return Label.BAD
    if context == BlockContext.BESIDE:
        is_long_prose = (
            length >= rules.telling_length
            and rules.stop_word_density(block) >= rules.many_stop_words
        )
        return Label.SHORT if is_long_prose else Label.BAD
    if length < rules.short_length:
        return Label.NEARLY_GOOD if block.is_heading else Label.SHORT
    density = rules.stop_word_density(block)
    if density >= rules.many_stop_words and (
        context > BlockContext.OPEN or length >= rules.long_length
    ):
        return Label.GOOD
    return (
        Label.NEARLY_GOOD
        if context == BlockContext.ARTICLE or density >= rules.few_stop_words
        else Label.BAD
    )


def classify_in_context(labels: Sequence[Label], in_article: bool) -> list[bool]:
    """Return whether each block is main content, using its neighbours' labels (second pass).

    A nearly good block needs a good neighbour on one side. A short block also needs a good or nearly good neighbour
    on the other, unless it is in an article. Article boundaries count as good and page boundaries as bad.
    """
    boundary_label = Label.GOOD if in_article else Label.BAD

    def scan_preceding(sequence: Sequence[Label]) -> Iterator[tuple[Label, Label]]:
        """Yield the nearest preceding decided (good or bad) label and non-short label for each block."""
        decided = non_short = boundary_label
        for label in sequence:
            yield decided, non_short
            decided = label if label in (Label.GOOD, Label.BAD) else decided
            non_short = non_short if label is Label.SHORT else label

    def is_content(
        label: Label, before: tuple[Label, Label], after: tuple[Label, Label]
    ) -> bool:
        decided, non_short = zip(before, after)
        if label in (Label.GOOD, Label.BAD):
            return label is Label.GOOD
        return Label.GOOD in decided and (
            in_article or label is Label.NEARLY_GOOD or Label.BAD not in non_short
        )

    return list(
        map(
            is_content,
            labels,
            scan_preceding(labels),
            reversed(list(scan_preceding(labels[::-1]))),
        )
    )
