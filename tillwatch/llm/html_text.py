"""Extract the main text of web pages with two-pass, rule-based boilerplate removal.

The first pass classifies each text block independently by its length, link density, stop-word density and semantic
markup. The second classifies ambiguous blocks, such as headings and one-line paragraphs, by their nearest good or
bad neighbours (based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora", 2011).
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, compress, groupby, islice
from string import punctuation

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.batches import sanitise_text, with_text_fields
from tillwatch.llm.html_blocks import Block, Element, Zone, split_blocks

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i if in into is it
    its more no not of on one or our out she so than that the their there they this to was we were what when which
    who will with would you your
    aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit nach
    nicht noch oder sich sie sind über um und von war wie wir wird zu zum zur
    à au aux avec ce cette dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se ses
    son sont sur un une vous
    al como con del el ella este fue ha las lo los más para pero por sin su sus una y ya
    """.split())


class Label(Enum):
    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    BAD = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in characters. Link density is the fraction of characters inside links, and stop density is the
    fraction of words that are stop words.
    """

    short_below: int = 70
    long_from: int = 200
    doubtful_link_density: float = 0.25
    bad_link_density: float = 0.5
    low_stop_density: float = 0.10
    good_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block) -> Label:
        """Return the first-pass label. Non-prose text, such as a table, is near-good in an article and bad elsewhere."""
        if block.zone is Zone.FURNITURE or (
            block.link_density > self.bad_link_density and not block.is_title
        ):
            return Label.BAD
        if len(block.text) < self.short_below:
            return (
                Label.BAD
                if block.link_density and block.zone is Zone.PAGE
                else Label.SHORT
            )
        words = block.text.lower().split()
        stop_density = sum(
            word.strip(punctuation) in self.stop_words for word in words
        ) / len(words)
        if stop_density < self.low_stop_density and block.zone is Zone.PAGE:
            return Label.BAD
        is_prose = (
            stop_density >= self.good_stop_density
            and block.link_density <= self.doubtful_link_density
        )
        return (
            Label.GOOD
            if is_prose and len(block.text) >= self.long_from
            else Label.NEAR_GOOD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text`` (the content blocks of ``html`` joined by newlines), its ``n_chars``, and ``n_dropped_blocks``.

    Null, empty or boilerplate-only pages yield empty text. Malformed HTML is parsed on a best-effort basis, and long
    pages are not truncated. Runs in a single scan without a shuffle and depends only on ``html``, so null ids,
    duplicate rows and empty tables pass through.
    """

    def extract_batch(htmls: pa.Array) -> list[list]:
        texts, dropped_counts = [], []
        for blocks in map(split_blocks, htmls.to_pylist()):
            main_blocks = select_main_blocks(blocks, rules)
            texts.append("\n".join(block.text for block in main_blocks))
            dropped_counts.append(len(blocks) - len(main_blocks))
        return [texts, list(map(len, texts)), dropped_counts]

    return with_text_fields(
        pages,
        sanitise_text("html"),
        "text string, n_chars bigint, n_dropped_blocks bigint",
        extract_batch,
    )


def select_main_blocks(
    blocks: Sequence[Block], rules: BlockRules = BlockRules()
) -> list[Block]:
    """Return the blocks retained by both passes. Article boundaries count as good neighbours, page boundaries as bad.

    Every block is classified. Markup only determines where the more lenient article rules apply, so prose outside
    the article is retained too.
    """
    blocks = _mark_article_blocks(blocks, rules)
    article_blocks = [block for block in blocks if block.zone > Zone.PAGE]
    article_mask = iter(
        _classify_by_context(
            article_blocks, list(map(rules.label, article_blocks)), Label.GOOD
        )
    )

    main_blocks = []
    for is_article, run in groupby(blocks, lambda block: block.zone > Zone.PAGE):
        run = list(run)
        keep_mask = (
            article_mask
            if is_article
            else _classify_by_context(run, list(map(rules.label, run)), Label.BAD)
        )
        main_blocks += compress(run, islice(keep_mask, len(run)))
    return main_blocks


def _mark_article_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[Block]:
    """Mark the article: the highest-confidence markup zone, plus the element with the most prose if that is elsewhere."""
    declared_zone = max([Zone.MAIN, *(block.zone for block in blocks)])
    inferred_range = range(0)
    container, prose_chars = _find_main_container(
        (block for block in blocks if block.zone is not declared_zone), rules
    )
    if (
        container
        and prose_chars
        > _find_main_container(
            (block for block in blocks if block.zone is declared_zone), rules
        )[1]
    ):
        inferred_range = range(container.first, container.end)

    def assign_zone(index: int, block: Block) -> Block:
        if block.zone in (Zone.FURNITURE, declared_zone) or block.is_title:
            return block
        return block._replace(
            zone=Zone.ARTICLE if index in inferred_range else Zone.PAGE
        )

    return [assign_zone(index, block) for index, block in enumerate(blocks)]


def _find_main_container(
    blocks: Iterable[Block], rules: BlockRules
) -> tuple[Element | None, int]:
    """Return the element whose children in ``blocks`` contain the most prose, and its prose character count."""
    prose_chars = Counter({None: 0})
    for block in blocks:
        if rules.label(block) in (Label.GOOD, Label.NEAR_GOOD):
            prose_chars[block.container] += len(block.text)
    return prose_chars.most_common(1)[0]


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[Label], boundary: Label
) -> Iterable[bool]:
    """Run the second pass, yielding whether to keep each block given its own and its neighbours' labels."""

    def find_neighbour_labels(skipped: set[Label]) -> Iterable[tuple[Label, Label]]:
        def forward_fill(ordered_labels: Iterable[Label]) -> list[Label]:
            return list(
                accumulate(
                    ordered_labels,
                    lambda last, label: last if label in skipped else label,
                    initial=boundary,
                )
            )

        return zip(forward_fill(labels), forward_fill(reversed(labels))[-2::-1])

    definite = find_neighbour_labels({Label.SHORT, Label.NEAR_GOOD})
    non_short = find_neighbour_labels({Label.SHORT})
    for block, label, (before, after), nearest_non_short in zip(
        blocks, labels, definite, non_short
    ):
        if label in (Label.GOOD, Label.BAD):
            yield label is Label.GOOD
        elif block.is_heading and not block.is_title:
            yield after is Label.GOOD or (
                before is Label.GOOD and nearest_non_short[1] is Label.NEAR_GOOD
            )
        elif label is Label.NEAR_GOOD or boundary is Label.GOOD:
            yield Label.GOOD in (before, after) or (
                boundary is Label.GOOD
                and Label.NEAR_GOOD in (label, *nearest_non_short)
            )
        else:
            yield Label.GOOD in (before, after) and Label.BAD not in nearest_non_short
