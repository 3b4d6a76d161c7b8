"""Extract the main content of a web page with a two-pass, rule-based block classifier.

The first pass classifies each block by length, link density and stop word density. The second resolves
ambiguous blocks from their nearest GOOD or BAD neighbors (Pomikalek, "Removing boilerplate
and duplicate content from web corpora", 2011). Ads and comments can be fluent prose, and articles can
contain tables or verse, so the rules also use region hints from the markup. Article markup can promote
the blocks inside it, but never demotes the blocks outside it.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from enum import IntEnum
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, make_valid_utf8

from starmill.llm.html_blocks import BODY, Block, Region, split_blocks
from starmill.llm.tables import use_small_batches

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they
    this to was we were which will with you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat im ist mit nach nicht sich
    sie sind und von wie wird zu
    à au avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se son sont sur
    un une
    al como con del el este ha las lo los más no o para pero por si sin su sus una y""".split()
)

MAX_LINK_DENSITY = 0.3
MAX_LINK_DENSITY_IN_ARTICLE = 0.7
SHORT_CHARACTERS, LONG_CHARACTERS = 70, 200

# Stop word density thresholds, tuned for a list as short as STOP_WORDS.
SOME_STOP_WORDS, MANY_STOP_WORDS = 0.08, 0.15


class Label(IntEnum):
    BAD = 0
    DOUBTFUL = 1
    SHORT = 2
    NEARLY_GOOD = 3
    GOOD = 4


# Per-region promotions for non-boilerplate blocks. MAIN gets fewer because it often contains more than the article.
_LABEL_PROMOTIONS = {
    Region.MAIN: {Label.BAD: Label.DOUBTFUL},
    Region.ARTICLE: {
        Label.BAD: Label.DOUBTFUL,
        Label.SHORT: Label.NEARLY_GOOD,
        Label.NEARLY_GOOD: Label.GOOD,
    },
}


def extract_main_text(
    pages: DataFrame, stop_words: frozenset[str] = STOP_WORDS
) -> DataFrame:
    """Add the columns `text` (main content extracted from `html`) and `n_chars` (its length in code points).

    Character references are decoded, whitespace within each block is collapsed, and blocks are joined with
    a blank line in document order. Each page is parsed in full within its partition, without a shuffle.

    Null or empty HTML and pages with no main content produce an empty string. Malformed HTML never raises.
    Duplicate rows are preserved. Existing `text` and `n_chars` columns are overwritten; others pass through.
    """

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py() or "", stop_words) for page in html], pa.string()
        )

    use_small_batches(pages.sparkSession)
    extracted_df = pages.withColumn("text", extract(make_valid_utf8("html")))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """Extract the main content of a single HTML page."""
    blocks = split_blocks(html)
    content_blocks = _select_content_blocks(blocks, stop_words)
    wrapper_depth = min(
        (block.asides for block in blocks if block.region or block.heading == "h1"),
        default=0,
    )
    if not content_blocks and wrapper_depth:
        # An apparent aside, such as a form, wraps the whole page including its title or article. Retry ignoring it.
        content_blocks = _select_content_blocks(
            [
                replace(block, asides=max(block.asides - wrapper_depth, 0))
                for block in blocks
            ],
            stop_words,
        )
    return "\n\n".join(block.text for block in content_blocks)


def classify_block(block: Block, stop_words: frozenset[str] | None) -> Label:
    """Classify a block independently of its neighbors. Without `stop_words`, the stop word checks always pass."""
    if _is_boilerplate(block):
        return Label.BAD
    if len(block.text) < SHORT_CHARACTERS:
        return Label.NEARLY_GOOD if block.heading else Label.SHORT
    words = block.text.lower().split()
    stop_word_density = (
        sum(map(stop_words.__contains__, words)) / len(words) if stop_words else 1
    )
    if stop_word_density >= MANY_STOP_WORDS and len(block.text) >= LONG_CHARACTERS:
        return Label.GOOD
    return (
        Label.NEARLY_GOOD
        if stop_word_density >= SOME_STOP_WORDS or block.heading
        else Label.BAD
    )


def propagate_labels(labels: Sequence[Label]) -> list[Label]:
    """Resolve ambiguous labels to GOOD or BAD. NEARLY_GOOD needs one GOOD neighbor; DOUBTFUL and SHORT need two.

    Neighbors are the nearest GOOD or BAD blocks on each side; page boundaries count as BAD. DOUBTFUL is resolved
    first, then NEARLY_GOOD, so SHORT blocks between a newly promoted block and a GOOD one are also kept.
    """

    def resolve(
        labels: Sequence[Label], target_label: Label, min_good_neighbors: int
    ) -> list[Label]:
        prev_labels = _forward_fill_labels(labels)
        next_labels = _forward_fill_labels(labels[::-1])[::-1]
        resolved_labels = (
            (
                Label.GOOD
                if neighbors.count(Label.GOOD) >= min_good_neighbors
                else Label.BAD
            )
            for neighbors in zip(prev_labels, next_labels)
        )
        return [
            resolved if label is target_label else label
            for label, resolved in zip(labels, resolved_labels)
        ]

    return resolve(
        resolve(resolve(labels, Label.DOUBTFUL, 2), Label.NEARLY_GOOD, 1),
        Label.SHORT,
        2,
    )


def _select_content_blocks(
    blocks: list[Block], stop_words: frozenset[str]
) -> list[Block]:
    labels = _classify_all(blocks, stop_words)
    articles = _find_articles(blocks, labels)
    labels = _ensure_good_block(blocks, labels)
    for article in articles:
        for index, label in zip(
            article,
            _promote_article_labels([blocks[index] for index in article], stop_words),
        ):
            labels[index] = max(labels[index], label)
    labels = _promote_siblings(blocks, labels)
    # Drop ads and other asides inside a marked region before propagation so they don't affect their neighbors.
    candidate_indices = [
        index
        for index, block in enumerate(blocks)
        if not (block.region and block.asides)
    ]
    resolved_labels = propagate_labels([labels[index] for index in candidate_indices])
    return [
        blocks[index]
        for index, label in zip(candidate_indices, resolved_labels)
        if label is Label.GOOD
    ]


def _classify_all(blocks: list[Block], stop_words: frozenset[str]) -> list[Label]:
    labels = [classify_block(block, stop_words) for block in blocks]
    # If no block is GOOD, the stop word list may not cover the page's language, so retry without it.
    return (
        labels
        if Label.GOOD in labels
        else [classify_block(block, None) for block in blocks]
    )


def _forward_fill_labels(labels: Sequence[Label]) -> list[Label]:
    final_labels = (Label.GOOD, Label.BAD)
    return list(
        accumulate(
            labels,
            lambda prev, label: label if label in final_labels else prev,
            initial=Label.BAD,
        )
    )[1:]


def _find_articles(blocks: list[Block], labels: list[Label]) -> list[list[int]]:
    """Return the non-boilerplate block indices of each marked region that is a full article rather than a teaser.

    A region qualifies if it contains the page title or at least half as much text as the GOOD blocks outside it.
    """
    content_indices = [
        index for index, block in enumerate(blocks) if not _is_boilerplate(block)
    ]
    title_index = next(
        (index for index in content_indices if blocks[index].heading == "h1"), None
    )
    good_chars = [
        len(block.text) if label is Label.GOOD else 0
        for block, label in zip(blocks, labels)
    ]
    total_good_chars = sum(good_chars)

    def is_full_article(indices: list[int]) -> bool:
        good_chars_outside = total_good_chars - sum(
            good_chars[index] for index in indices
        )
        return title_index in indices or good_chars_outside <= 2 * sum(
            len(blocks[index].text) for index in indices
        )

    for region in (Region.ARTICLE, Region.MAIN):
        indices_by_element = defaultdict(list)
        for index in content_indices:
            if blocks[index].region is region:
                indices_by_element[blocks[index].mark].append(index)
        if articles := list(filter(is_full_article, indices_by_element.values())):
            return articles
    return []


def _promote_article_labels(
    article_blocks: list[Block], stop_words: frozenset[str]
) -> list[Label]:
    """Classify the blocks of a marked region and apply that region's label promotions."""
    labels = _ensure_good_block(
        article_blocks, _classify_all(article_blocks, stop_words)
    )
    if Label.GOOD not in labels:
        # Content with only short lines, such as verse, has no GOOD paragraph to propagate from, so keep all of it.
        return [Label.GOOD] * len(article_blocks)
    return [
        (
            Label.GOOD
            if block.heading == "h1"
            else _LABEL_PROMOTIONS[block.region].get(label, label)
        )
        for block, label in zip(article_blocks, labels)
    ]


def _promote_siblings(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """Promote non-boilerplate blocks that share a container with a GOOD block to at least NEARLY_GOOD.

    The body and main region are excluded as containers because they hold mixed content.
    """
    page_containers = {BODY} | {
        block.mark for block in blocks if block.region is Region.MAIN
    }
    good_containers = {
        block.container for block, label in zip(blocks, labels) if label is Label.GOOD
    } - page_containers
    return [
        (
            max(label, Label.NEARLY_GOOD)
            if block.container in good_containers and not _is_boilerplate(block)
            else label
        )
        for block, label in zip(blocks, labels)
    ]


def _ensure_good_block(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """Promote the longest NEARLY_GOOD paragraph to GOOD if no block is GOOD, as happens on short pages."""
    candidate_indices = [
        index
        for index, label in enumerate(labels)
        if label is Label.NEARLY_GOOD and not blocks[index].heading
    ]
    if Label.GOOD in labels or not candidate_indices:
        return labels
    longest_index = max(candidate_indices, key=lambda index: len(blocks[index].text))
    return [
        Label.GOOD if index == longest_index else label
        for index, label in enumerate(labels)
    ]


def _is_boilerplate(block: Block) -> bool:
    is_copyright = len(block.text) < LONG_CHARACTERS and "©" in block.text
    has_enough_plain_text = (1 - block.link_density) * len(
        block.text
    ) >= SHORT_CHARACTERS
    max_link_density = (
        MAX_LINK_DENSITY_IN_ARTICLE
        if block.region and has_enough_plain_text
        else MAX_LINK_DENSITY
    )
    return block.asides > 0 or block.link_density > max_link_density or is_copyright
