"""Extract the main text of web pages with a conditional random field over their leaf blocks.

Features come from each block's ancestor tags and text, and the most likely sequence of keep/drop labels is decoded
for the whole page. The model is trained on pages with known main text. `label_by_markup` generates this training data
from pages whose markup identifies the article. Training also includes each page with its semantic markup stripped, so
that the model generalizes to pages that have none.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.crf import LinearChainCRF, fit_crf
from logweir.llm.frames import sample_by_key_hash, clean_text_column, with_text_columns
from logweir.llm.html_blocks import BOILERPLATE_TAGS, HEADINGS, Block, Zone, leaf_blocks

# Training splits each page into chains of this many blocks. Inference decodes the page as a single chain.
BLOCKS_PER_CHAIN = 32

# Prior feature weights. They determine the outcome where the training data provides no evidence.
PRIOR_WEIGHTS = {
    "marked=article": 8.0,
    "marked=title": 8.0,
    "marked=elsewhere": -8.0,
    "marked=furniture": -12.0,
    "densest": 2.0,
    "sparse": -2.0,
    "links=3": -2.0,
}

_SEMANTIC_TAGS = BOILERPLATE_TAGS | {"article", "header", "main"}
# Alternative tag paths for a paragraph, each ordered from the outermost tag to the block's own.
_PARAGRAPH_FORMS = (
    ("ul", "li"),
    ("div",),
    ("h2",),
    ("blockquote",),
    ("table", "tr", "td"),
    ("pre",),
    ("ol", "li"),
)


def _find_article_zone(blocks: Sequence[Block]) -> Zone:
    """Return the highest zone supported by the title or at least a quarter of the text, which rules out teasers."""
    lengths = Counter()
    for block in blocks:
        if block.zone >= Zone.UNMARKED and block.tag not in HEADINGS:
            lengths[block.zone] += len(block.text)
    title_zones = {block.zone for block in blocks if block.tag == "h1"}
    candidates = (
        zone
        for zone in lengths
        if title_zones & {zone, Zone.HEADER} or 4 * lengths[zone] >= lengths.total()
    )
    return max(candidates, default=Zone.UNMARKED)


def _find_fallback_title(blocks: Sequence[Block]) -> Block | None:
    """Return the last h1 before the body text if the body has no title. Linked headings are skipped as site names."""
    titles = [
        block for block in blocks if block.tag == "h1" and block.zone != Zone.FURNITURE
    ]
    if any(title.in_densest or title.zone != Zone.UNMARKED for title in titles):
        return None
    leading = list(takewhile(lambda block: not block.in_densest, blocks))
    return next(
        (
            b
            for b in reversed(leading)
            if b.tag == "h1" and b.zone == Zone.UNMARKED and not b.link_share
        ),
        None,
    )


def _label_blocks_by_markup(blocks: Sequence[Block]) -> list[str]:
    """Label each block from markup alone as ``article``, ``title``, ``furniture``, ``elsewhere`` or ``nothing``."""
    article_zone = _find_article_zone(blocks)
    title = _find_fallback_title(blocks)

    def label_block(block: Block) -> str:
        if block is title:
            return "title"
        if block.tag == "h1" and block.zone not in (Zone.FURNITURE, Zone.UNMARKED):
            return "article"
        if (
            block.zone == Zone.HEADER
            and block.tag in HEADINGS
            and "article" in block.ancestors
        ):
            return "article"
        if block.zone < Zone.UNMARKED:
            return "furniture"
        if block.zone >= max(article_zone, Zone.MAIN):
            return "article"
        return (
            "elsewhere"
            if article_zone > Zone.UNMARKED and block.tag != "h1"
            else "nothing"
        )

    return [label_block(block) for block in blocks]


def block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Return the active feature names for each block of a page."""
    return [
        [
            f"marked={markup_label}",
            f"tag={block.tag}",
            *(
                f"in={tag}"
                for tag in sorted(block.ancestors - {"html", "body", block.tag})
            ),
            "densest" if block.in_densest else "sparse",
            f"links={round(3 * block.link_share)}",
            f"words={min(block.text.count(' ').bit_length(), 7)}",
            (
                "sentence"
                if block.text[-1] in ".!?\N{IDEOGRAPHIC FULL STOP}"
                else "fragment"
            ),
            "legal" if "\N{COPYRIGHT SIGN}" in block.text else "plain",
        ]
        for block, markup_label in zip(blocks, _label_blocks_by_markup(blocks))
    ]


def label_by_markup(pages: DataFrame, max_pages: int = 300) -> DataFrame:
    """Generate labelled pages (``html``, ``main_text``) from an unlabelled crawl.

    Samples at most ``max_pages`` by a hash of ``page_id`` and keeps those whose markup identifies the article.
    """

    def label_batch(htmls: pa.Array) -> dict:
        return {
            "main_text": [
                _extract_text_by_markup(leaf_blocks(html)) for html in htmls.to_pylist()
            ]
        }

    sample = sample_by_key_hash(pages.select("page_id", "html"), "page_id", max_pages)
    return with_text_columns(sample, "html", label_batch, "main_text string").where(
        "main_text != ''"
    )


def _extract_text_by_markup(blocks: Sequence[Block]) -> str:
    labels = _label_blocks_by_markup(blocks)
    main_lines = (
        block.text
        for block, label in zip(blocks, labels)
        if label in ("article", "title")
    )
    return "\n".join(main_lines) if "article" in labels else ""


def train_extractor(
    labelled_pages: DataFrame, max_chains: int = 2000
) -> LinearChainCRF:
    """Train a CRF on pages (``html``) and their ``main_text``, which has one line per block to keep.

    Features are extracted on the executors. At most ``max_chains`` chains of `BLOCKS_PER_CHAIN` blocks are sampled by
    hash and collected to the driver for fitting. Pages with a null ``main_text`` are ignored. With no training data,
    the model uses `PRIOR_WEIGHTS`.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                if chains := list(
                    _generate_training_chains(page["html"], page["main_text"])
                ):
                    yield pa.RecordBatch.from_pylist(chains)

    pages = labelled_pages.where("main_text IS NOT NULL").select(
        clean_text_column("html").alias("html"), "main_text"
    )
    chains = pages.mapInArrow(
        featurize_batches, "features array<array<string>>, labels array<boolean>"
    )
    rows = chains.orderBy(F.xxhash64("features", "labels")).limit(max_chains).collect()
    return fit_crf(
        [row.features for row in rows], [row.labels for row in rows], PRIOR_WEIGHTS
    )


def _generate_training_chains(html: str, main_text: str) -> Iterator[dict]:
    """Yield training chains for a page's original and augmented layouts, each with and without semantic markup."""
    lines = main_text.split("\n")[::-1]
    page = []
    for block in leaf_blocks(html):
        page.append((block, bool(lines) and block.text == lines[-1]))
        if page[-1][1]:
            lines.pop()
    for layout in (page, _augment_layout(page)):
        blocks, labels = [block for block, _ in layout], [
            is_main for _, is_main in layout
        ]
        for features in map(
            block_features,
            (blocks, [_strip_semantic_markup(block) for block in blocks]),
        ):
            for start in range(0, len(blocks), BLOCKS_PER_CHAIN):
                chain = slice(start, start + BLOCKS_PER_CHAIN)
                yield {"features": features[chain], "labels": labels[chain]}


def _strip_semantic_markup(block: Block) -> Block:
    tag = "div" if block.tag in _SEMANTIC_TAGS else block.tag
    return block._replace(
        tag=tag,
        ancestors=block.ancestors - _SEMANTIC_TAGS | {"div"},
        zone=Zone.UNMARKED,
    )


def _augment_layout(page: list[tuple[Block, bool]]) -> list[tuple[Block, bool]]:
    """Augment a labelled page so that the model does not learn to equate paragraphs with article content.

    Retags some paragraphs and copies a few after the article as negative examples that simulate reader comments.
    """
    augmented = []
    for block, is_main in page:
        if is_main and block.tag == "p" and len(block.text) % 2:
            tag_path = _PARAGRAPH_FORMS[len(block.text) % len(_PARAGRAPH_FORMS)]
            block = block._replace(
                tag=tag_path[-1], ancestors=block.ancestors - {"p"} | set(tag_path)
            )
        augmented.append((block, is_main))
    paragraphs = [block for block, is_main in page if is_main and block.tag == "p"]
    end = max(
        (index + 1 for index, (_, is_main) in enumerate(page) if is_main), default=0
    )
    augmented[end:end] = [
        (block._replace(zone=Zone.FURNITURE, in_densest=False), False)
        for block in paragraphs[:3]
    ]
    return augmented


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add or replace ``text`` with the main content blocks of the full ``html``, one per line in document order.

    The text is empty if the page is null, empty or has no main text. Preserves duplicate rows and does not shuffle.
    """
    return with_text_columns(
        pages, "html", partial(_extract_batch, model), "text string"
    )


def _extract_batch(model: LinearChainCRF, htmls: pa.Array) -> dict:
    decoded = (
        zip(blocks, model.decode(block_features(blocks)))
        for blocks in map(leaf_blocks, htmls.to_pylist())
    )
    return {
        "text": [
            "\n".join(block.text for block, is_main in page if is_main)
            for page in decoded
        ]
    }
