"""Extract the main text of web pages: split into blocks, locate the article, and classify the blocks in two passes."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.block_rules import BlockRules, classify_blocks
from tillbook.llm.layout import classify_block_placements
from tillbook.llm.markup import parse_outline
from tillbook.llm.tasks import Columns, batch_to_columns, map_texts
from tillbook.llm.tokens import decode_texts


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text from each row's full `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Blocks are separated by a blank line. Null, empty and boilerplate-only pages produce empty text. Null IDs,
    null URLs and duplicate rows are preserved, and other columns are ignored. Does not shuffle.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [extract_page_text(html, rules) for html in decode_texts(batch["text"])]
        return batch_to_columns(batch) | {
            "text": texts,
            "n_chars": [len(text) for text in texts],
        }

    html_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").cast("string").alias("text"),
    )
    return map_texts(
        html_pages, extract_batch, "page_id long, url string, text string, n_chars long"
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    outline = parse_outline(html)
    content_mask = classify_blocks(
        outline.blocks, classify_block_placements(outline, rules), rules
    )
    return "\n\n".join(
        block.text
        for block, is_content in zip(outline.blocks, content_mask)
        if is_content
    )
