"""Extract the main text of web pages using per-host templates."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, length

from shelfcast.llm.html_pages import ParsedPage
from shelfcast.llm.html_slots import Template, article_blocks
from shelfcast.llm.html_templates import (
    collect_known_tokens,
    page_digest,
    struct_lists_to_tuples,
    build_page_skeletons,
    infer_templates_from_skeletons,
)
from shelfcast.llm.text import map_text_batches, sanitize_text
from shelfcast.sources.workspace import scratch_tables, materialize_as_parquet


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url`, the article `text` and its length `n_chars` for each row of (`page_id`, `url`, `html`).

    Character references are decoded, whitespace is collapsed to single spaces, and blocks are joined with a space.
    Templates are inferred from the input unless `templates` is given. Pages with no URL, or from a host with too few
    pages, are extracted without a template. Null or empty HTML and pages with no article produce empty text. Pages
    are never truncated, duplicate rows are kept, other columns are ignored, and empty input returns no rows.
    """
    with scratch_tables(pages.sparkSession) as materialize:
        skeletons = materialize(build_page_skeletons(pages))
        templates = (
            materialize(infer_templates_from_skeletons(skeletons, materialize))
            if templates is None
            else templates
        )
        page_tokens = skeletons.select(
            "page", "host", array_distinct("tokens").alias("tokens")
        ).distinct()
        known_tokens = materialize_as_parquet(
            collect_known_tokens(page_tokens, templates, "page", ["prose", "repeats"])
        )
    keyed_pages = pages.select("page_id", "url", "html", page_digest().alias("page"))
    # Force a sort-merge join: the token lists grow with the input, but compress so well that the planner would
    # underestimate their size.
    joined = keyed_pages.join(known_tokens.hint("merge"), "page", "left")
    texts = map_text_batches(
        joined,
        [sanitize_text("html"), "known"],
        _extract_article_batch,
        "text string",
        ["page_id", "url"],
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def _extract_article_batch(sources: pa.Array, known: pa.Array) -> list[pa.Array]:
    articles = map(
        article_blocks,
        map(ParsedPage, sources.to_pylist()),
        map(Template.of, struct_lists_to_tuples(known)),
    )
    return [
        pa.array(
            [" ".join(block.text for block in blocks) for blocks in articles],
            pa.string(),
        )
    ]
