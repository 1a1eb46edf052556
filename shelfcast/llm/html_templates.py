"""Infer each host's page template from token equivalence classes (EXALG, Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a template have equal counts on every page, so they share an occurrence vector.
Such a class is valid if its tokens always appear in the same order and it is always nested in the same gap of the same
parent class. The nested valid classes form the template, and the remaining content is the data in its slots.

Occurrence vectors are never materialized. Their digests are computed incrementally, page by page, so a host of any size
can be aggregated map-side. Templates are never loaded in full either: each page looks up only its own tokens, so a host
can have any number of layouts.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.arrays import from_list_array, lengths_to_offsets, whole
from shelfcast.llm.html_pages import ParsedPage
from shelfcast.llm.html_slots import get_container_element
from shelfcast.llm.text import map_text_batches, sanitize_text
from shelfcast.operators.columns import alias_columns
from shelfcast.operators.joins import join_group_aggregates
from shelfcast.sources.workspace import (
    Materializer,
    scratch_tables,
    materialize_as_parquet,
)

# A page's tokens and, for each text token, its element's token, its slot container's token and its amount of prose.
TOKEN_SCHEMA = (
    "tokens array<long>, elements array<long>, holders array<long>, prose array<long>"
)
PLACEMENT_SCHEMA = "vector long, parent long, gap long, sequence long, is_valid boolean"

# Minimum fraction of a class's pages that must agree on its token order and placement, so a few outliers do not
# invalidate it. Template text must also appear on at least this fraction of the pages that contain its element.
MIN_AGREEMENT_RATIO = 0.9

PLACEMENT_BATCH_TOKENS = 2**18


def extract_host(url_col: str, page_id_col: str) -> Column:
    """Extract the lowercase host from a URL. A page without a host gets a synthetic one based on its page ID."""
    host = lower(
        regexp_extract(
            sanitize_text(url_col),
            r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)",
            1,
        )
    )
    return when(host != "", host).otherwise(concat_ws("", lit("#"), page_id_col))


def page_digest() -> Column:
    """Return a hash of (`page_id`, `url`, `html`) that identifies a row. Duplicate rows have the same hash."""
    return xxhash64("page_id", "url", "html")


def build_page_skeletons(pages: DataFrame) -> DataFrame:
    """Tokenize each page into the `TOKEN_SCHEMA` columns, plus its `host`, `page` digest and `row` ID.

    The result must be materialized for the `row` IDs to be stable.
    """
    pages_with_host = pages.select(
        extract_host("url", "page_id").alias("host"),
        page_digest().alias("page"),
        "html",
    )
    tokenized = map_text_batches(
        pages_with_host,
        [sanitize_text("html")],
        _tokenise,
        TOKEN_SCHEMA,
        keep=["host", "page"],
    )
    return tokenized.withColumn("row", monotonically_increasing_id())


def infer_templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """Infer templates from pages (`page_id`, `url`, `html`), returning one row per `host` and `token` in a valid class.

    Each class has a `vector` digest, a `support` (its page count, at least `min_pages`), the `parent` class and `gap`
    it is nested in, and a `repeats` flag for whether it occurs more than once on a page. Each token has `prose`, the
    mean amount of non-template prose per page in the slot that the token opens.
    """
    with scratch_tables(pages.sparkSession) as materialize:
        return materialize_as_parquet(
            infer_templates_from_skeletons(
                materialize(build_page_skeletons(pages)), materialize, min_pages
            )
        )


def infer_templates_from_skeletons(
    skeletons: DataFrame, materialize: Materializer, min_pages: int = 5
) -> DataFrame:
    """Infer templates as in `infer_templates`, starting from materialized page skeletons."""
    tokens = materialize(_build_occurrence_vectors(skeletons))
    members = materialize(
        _find_equivalence_class_members(tokens.filter(col("support") >= min_pages))
    )
    template_tokens = materialize(
        members.join(_find_valid_placements(skeletons, members), "vector")
    )
    data_tokens = tokens.filter(col("prose") > 0).join(
        template_tokens, ["host", "token"], "left_anti"
    )
    slot_prose = data_tokens.groupBy("host", col("holder").alias("token")).agg(
        F.sum("prose").alias("prose")
    )
    with_prose = template_tokens.join(slot_prose, ["host", "token"], "left").drop(
        "size"
    )
    return with_prose.withColumn("prose", zeroifnull("prose") / col("support"))


def collect_known_tokens(
    skeletons: DataFrame, members: DataFrame, page_col: str, member_cols: Sequence[str]
) -> DataFrame:
    """Group by `page_col` and collect the tokens found in `members`, with `member_cols`, into an ordered `known` array."""
    join_key = xxhash64("host", "token").alias("key")
    occurrences = skeletons.select(
        page_col, "host", posexplode("tokens").alias("place", "token")
    ).select(page_col, "place", join_key)
    lookup = members.select(
        join_key, "support", struct("token", *member_cols).alias("member")
    )
    matched = join_group_aggregates(
        occurrences, lookup, ["key"], "support", [page_col]
    ).filter("member IS NOT NULL")
    return matched.groupBy(page_col).agg(
        sort_array(collect_list(struct("place", "member")))["member"].alias("known")
    )


def struct_lists_to_tuples(list_array: pa.Array) -> list[list[tuple]]:
    """Convert an Arrow array of struct lists to lists of tuples. This is much faster than converting via dicts."""
    values, lengths = from_list_array(list_array)
    rows = list(zip(*(column.to_numpy(False).tolist() for column in values.flatten())))
    return [rows[start:end] for start, end in pairwise(lengths_to_offsets(lengths))]


def _tokenise(sources: pa.Array) -> list[pa.Array]:
    rows = []
    for page in map(ParsedPage, sources.to_pylist()):
        token_attrs = [(0, 0, 0)] * len(page.tokens)
        for block in page.blocks:
            token_attrs[block.place] = (
                block.element.role,
                get_container_element(block).role,
                block.prose,
            )
        rows.append((page.tokens, *zip(*token_attrs)))
    return [pa.array(column, pa.list_(pa.int64())) for column in zip(*rows)]


def _build_occurrence_vectors(skeletons: DataFrame) -> DataFrame:
    """Compute the occurrence vector digest and page count per host and token. Digests are never shared across hosts."""
    schema = "host string, row long, token long, element long, holder long, n long, prose long"
    page_counts = map_text_batches(
        skeletons,
        ["tokens", "elements", "holders", "prose", "host", "row"],
        _count_tokens_per_page,
        schema,
    )
    aggregations = {
        "vector": bit_xor(xxhash64("row", "n")),
        "support": count("*"),
        "repeats": F.max("n") > 1,
        "prose": F.sum("prose"),
    }
    return page_counts.groupBy("host", "token", "element").agg(
        *alias_columns(aggregations), F.max("holder").alias("holder")
    )


def _count_tokens_per_page(
    tokens: pa.Array,
    elements: pa.Array,
    holders: pa.Array,
    prose: pa.Array,
    *pages: pa.Array
) -> list[pa.Array]:
    flattened = [
        pc.list_parent_indices(tokens),
        *(list_array.flatten() for list_array in (tokens, elements, holders, prose)),
    ]
    column_names = ["page", "token", "element", "holder", "prose"]
    grouped = pa.table(flattened, column_names).group_by(
        column_names[:3], use_threads=False
    )
    page_indices, *token_stats = map(
        whole,
        grouped.aggregate(
            [("holder", "max"), ([], "count_all"), ("prose", "sum")]
        ).columns,
    )
    return [*(column.take(page_indices) for column in pages), *token_stats]


def _find_equivalence_class_members(tokens: DataFrame) -> DataFrame:
    """Return tokens with their class `size`, excluding classes formed by duplicated content such as copied articles."""
    elements = tokens.filter("element = 0").selectExpr(
        "host", "token AS element", "support AS element_support"
    )
    text_tokens = join_group_aggregates(
        tokens.filter("element <> 0"), elements, ["host", "element"], "element_support"
    )
    duplicate_content = text_tokens.filter(
        col("support") < MIN_AGREEMENT_RATIO * col("element_support")
    ).select("vector")
    class_sizes = (
        tokens.groupBy("vector")
        .agg(count("*").alias("size"))
        .join(duplicate_content, "vector", "left_anti")
    )
    return tokens.select("host", "token", "vector", "support", "repeats").join(
        class_sizes, "vector"
    )


def _find_valid_placements(skeletons: DataFrame, members: DataFrame) -> DataFrame:
    """Return (`vector`, `parent`, `gap`) for classes with consistent order and nesting on nearly all of their pages."""
    pages = collect_known_tokens(skeletons, members, "row", ["vector", "size"])
    placements = map_text_batches(
        pages,
        ["known"],
        _compute_class_placements,
        PLACEMENT_SCHEMA,
        max_bytes=PLACEMENT_BATCH_TOKENS,
    )
    votes = placements.groupBy(placements.columns).count()
    top_placement = F.max(
        when(col("is_valid"), struct("count", "parent", "gap"))
    ).alias("winner")
    vote_totals = votes.groupBy("vector").agg(
        top_placement, F.sum("count").alias("n_votes")
    )
    valid_classes = vote_totals.filter(
        col("winner.count") >= MIN_AGREEMENT_RATIO * col("n_votes")
    )
    return valid_classes.select("vector", "winner.parent", "winner.gap")


def _compute_class_placements(pages: pa.Array) -> list[pa.Array]:
    rows = []
    for known_tokens in struct_lists_to_tuples(pages):
        rows += compute_class_nesting(
            [token for token, _, _ in known_tokens],
            {token: (vector, size) for token, vector, size in known_tokens},
        )
    return [pa.array(column) for column in zip(*rows)]


@dataclass(slots=True)
class _Span:
    """A single occurrence of an equivalence class, from its first token to its last."""

    vector: int
    slot: tuple[int, int]
    tokens: list[int] = field(default_factory=list)


def compute_class_nesting(
    tokens: Sequence[int], class_by_token: dict[int, tuple[int, int]]
) -> list[tuple[int, int, int, int, bool]]:
    """Compute how equivalence classes nest on one page, given the (vector, size) of each token's class.

    Returns one (vector, parent vector, gap in the parent, token order hash, is_valid) tuple per class. A class is valid
    on this page if every occurrence is complete, has the same order and placement, and spans no token of an outer class.
    """
    stack, open_vectors, placements, invalid_vectors = (
        [_Span(0, (0, 0))],
        set(),
        {},
        set(),
    )
    for token in filter(class_by_token.__contains__, tokens):
        vector, size = class_by_token[token]
        if vector not in open_vectors:
            stack.append(_Span(vector, (stack[-1].vector, len(stack[-1].tokens))))
            open_vectors.add(vector)
        while stack[-1].vector != vector:
            invalid_vectors.add(stack[-1].vector)
            open_vectors.remove(stack.pop().vector)
        stack[-1].tokens.append(token)
        if len(stack[-1].tokens) == size:
            span = stack.pop()
            open_vectors.remove(vector)
            placement = (*span.slot, hash(tuple(span.tokens)))
            if placements.setdefault(vector, placement) != placement:
                invalid_vectors.add(vector)
    invalid_vectors |= open_vectors
    return [
        (vector, *placements.get(vector, (0, 0, 0)), vector not in invalid_vectors)
        for vector in {*placements, *invalid_vectors}
    ]
