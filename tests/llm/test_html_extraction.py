"""Test article extraction on synthetic sites with known article text."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest

from shelfcast.llm import queries
from shelfcast.llm.html_extraction import extract_articles
from shelfcast.llm.html_pages import ParsedPage
from shelfcast.llm.html_slots import Template, article_blocks
from shelfcast.llm.html_templates import infer_templates, compute_class_nesting
from tests.helpers import read_pandas, collect_sorted_rows
from tests.llm import corpora

PAGE_SCHEMA = "page_id long, url string, html string"

# Maps each host to (page template, reader comment template). Only the first site uses semantic markup.
SITE_TEMPLATES = {
    "marked.example": (
        "<header><h1>The Daily</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>{body}"
        "<div class='ad-slot'>{advert}</div><section id=comments>{comments}</section></article>"
        "<aside>{side}</aside></main><form><label>Mail</label><input></form><footer>{advert}</footer>",
        "<article><p>{name}</p><p>{text}</p></article>",
    ),
    "opaque.example": (
        "<div class=k1>{menu}</div><div class=k2>{advert}</div><div class=k3><h1>{title}</h1><div class=k4>{body}"
        "<p>Sign up for our letter.</p><div class=k5>Tell your friends</div>{comments}</div></div>"
        "<div class=k8><p>{side}</p></div><div class=k9>{terms}</div>",
        "<div class=k6><div class=k7>{name}</div><p>{text}</p></div>",
    ),
    "nameless.example": (
        "<div>{menu}</div><div><p>{terms}</p></div><div><h1>{title}</h1>{body}</div><div>{comments}</div>"
        "<div><p>{advert}</p></div>",
        "<div><b>{name}</b><p>{text}</p></div>",
    ),
    "tables.example": (
        "<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{side}</table><p>{terms}",
        "",
    ),
}


def generate_site_pages(n_pages=12):
    rng = random.Random(0)

    def make_text(n_words):
        return " ".join(corpora.prose(rng, n_words))

    for host, (page_template, comment_template) in SITE_TEMPLATES.items():
        terms = make_text(400)
        for page_number in range(n_pages):
            title, paragraphs = make_text(4), [
                make_text(rng.randrange(5, 60)) for _ in range(rng.randrange(1, 6))
            ]
            source = page_template.format(
                menu="".join(
                    f"<li><a href='/{n}'>{make_text(1)}</a></li>"
                    for n in range(rng.randrange(3, 7))
                ),
                title=title,
                body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
                comments="".join(
                    comment_template.format(name=make_text(1), text=make_text(50))
                    for _ in range(rng.randrange(8))
                ),
                advert=make_text(10),
                side=make_text(40),
                terms=terms,
            )
            yield f"https://{host}/{page_number}", f"<html><body>{source}</body></html>", " ".join(
                [title, *paragraphs]
            )


def test_templates_recover_articles_missed_by_single_page_extraction(spark):
    pages = list(generate_site_pages())
    pages_df = corpora.make_df(
        spark,
        [(page_id, url, source) for page_id, (url, source, _) in enumerate(pages)],
        PAGE_SCHEMA,
    )
    templates_df = infer_templates(pages_df)
    expected = [
        (page_id, url, text, len(text)) for page_id, (url, _, text) in enumerate(pages)
    ]
    assert (
        collect_sorted_rows(
            extract_articles(corpora.with_conflicting_columns(pages_df), templates_df)
        )
        == expected
    )
    rows_without_templates = collect_sorted_rows(
        extract_articles(pages_df, templates_df.limit(0))
    )
    assert sum(row in expected for row in rows_without_templates) < len(expected) / 2

    host_tokens_df = templates_df.where("host = 'opaque.example'")
    classes = (
        host_tokens_df.groupBy("vector", "parent", "gap", "repeats").count().collect()
    )
    (root,) = (row for row in classes if row.parent == 0)
    repeating_classes = sorted(
        (row.gap, row["count"])
        for row in classes
        if row.repeats and row.parent == root.vector
    )
    # Expect the menu items and the comments. The paragraphs enclose a text token of the root class, so they are not nested in it.
    assert [n_tokens for _, n_tokens in repeating_classes] == [2, 6]

    for host in SITE_TEMPLATES:
        actual = (
            templates_df.where(templates_df.host == host)
            .groupBy("vector")
            .agg({"token": "collect_list"})
            .collect()
        )
        assert {
            frozenset(tokens) for _, tokens in actual
        } == reference_equivalence_classes(
            [ParsedPage(source) for url, source, _ in pages if host in url]
        )


def reference_equivalence_classes(pages):
    """Compute the valid token equivalence classes from fully materialized occurrence vectors."""
    tokens_by_vector = defaultdict(set)
    for token in {token for page in pages for token in page.tokens}:
        tokens_by_vector[tuple(page.tokens.count(token) for page in pages)].add(token)
    classes = [
        frozenset(tokens)
        for vector, tokens in tokens_by_vector.items()
        if sum(map(bool, vector)) >= 5
    ]
    class_by_token = {
        token: (tokens, len(tokens)) for tokens in classes for token in tokens
    }
    nesting_counts = Counter(
        nesting
        for page in pages
        for nesting in compute_class_nesting(page.tokens, class_by_token)
    )
    support = Counter(nesting[0] for nesting in nesting_counts.elements())
    return {
        tokens
        for (tokens, *_, is_valid), n in nesting_counts.items()
        if is_valid and n >= 0.9 * support[tokens]
    }


# Templates in which all text belongs to the article. Each {} is filled with new random text on every page.
FULL_ARTICLE_TEMPLATES = [
    "<main><article class='post category-social'><h2>{}</h2><p>{}</p></article></main>",
    "<article><header><h1>{}</h1></header><p>{}</p></article>",
    "<div class=post><header class=entry-header><h1>{}</h1></header><div class=text><p>{}</p></div></div>",
    "<article><h1>{}</h1><p>{}</p><section id=related-work><h2>{}</h2><p>{}</p></section></article>",
    "<article><h1>{}</h1><section id=social-history><p>{}</p></section><p>{}</p></article>",
    "<article><h1>{}</h1><pre>{} <span class=hljs-comment>{}</span> <span class=comment>{}</span></pre></article>",
    "<article><h1>{}</h1><p>{}</p><ul><li>See <a href=/x>{}</a></li></ul></article>",
    "<article><h1>{}</h1><h2>Ingredients</h2><ul><li>{}</li><li>salt</li></ul><h2>Method</h2><p>{}</p></article>",
    "<div class=post><h1>{}</h1><div class=lead>{}</div><div class=body><p>{}</p><p>{}</p></div></div>",
    "<main><div class=lead><p>{}</p></div><div class=body><p>{}</p><p>{}</p></div></main>",
    "<h1>{}</h1><div class=lead><p>{} {}</p></div><div class=body><p>{} {}</p><p>{}</p></div>",
]


def test_extracts_full_article_even_when_layout_is_rare_on_host(spark):
    rng, rows, expected = random.Random(1), [], []
    for index, template in enumerate(FULL_ARTICLE_TEMPLATES * 6):
        article = template.format(*(" ".join(corpora.prose(rng, 20)) for _ in range(6)))
        with_boilerplate = article.replace(
            "</article>", "<p class=k1>Thanks for reading.</p></article>"
        )
        source = f"<nav>Home</nav>{with_boilerplate}<footer>Imprint</footer>"
        for host in ("all", f"own{index % len(FULL_ARTICLE_TEMPLATES)}"):
            wrapper = f"<div class=layout{index % len(FULL_ARTICLE_TEMPLATES)}>" * (
                host == "all"
            )
            rows.append(
                (len(rows), f"https://{host}.example/{index}", wrapper + source)
            )
            expected.append(
                (len(expected), " ".join(re.sub("<[^>]*>", " ", article).split()))
            )
    assert (
        collect_sorted_rows(
            extract_articles(corpora.make_df(spark, rows, PAGE_SCHEMA)),
            "page_id",
            "text",
        )
        == expected
    )


def test_equivalence_classes_must_be_ordered_and_nested():
    class_by_token = {1: (10, 3), 2: (10, 3), 3: (10, 3), 4: (20, 2), 5: (20, 2)}

    def get_valid_nesting(tokens):
        return {
            vector: (parent, gap)
            for vector, parent, gap, _, is_valid in compute_class_nesting(
                tokens, class_by_token
            )
            if is_valid
        }

    assert get_valid_nesting([1, 2, 4, 9, 5, 4, 5, 3]) == {10: (0, 0), 20: (10, 2)}
    assert (
        get_valid_nesting([1, 4, 2, 5, 3])
        == get_valid_nesting([1, 2, 4, 5, 5, 4, 3])
        == get_valid_nesting([1, 4, 5, 2, 4, 5, 3])
        == {10: (0, 0)}
    )


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &copy\n\t x &amp;amp;",
            "a&b <i> é😀 © x &amp;",
        ),
        ("<P>un<b>bro</b>ken<br>line<p>next 1 < 2", "unbroken line next 1 < 2"),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>no --><p title='a>b'>yes",
            "yes",
        ),
        (
            "<article><p>one <span class=ad>buy <span>it</span> now</span>two<p hidden>no</article>",
            "one two",
        ),
        (
            "<form><div class=with-sidebar><h1>Head</h1><p>the body</p></div></form>",
            "Head the body",
        ),
        (
            "<div><section><h2>A</h2><p>first</section><section><p>second</section></div>",
            "A first second",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("plain &#" + "9" * 5000 + "; <a href='cut", "plain \ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            "<article><h1>Baking</h1><p>bread</p><section id=cookies><p>oat</section></article>",
            "Baking bread oat",
        ),
    ],
    ids=range(10),
)
def test_extracts_single_page_without_template(source, text):
    assert (
        " ".join(
            block.text
            for block in article_blocks(ParsedPage(source), Template.of(None))
        )
        == text
    )


def test_handles_edge_case_rows_and_host_with_only_duplicate_pages(spark):
    long_text = "word " * 200_000 + "end"
    duplicate_html = "<nav>menu</nav><div><p>The one story</p><p>told again</p></div>"
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "not a url", "<p>text"),
        *[(3, None, f"<p>{long_text}")] * 2,
    ]
    rows += [
        (10 + n, f"HTTP://user@Copies.example:80/{n}", duplicate_html) for n in range(6)
    ]
    expected = [(None, "text"), (1, ""), (2, ""), (3, long_text), (3, long_text)]
    expected += [(10 + n, "The one story told again") for n in range(6)]
    assert (
        collect_sorted_rows(
            extract_articles(corpora.make_df(spark, rows, PAGE_SCHEMA)),
            "page_id",
            "text",
        )
        == expected
    )
    assert extract_articles(corpora.make_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_query_returns_article_element_text(spark, medium_dir):
    def extract_article_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page.page_id, extract_article_text(page.html))
        for page in read_pandas(medium_dir, "pages").itertuples()
    ]
    assert collect_sorted_rows(
        queries.page_articles(spark, medium_dir), "page_id", "text"
    ) == sorted(expected)
