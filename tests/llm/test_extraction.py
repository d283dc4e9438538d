"""Tests for main text extraction. All sites and pages are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxsettle.llm.extraction import MainTextExtractor
from rxsettle.llm.html_blocks import parse_blocks
from rxsettle.llm.queries import page_main_text, read_table
from rxsettle.llm.suffix_array import repeat_page_counts, suffix_array
from tests.builders import create_dataframe, values
from tests.comparison import get_executed_plan
from tests.llm.corpus import prose, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


def extract(
    spark,
    html_pages: list[str | None],
    extractor: MainTextExtractor = MainTextExtractor(),
) -> list[str]:
    rows = [(n, f"https://Site.example/{n}", page) for n, page in enumerate(html_pages)]
    result_df = extractor.extract(
        add_conflicting_columns(create_dataframe(spark, PAGES_SCHEMA, rows))
    )
    return [text for _, text in values(result_df, "page_id", "text")]


def generate_paragraphs(seed: int) -> list[str]:
    return [prose(10 * seed + i, 40) for i in range(1 + seed % 3)]


def to_html_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=14), max_size=5), st.integers(1, 6)
)
def test_suffix_array_and_repeat_counts_match_brute_force(streams, ngram_size):
    tokens = np.array([token for stream in streams for token in stream], int)
    order, _ = suffix_array(tokens, ngram_size)
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + ngram_size].tolist()
    )

    ngrams = [
        [stream[i : i + ngram_size] for i in range(len(stream) - ngram_size + 1)]
        for stream in streams
    ]
    expected = [
        max(
            [
                1,
                *(
                    sum(ngram in other for other in ngrams)
                    for ngram in page_ngrams[max(i - ngram_size + 1, 0) : i + 1]
                ),
            ]
        )
        for stream, page_ngrams in zip(streams, ngrams)
        for i in range(len(stream))
    ]
    page_ids = np.repeat(np.arange(len(streams)), [len(stream) for stream in streams])
    assert repeat_page_counts(tokens, page_ids, ngram_size).tolist() == expected


@pytest.mark.parametrize("shard_pages", [200, 15])
def test_removes_repeated_boilerplate_without_markup_hints(spark, shard_pages):
    def build_page(n: int) -> str:
        first, *rest = generate_paragraphs(n)
        return f"""<body><div>Home</div><div>{prose(-1, 12)}</div>
            <div><h1>Title {n}</h1>{to_html_paragraphs([first])}<div><div>{prose(900 + n % 2, 15)}</div></div>
            {to_html_paragraphs(rest)}<p>{prose(901_000, 20)}</p></div><div>{prose(902_000, 90)}</div></body>"""

    actual = extract(
        spark,
        list(map(build_page, range(45))),
        MainTextExtractor(shard_pages=shard_pages),
    )
    assert actual == [
        " ".join([f"Title {n}", *generate_paragraphs(n)]) for n in range(45)
    ]


def test_removes_notice_repeated_only_across_shards(spark):
    def build_page(n: int) -> str:
        notice = f"<div>{prose(5_000 + n % 20, 15)}</div>"
        return f"<div>{to_html_paragraphs([prose(n, 60)])}{notice}{to_html_paragraphs([prose(100 + n, 60)])}</div>"

    actual = extract(
        spark, list(map(build_page, range(80))), MainTextExtractor(shard_pages=5)
    )
    assert actual == [f"{prose(n, 60)} {prose(100 + n, 60)}" for n in range(80)]


def test_removes_footer_despite_duplicate_and_empty_pages(spark):
    seeds = [*range(8), *[0] * 100]
    pages = [
        f"<div>{to_html_paragraphs([*generate_paragraphs(n), prose(5_000, 20)])}</div>"
        for n in seeds
    ]
    actual = extract(spark, [*pages, *[None] * 60], MainTextExtractor(shard_pages=3))
    assert actual == [*(" ".join(generate_paragraphs(n)) for n in seeds), *[""] * 60]


def test_removes_unique_comments_and_teasers_outside_article(spark):
    def build_page(n: int) -> str:
        return f"""<div class=a><h1>Title {n}</h1><div class=b>Lead {prose(n + 700, 9)}</div>
            <div class=c>{to_html_paragraphs(generate_paragraphs(n))}</div>
            <div class=d><div class=e><p>{prose(n + 500, 50)}</p></div></div></div>
            <ul><li><a href=x>{prose(n + 600, 200)}</a></ul>"""

    assert extract(spark, list(map(build_page, range(12)))) == [
        " ".join([f"Title {n} Lead", prose(n + 700, 9), *generate_paragraphs(n)])
        for n in range(12)
    ]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_duplicate_articles_and_quoted_passages(spark, tag):
    def build_pages(articles: list[list[str]]) -> list[str]:
        return [
            f"<nav>Menu {n}</nav><{tag}>{to_html_paragraphs(texts)}</{tag}>"
            for n, texts in enumerate(articles)
        ]

    articles_with_quotes = [
        [*generate_paragraphs(n // 2), *[prose(999, 60)] * (n % 3 == 0)]
        for n in range(12)
    ]
    for articles in (articles_with_quotes, [generate_paragraphs(1)] * 9):
        assert extract(spark, build_pages(articles)) == [
            " ".join(texts) for texts in articles
        ]


def test_uses_markup_hints_for_single_page_host(spark):
    page = """<html><head><title>No</title><script>a = "</p>no"</script><style>p {}</style></head>
        <body class="has-sidebar"><form><header><h1>Site</h1></header><nav>No</nav>
        <div id="cookieNotice">No</div><main><article><header><h1>A &amp; B</h1><p>No</p></header>
        <p>One<b>word</b>,\n two&nbsp;&#x57;ords<br>next<span hidden>no</span><!-- no --> line
        <p><a href="x">Linked</a><div class="ad-slot">No</div><ul><li>Item 1<li>Item 2</ul>
        <form><label>No</label></form><footer>No</footer></article>
        <section class="comments"><article><p>No</p></article></section></main><aside>No</aside>"""
    assert extract(spark, [page]) == [
        "A & B Oneword, two Words next line Linked Item 1 Item 2"
    ]


def test_separates_article_without_paragraph_tags_from_adjacent_blocks(spark):
    page = f"""<div id="header"><h1>Site</h1></div><table><tr><td class=l>{prose(1, 9)}
        <td class=m><h1>Title</h1>{prose(2)}<br><br>{prose(3)}
        <td><article>Teaser</article></table>"""
    assert extract(spark, [page]) == [f"Title {prose(2)} {prose(3)}"]


def test_handles_edge_case_pages(spark):
    long_text = prose(0, 100_000)
    rows = [
        (1, "http://empty.example", None),
        (2, "http://empty.example", ""),
        (3, "not a url", "<nav>only a menu</nav>"),
        (4, None, "bare 😀 text"),
        (4, None, "bare 😀 text"),
        (5, "http://deep.example", "<div><b>" * 5_000 + "deep"),
        (None, "http://long.example", f"<p>{long_text}"),
    ]
    result_df = MainTextExtractor().extract(create_dataframe(spark, PAGES_SCHEMA, rows))
    expected_texts = [long_text, "", "", "", "bare 😀 text", "bare 😀 text", "deep"]
    assert values(result_df, "page_id", "text", "n_chars") == [
        (page_id, text, len(text))
        for page_id, text in zip([None, 1, 2, 3, 4, 4, 5], expected_texts)
    ]
    assert extract(spark, []) == []


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!&#;='[]- x9", "<p>", "</p>", "<svg>", "<![", "<nav>", "<h1>"]
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in parse_blocks("".join(fragments))
    )


def test_oversized_character_reference_decodes_to_replacement_character():
    assert [block.text for block in parse_blocks(f"a&#{'9' * 5_000};b")] == ["a�b"]


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    text_by_page_id = dict(values(page_main_text(spark, input_dir), "page_id", "text"))
    for page in read_table(spark, input_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert text_by_page_id[page.page_id] == " ".join(
            html.unescape(re.sub("<.*?>", " ", article)).split()
        )


def test_cross_shard_ngram_exchange_shuffles_less_than_input_size(spark):
    texts = [prose(n, 4_000) for n in range(40)]
    rows = [
        (n, f"https://site.example/{n}", to_html_paragraphs([text]))
        for n, text in enumerate(texts)
    ]
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    actual = (
        MainTextExtractor(shard_pages=10)
        .extract(create_dataframe(spark, PAGES_SCHEMA, rows))
        .collect()
    )
    assert [page.text for page in sorted(actual)] == texts
    assert 0 < get_shuffle_write_bytes() - bytes_before < 0.75 * sum(map(len, texts))


@pytest.mark.parametrize("min_run", [3, 8])
def test_sharded_extraction_matches_unsharded(spark, min_run):
    def build_page(n: int) -> str:
        # Each notice is exactly min_run tokens, including its tag, and appears on only three pages.
        notice = " ".join(f"notice{n % 24}word{i}" for i in range(min_run - 1))
        return f"<div>{to_html_paragraphs([prose(n, 60)])}<div>{notice}</div><p>{prose(n + 99, 60)}</div>"

    html_pages = [*map(build_page, [*range(72), 0, 0]), None, "<p>short"]
    pages_df = create_dataframe(
        spark,
        PAGES_SCHEMA,
        [(n, "site.example", page) for n, page in enumerate(html_pages)],
    )
    unsharded, sharded = (
        sorted(MainTextExtractor(min_run, shard_pages=size).extract(pages_df).collect())
        for size in (200, 2)
    )
    assert sharded == unsharded
    assert all(
        row.template_chars and "notice" not in row.text for row in unsharded[:74]
    )


def test_shard_and_bucket_stages_are_not_recomputed(spark, configured):
    configured({"spark.sql.shuffle.partitions": "1"})
    rows = [
        (n, "site.example", to_html_paragraphs(generate_paragraphs(n)))
        for n in range(12)
    ]
    result_df = MainTextExtractor(shard_pages=4).extract(
        create_dataframe(spark, PAGES_SCHEMA, rows)
    )
    assert len(result_df.collect()) == len(rows)
    final_plan = get_executed_plan(result_df).partition("== Initial Plan ==")[0]
    assert Counter(re.findall(r"\w+InArrow", final_plan)) == {
        "MapInArrow": 1,
        "FlatMapGroupsInArrow": 3,
        "FlatMapCoGroupsInArrow": 3,
    }


def test_sharded_extraction_handles_nulls_and_duplicate_ids(spark, configured):
    configured({"spark.sql.shuffle.partitions": "1"})
    footer = prose(5_000, 20)
    seeds = [*range(70), 3, 3]
    page_ids = [None, 1, 1, 2]
    rows = [
        (page_ids[n % 4], None, to_html_paragraphs([*generate_paragraphs(n), footer]))
        for n in seeds
    ]
    rows += [(1, None, None), (None, None, ""), (2, None, "<br>")]
    result_df = MainTextExtractor(shard_pages=2).extract(
        create_dataframe(spark, PAGES_SCHEMA, rows)
    )
    expected = [
        (page_ids[n % 4], " ".join(generate_paragraphs(n)), len(footer)) for n in seeds
    ]
    expected += [(1, "", 0), (None, "", 0), (2, "", 0)]
    assert Counter(values(result_df, "page_id", "text", "template_chars")) == Counter(
        expected
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.sampled_from(
                ["<{}>", "</{}>", '<{} class="ad">', '<{} href="x">', "<{} hidden>"]
            ),
            st.sampled_from("a article b br div h1 li nav p script style svg".split()),
            st.sampled_from(
                ["", "one", " two &amp; three ", "&#x57", "1 < 2", "<!-- no -->"]
            ),
        )
    )
)
def test_lowercase_tag_fast_path_matches_uppercase_general_path(fragments):
    lowercase_html, uppercase_html = (
        "".join(
            template.format(convert_case(tag)) + text
            for template, tag, text in fragments
        )
        for convert_case in (str.lower, str.upper)
    )
    assert parse_blocks(lowercase_html) == parse_blocks(uppercase_html)
