from __future__ import annotations

import html
import random
import re
from functools import reduce
from itertools import product
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskloom.llm import queries, wrappers
from deskloom.llm.html_extraction import (
    extract_main_text,
    extract_host,
    infer_wrappers,
    main_text,
)
from deskloom.llm.html_tokens import parse_page
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import make_df, read_table_rows, collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic site layouts. `{noise}` varies per page; the other text around the article is fixed.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1></header>{body}
        <aside>{noise}</aside><footer>{noise}</footer></article><section id="comments"><article><p>{noise}</p>
        </article></section></main><form><label>Mail</label><input></form><footer>{noise}</footer>""",
    "named": """<div class="page with-sidebar"><div id="topMenu">{menu}</div><div class="post"><h1>{title}</h1>
        <div class="ad-slot">{noise}</div>{body}</div><div class="sidebar"><p>{noise}</p></div>
        <div class="comment"><p>{noise}</p></div></div><div class="cookie-notice">We use cookies.</div>""",
    "nameless": """<div>{menu}</div><div>{terms}</div><div><h1>{title}</h1>{body}<div>Tell a friend!</div></div>
        <div>{noise}</div><div><p>{terms}</p></div>""",
    "obscure": """<div class="c1"><h1>Site</h1>{menu}</div><div class="c2"><div class="c3"><h1>{title}</h1>
        <div class="c4">{body}</div></div><div class="c5"><p>{noise}</p><p>{terms}</p></div></div>""",
    "talkative": """<div class=d1><h1>{title}</h1>{body}<div class=d2>{noise}</div></div>
        <div class=d3>{talk}</div>""",
    "table": """<form><table><tr><td class=l>{menu}<td class=m><h1>{title}</h1>{body}<td class=r>{noise}</table>
        <center>{terms}</center></form>""",
}


def make_page(layout: str, rng: random.Random) -> tuple[str, str]:
    """Generate a page and return its HTML and expected article text."""
    blocks, body = [prose(rng, 6)], ""
    for _ in range(rng.randint(1, 4)):
        for tag in (
            ["h2"] * rng.randint(0, 1)
            + ["p"] * rng.randint(1, 3)
            + ["blockquote"] * rng.randint(0, 1)
        ):
            blocks.append(prose(rng, rng.randint(5, 60)))
            first, second, rest = blocks[-1].split(" ", 2)
            body += f"<{tag}><b>{first}</b>\n<a href='/x'>{second}</a> {rest}</{tag}>"
    menu = "".join(
        f'<li><a href="/">{prose(rng, 2)}</a>' for _ in range(rng.randint(3, 9))
    )
    fields = {
        "menu": f"<ul>{menu}</ul>",
        "noise": prose(rng, 12),
        "terms": "Our terms apply. " * 12,
    }
    fields["talk"] = "".join(
        f"<div class=d4><b>{prose(rng, 2)}</b><p>{prose(rng, 60)}</p></div>"
        for _ in range(6)
    )
    return LAYOUTS[layout].format(title=blocks[0], body=body, **fields), " ".join(
        blocks
    )


def induce_wrapper(*pages: str) -> wrappers.Node:
    return reduce(wrappers.generalise, (parse_page(page)[0] for page in pages))


def test_page_articles_extracts_text_of_each_article(spark, usual_dir):
    expected = []
    for row in read_table_rows(usual_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted(queries.page_articles(spark, usual_dir)) == sorted(expected)


def test_infers_wrappers_for_all_layouts_including_mixed_layout_host(spark):
    rng = random.Random(0)
    sites = [(layout, layout) for layout in LAYOUTS] + [
        ("mixed", layout) for layout in LAYOUTS
    ]
    samples = [
        (f"https://{host}.example/a", *make_page(layout, rng))
        for host, layout in sites * 25
    ]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, page) for page_id, (url, page, _) in enumerate(samples)],
    )
    wrappers_df = infer_wrappers(pages_df.repartition(5))
    assert collect_sorted(wrappers_df) == collect_sorted(
        infer_wrappers(pages_df.coalesce(1))
    )
    actual = collect_sorted(extract_main_text(pages_df, wrappers_df), "page_id", "text")
    assert [text for _, text in actual] == [article for *_, article in samples]


def test_mismatches_generalize_to_text_slots_optional_nodes_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>Books</h1><h2>Ann</h2><dl><dt>Title</dt><dd>One</dd></dl>",
        "<h1>Books</h1><h2>Bob</h2><p>New!</p><dl><dt>Title</dt><dd>Two</dd><dt>Title</dt><dd>Three</dd></dl>",
    )
    expected = "<h1>#FIXED</h1><h2>#TEXT</h2>(<p>#FIXED</p>)?<dl>(<dt>#FIXED</dt><dd>#TEXT</dd>)+</dl>"
    assert (
        wrappers.loads(wrappers.dumps(wrapper)).expression()
        == f"<body>{expected}</body>"
    )


def test_wrapper_is_required_to_distinguish_long_boilerplate_from_short_article():
    pages = [
        f"<div class=a>{'Our terms apply. ' * 30}</div><div class=b>Story {n}</div>"
        for n in range(3)
    ]
    assert main_text(pages[0]).startswith("Our terms")
    assert main_text(pages[0], induce_wrapper(*pages)) == "Story 0"


def test_duplicate_pages_retain_article_text():
    page, article = make_page("named", random.Random(1))
    assert main_text(page, induce_wrapper(*[page] * 5)) == article
    retitled = [
        f"<article><h1>Take {number}</h1><p>{article}</p></article>"
        for number in range(5)
    ]
    assert main_text(retitled[0], induce_wrapper(*retitled)) == f"Take 0 {article}"


def wrapper_to_regex(node: wrappers.Node, gap: str = "") -> str:
    """Convert a wrapper to a regular expression over tags, with `x` representing each text node."""
    tag = node.token.tag
    gap = gap if tag == wrappers.GROUP_TAG else ".*?" * node.is_open
    inner = gap.join(
        ["", *(wrapper_to_regex(child, gap) for child in node.children), ""]
    )
    pattern = {"#text": "x", wrappers.GROUP_TAG: inner}.get(
        tag, f"<{tag}>{inner}</{tag}>"
    )
    return f"(?:{pattern}){['', '?', '+', '*'][node.optional + 2 * node.repeated]}"


def random_markup(rng: random.Random, depth: int = 2) -> str:
    tags = rng.choices(
        ["div", "ul", "pre", "p", "h2"], k=rng.randint(1, 5)
    ) * rng.randint(1, 2)
    return "".join(
        f"<{t}>{random_markup(rng, depth - 1) if depth and t == 'ul' else 'x'}</{t}>"
        for t in tags
    )


def test_wrapper_regex_matches_training_pages_and_rejects_others():
    rng = random.Random(0)
    for _ in range(200):
        pages = [random_markup(rng) for _ in range(4)]
        pattern = re.compile(wrapper_to_regex(induce_wrapper(*pages)))
        assert all(pattern.fullmatch(f"<body>{page}</body>") for page in pages)
        assert not pattern.fullmatch(f"<body><nav>x</nav>{pages[0]}</body>")


def test_page_specific_class_names_do_not_grow_wrapper_or_drop_text():
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(300)]
    pages = [
        f"<nav>x</nav><article><h1>{name}</h1><p class={name}>text</p></article>"
        for name in names
    ]
    wrapper = wrappers.generalize_wrapper(induce_wrapper(*pages), least_share=0.005)
    assert len(wrapper.walk()) == 6 and [
        main_text(page, wrapper) for page in pages
    ] == [f"{n} text" for n in names]
    assert re.fullmatch(
        wrapper_to_regex(wrapper),
        "<body><nav>x</nav><article><h1>x</h1><p>x</p></article></body>",
    )


def test_page_articles_applies_wrappers_with_large_menus_deep_nesting_and_long_records(
    spark, tmp_path
):
    story = (
        f"<div class=a>{'Our terms apply. ' * 30}</div><div class=b>Story {{0}}</div>"
    )
    names = ["".join(name) for name in product("abcdefghijk", repeat=3)]
    record = "".join(f"<div class={name}><a href=/>link</a></div>" for name in "vwxyz")
    sites = [
        lambda _: "".join(
            f"<div class={name}><a href=/>{name}</a></div>" for name in names
        )
        + f"<div>{story}</div>",
        lambda _: "<div>" * 3000 + f"<nav>MENU</nav>{story}<footer>FOOTER</footer>",
        lambda n: f"{story}<div class=list>{record * (400 + n)}</div>",
    ]
    rows = [
        (n, f"http://{host}/", site(n).format(n))
        for host, site in enumerate(sites)
        for n in range(4)
    ]
    make_df(spark, PAGES_SCHEMA, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual = collect_sorted(
        queries.page_articles(spark, str(tmp_path)), "page_id", "text"
    )
    assert actual == sorted((n, f"Story {n}") for n, *_ in rows)
    assert all("Our terms" in main_text(page) for *_, page in rows)
    assert len(induce_wrapper(*(page for *_, page in rows[-4:])).walk()) < 20


@pytest.mark.parametrize(
    "part, text",
    [
        ('<section id="discussion"><p>{0}</p></section>', "{0}"),
        ('<section id="related-work"><p>{0}</p></section>', "{0}"),
        ('<section id="social-history"><p>{0}</p></section>', "{0}"),
        ('<p class="share-price">{0}</p>', "{0}"),
        ("<table><tr><th>Year<th>Value<tr><td>{0}<td>7</table>", "Year Value {0} 7"),
        (
            "<h2>Sources</h2><ul><li><a href=/a>{0}</a><li><a href=/b>Two</a></ul>",
            "Sources {0} Two",
        ),
        (
            "<section><h2>Sources</h2><ol><li><a href=/a>{0}</a></ol></section>",
            "Sources {0}",
        ),
        ('<p><span class="advert">{0}</span></p>', ""),
        (
            '<div class="share-buttons">{0}</div><section id="comments"><p>{0}</p></section>',
            "",
        ),
    ],
)
def test_drops_article_elements_only_for_unambiguous_boilerplate_names(part, text):
    rng = random.Random(0)
    samples = [(prose(rng, 9), prose(rng, 4), prose(rng, 60)) for _ in range(5)]
    pages = [
        f"<nav>Home</nav><article><h1>{{1}}</h1><p>{{2}}</p>{part}</article>".format(
            *fields
        )
        for fields in samples
    ]
    assert (
        main_text(pages[0], induce_wrapper(*pages))
        == f"{{1}} {{2}} {text}".format(*samples[0]).strip()
    )


def test_alignment_cost_is_near_linear_for_list_with_unique_item_ids():
    names = ["".join(name) for name in product("abcdefghijkl", repeat=4)]
    page = "<article><ul>" + "".join(f"<li><div id={name}>item</div>" for name in names)
    with patch.object(wrappers, "align", wraps=wrappers.align) as align_spy:
        assert main_text(page, induce_wrapper(page)).count("item") == len(names)
    assert sum(
        len(sequence) for call in align_spy.call_args_list for sequence in call.args
    ) < 50 * len(names)


@pytest.mark.parametrize(
    "page, text",
    [
        ("just text, 1 < 2", "just text, 1 < 2"),
        ("<p>a<b>b</b>c<br>d<P>e &amp;lt; &#233;&nbsp;\n f", "abc d e &lt; é f"),
        (
            '<title>t</title><script>x = "</p><p>no"</script><!-- <p>no --><p title="a>b">yes<style>p{}',
            "yes",
        ),
        (
            "<article><p>in</p><p hidden>no</p><button>no</button><svg/><p>too</article>no",
            "in too",
        ),
        ("<pre>x <span class=comment># note</span></pre>", "x # note"),
        ("<nav><a href=/>Home</a></nav><article></article><div>elsewhere</div>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("<h1><article>once", "once"),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", "\ufffd A"),
        ("<article>" + "<div>word " * 5000, " ".join(["word"] * 5000)),
    ],
    ids=range(10),
)
def test_handles_malformed_markup_and_edge_cases(page, text):
    assert main_text(page) == text


MARKUP_TOKENS = "<p> </p> <div> </div> <article> </article> <nav> <h1> <li> <td> <a\thref=x> <!-- <b word & < >".split(
    " "
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_TOKENS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_markup_yields_normalized_text_without_duplication(pages):
    wrapper = induce_wrapper(*pages)
    for page in pages:
        text = main_text(page, wrapper)
        assert text == " ".join(text.split()) and text.count("word") <= page.count(
            "word"
        )


def test_extract_host_handles_url_edge_cases(spark):
    host_by_url = {
        "HTTP://me:pw@Site.Example:80/a?b": "site.example",
        "site.example/a": "site.example",
        None: "",
    }
    urls_df = make_df(spark, "url string", [(url,) for url in host_by_url])
    assert (
        dict(collect_sorted(urls_df.select("url", extract_host("url")))) == host_by_url
    )


def test_handles_nulls_duplicates_long_page_and_conflicting_columns(spark):
    long_page = "<article>" + "<p>word</p><h2>word</h2><p>word</p>" * 20_000 + "<p>end"
    rows = [
        (None, None, None),
        (1, None, ""),
        (2, "", "<p>twice"),
        (2, "", "<p>twice"),
        (3, "::", long_page),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, rows)
    ).withColumnRenamed("node", "text")
    actual = collect_sorted(extract_main_text(pages_df), "page_id", "text", "host")
    expected_texts = ["", "", "twice", "twice", "word " * 60_000 + "end"]
    assert actual == [(row[0], text, "mine") for row, text in zip(rows, expected_texts)]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).collect() == []
