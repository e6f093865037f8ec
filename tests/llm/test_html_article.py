from __future__ import annotations

import random
import re

import pytest

from deskloom.llm.html_extraction import main_text
from tests.llm.corpus import prose
from tests.llm.test_html_extraction import induce_wrapper

# Synthetic sites. `title`, `lead`, `body`, `more`, `divs` and `lines` hold the article; the rest is boilerplate.
SITE_TEMPLATES = {
    "states and topics in class names": """<header id=masthead><p>Site</p>{menu}</header>
        <div class="site has-sidebar"><main><article class="post has-comments category-social tag-ads">
        <header><h1>{title}</h1></header><div class="entry share-enabled">{body}</div><footer>{noise}</footer>
        </article><div id=comments>{talk}</div></main><aside>{noise}</aside></div>""",
    "a denied sidebar": """<h1>{title}</h1><div class="content no-sidebar">{body}</div><footer>{terms}</footer>""",
    "a lead outside the body": """<div class=top>{menu}</div><div class=story><h1>{title}</h1>
        <div class=lead>{lead}</div><div class=text>{body}</div></div><div class=side>{noise}</div>""",
    "a lead beside the headline": """<div class=story><div class=k1><h1>{title}</h1><p class=k2>{lead}</p></div>
        <div class=text>{body}</div></div><div class=side>{noise}</div>""",
    "two parts around an advert": """<div class=story><h1>{title}</h1><div class=part-one>{body}</div>
        <div class=z>{noise}</div><div class=part-two>{more}</div></div><div class=bottom>{terms}</div>""",
    "two parts of one name": """<div class=story><h1>{title}</h1><div class=k>{body}</div>
        <div class=z><a href=/x>{noise}</a></div><div class=k>{more}</div></div><div class=bottom>{terms}</div>""",
    "sections after a lead": """<main><h1>{title}</h1><p>{lead}</p><section class=chapter>{body}</section>
        <section class=chapter>{more}</section></main><div class=bottom>{terms}</div>""",
    "sections with anchors": """<div id=doc><h1>{title}</h1><section id={word}-1>{body}</section>
        <section id={word}-2>{more}</section></div><div class=bottom>{terms}</div>""",
    "a heading with a misleading anchor": "<article><h1>{title}</h1><h2 id=social-history>{lead}</h2>{body}</article>",
    "a wrapped listing": """<div class=post><h1>{title}</h1>{body}<div class=highlight><pre>{lead}</pre></div>{more}
        </div><div class=bottom>{terms}</div>""",
    "the site's name as headline": """<div id=logo><h1>Site</h1></div><div class=post><h2>{title}</h2>
        <div class=entry>{body}</div></div><div class=x9>{talk}</div><div class=bottom>{terms}</div>""",
    "boxes as paragraphs": "<div class=post><h1>{title}</h1>{divs}</div><div class=side>{noise}</div>",
    "nameless cells": """<table><tr><td>{menu}</td><td><h1>{title}</h1>{lines}</td><td>{noise}</td></tr>
        <tr><td colspan=3>{terms}</td></tr></table>""",
    "a grid": """<div class=row><div class=col>{menu}</div></div><div class=row><div class="col wide"><h1>{title}</h1>
        {body}</div><div class="col narrow"><p>{noise}</p></div></div><div class=row><p>{terms}</p></div>""",
    "comments as inner articles": "<article><h1>{title}</h1>{body}<section><h3>Responses</h3>{posts}</section>",
    "comments in an obscure box": "<article><h1>{title}</h1>{body}<div class=q7><h3>Readers</h3>{talk}</div></article>",
    "teasers beside the article": "<main><article><h1>{title}</h1>{body}</article>{posts}</main>",
    "only the teasers are articles": "<div class=k1><h1>{title}</h1>{body}</div><div class=k2>{posts}</div>",
    "a box of links in the article": "<article><h1>{title}</h1>{body}<div class=k3><h3>Next</h3>{menu}</div></article>",
    "a form around the page": """<form><div class=top>{menu}</div><div class=post><h2>{title}</h2>{body}</div>
        <div class=bottom>{terms}</div></form>""",
    "a menu that is never closed": "<div class=menu>{menu}<article><h1>{title}</h1>{body}</article>",
    "no container": "<div>{menu}</div><h1>{title}</h1>{body}<div class=b>{terms}</div><div class=x9>{talk}</div>",
}


def make_article_html(rng: random.Random) -> str:
    tags = [
        tag
        for _ in range(rng.randint(1, 3))
        for tag in ["h2"] * rng.randint(0, 1) + ["p"] * rng.randint(1, 3)
    ]
    return "".join(
        f"<{tag}>{prose(rng, 5 if tag == 'h2' else rng.randint(15, 60))}</{tag}>"
        for tag in tags
    )


def make_page(site: str, rng: random.Random) -> tuple[str, str]:
    """Return the HTML of a generated page and its expected article text."""

    def repeat_template(template: str, min_count: int, max_count: int) -> str:
        return "".join(
            template.format(prose(rng, 2), prose(rng, 50))
            for _ in range(rng.randint(min_count, max_count))
        )

    article = {
        "title": prose(rng, 6),
        "lead": prose(rng, 25),
        "body": make_article_html(rng),
        "more": make_article_html(rng),
        "divs": repeat_template("<div class=para>{1}</div>", 1, 5),
        "lines": repeat_template("{1}<br><br>", 1, 5),
    }
    boilerplate = {
        "menu": f"<ul>{repeat_template('<li><a href=/>{0}</a>', 3, 9)}</ul>",
        "noise": prose(rng, 12),
        "terms": "Our terms apply. " * 12,
        "word": prose(rng, 1),
        "talk": repeat_template("<div class=d4><b>{0}</b><p>{1}</p></div>", 0, 6),
        "posts": repeat_template("<article><h4>{0}</h4><p>{1}</p></article>", 0, 4),
    }
    markup = " ".join(
        article.get(name, "") for name in re.findall(r"{(\w+)}", SITE_TEMPLATES[site])
    )
    return SITE_TEMPLATES[site].format(**article, **boilerplate), " ".join(
        re.sub("<[^>]*>", " ", markup).split()
    )


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_full_article_without_boilerplate(site):
    for seed in range(3):
        rng = random.Random(seed)
        pages, articles = zip(*(make_page(site, rng) for _ in range(25)))
        wrapper = induce_wrapper(*pages)
        assert tuple(main_text(page, wrapper) for page in pages) == articles
