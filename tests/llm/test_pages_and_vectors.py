"""Page texts, URL rules and vector links. All pages and URLs are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from fraudlens.llm import url_filter
from fraudlens.llm.main_text import extract_main_text, main_text
from fraudlens.llm.url_filter import RULES, judge_urls
from fraudlens.llm.vector_dedup import near_duplicate_vectors

PARAGRAPH = "Rain fell over the harbour while the boats came in, one after another. " * 3


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<html><body><nav>Home</nav></body></html>", ""),
        ("<title>T</title><article><h1>A &amp; B</h1><p>x<b>y</b>\n z<br>w<p>Of.</article><footer>f</footer>", "A & B xy z w Of."),
        ('<article><p>one</p><aside>no</aside><div class="ad">no</div><p>two</p></article>', "one two"),
        ("<header>Top</header><main><header><h1>H</h1></header><p>t</p><form>f</form></main>", "H t"),
        ('<article>a<section id="comments"><article>c</article></section></article>', "a"),
        ('<script>var t="</p>";</script><article>caf&eacute; 1 < 2</article>', "café 1 < 2"),
    ],
)
def test_marked_articles(page, text):
    assert main_text(page) == text


def test_unmarked_text_stands_out():
    links = "".join(f"<div><a href=/{i}>Link {i}</a></div>" for i in range(3))
    page = f"<body><div><div><div>{links}</div></div></div><div></div><div></div><div><h1>Harbour</h1>" + (
        f"<p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div><div></div><div></div><div></div><div>Imprint</div></body>"
    )
    assert main_text(page) == f"Harbour {PARAGRAPH.strip()} {PARAGRAPH.strip()}"


def test_short_sections_and_article_cards():
    text = PARAGRAPH.strip()
    sections = f"<div><div><p>{text}</p></div></div><div><div><p>Boats left.</p></div></div>"
    cards = "<article><h3>Other news</h3><p>Read on.</p></article>" * 3
    assert main_text(f"<body>{sections}</body>") == f"{text} Boats left."
    assert main_text(f"<body><div>{sections}</div><div>{cards}</div></body>") == f"{text} Boats left."
    assert main_text(f"<main><h1>Harbour</h1><article>{sections}</article></main>") == f"Harbour {text} Boats left."


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "sidebar", "post no-comments"])
def test_names_of_wrappers_drop_nothing(name):
    text = PARAGRAPH.strip()
    article = f'<article class="{name}"><h1 class="entry-header">Harbour</h1><p>{text}</p></article>'
    assert main_text(f'<div class="{name}">{article}</div><div class="main-sidebar">Links</div>') == f"Harbour {text}"
    assert main_text(f'<div class="{name}"><p>{text}</p></div><div class="ad-box">Buy</div>') == text


@pytest.mark.parametrize(
    "name",
    "comment-body comment-content comment-text post-comments article-comments user-comments ad-slot ad_unit google-ads".split(),
)
def test_comments_and_adverts_in_an_article_are_left_out(name):
    text = PARAGRAPH.strip()
    for page in ("<article><p>{0}</p>{1}<p>{0}</p></article>", "<body><div><p>{0}</p><p>{0}</p></div>{1}</body>"):
        assert main_text(page.format(text, f'<div class="{name}"><p>Great, buy it.</p></div>')) == f"{text} {text}"
    assert main_text(f'<main><article class="post comments-open">{text}</article></main>') == text


@pytest.mark.parametrize("end", ["</head>", ""])
def test_the_end_of_the_head_may_be_missing(end):
    page = f"<html><head><title>T</title><meta charset=utf-8><style>p {{}}</style>{end}<body><p>{PARAGRAPH}</p></body></html>"
    assert main_text(page) == PARAGRAPH.strip()


@pytest.mark.parametrize("depth", [1, 3, 12])
def test_nesting_parts_no_sections(depth):
    text = PARAGRAPH.strip()
    section = "<section>" + "<div>" * depth + "<p>{}</p>" + "</div>" * depth + "</section>"
    page = "<body>" + section.format(text) + section.format("Boats left.") + section.format(text) + "</body>"
    assert main_text(page) == f"{text} Boats left. {text}"


def test_page_table(spark):
    rows = [(1, "u", "<p>é</p>", 5), (2, None, None, 5), (2, None, None, 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = [tuple(r) for r in extract_main_text(pages).orderBy("page_id").collect()]
    assert got == [(1, "u", "é", 1), (2, None, "", 0), (2, None, "", 0)]


def test_longest_rule_decides(spark):
    urls = {
        "https://M.Example.COM/en/1?x=/": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.www.example.com/en/x#y": ("a.www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.example.com/de/": ("x.example.com", "/de/", "com/", "allow"),
        "http://a.net/fr/1": ("a.net", "/fr/1", "net/fr/", "block"),
        "http://a.net/en/": ("a.net", "/en/", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.org/?u=http://b.net/fr/": ("a.org", "/", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "x") for i, url in enumerate([*urls, *urls])]
    rules = spark.createDataFrame([*RULES, RULES[1]], "verdict string, rule string")
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    got = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [*urls.values(), *urls.values()]
    assert judge_urls(pages, rules.limit(0)).where("verdict <> 'allow'").isEmpty()


@pytest.mark.parametrize("filter_keys", [50_000_000, 40])
def test_longest_rule_equals_a_plain_search(spark, monkeypatch, filter_keys):
    # Made-up hosts, paths and rules; a long list is tested in several parts.
    monkeypatch.setattr(url_filter, "FILTER_KEYS", filter_keys)
    rng = np.random.default_rng(12)
    host = lambda: ".".join(rng.choice(["a", "b", "example", "com", "net"], rng.integers(1, 4)))
    path = lambda: "/" + "".join(rng.choice(["x", "y", "/"], rng.integers(0, 5)))
    rules = {host() + path(): str(rng.choice(["allow", "block"])) for _ in range(150)}
    urls = [(i, host(), path()) for i in range(400)]

    def longest(own, rest):
        fits = [r for r in rules if f".{own}".endswith("." + r.partition("/")[0]) and rest.startswith("/" + r.partition("/")[2])]
        return max(fits, key=len, default=None)

    pages = spark.createDataFrame([(i, f"https://{h}{p}?q=1") for i, h, p in urls], "page_id long, url string")
    listed = spark.createDataFrame([(v, r) for r, v in rules.items()], "verdict string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, listed, "unknown").collect()}
    assert len(rules) > 80 and len(got) == 400
    for i, own, rest in urls:
        rule = got[i][2]
        best = longest(own, rest)
        assert got[i][:2] == (own, rest) and len(rule or "") == len(best or "") and got[i][3] == rules.get(rule, "unknown")


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(9)
    near = lambda centre, n, noise: centre + noise * rng.normal(size=(n, 16))
    vectors = np.vstack([rng.normal(size=(300, 16)), *(near(rng.normal(size=16), n, 0.15) for n in (2, 5, 40, 120))])
    vectors = np.vstack([vectors, vectors[:7], -vectors[:3]]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    root = np.arange(len(unit))
    for _ in range(len(unit)):
        low = np.where(close, root[None, :], len(unit)).min(axis=1)
        if (low == root).all():
            break
        root = low
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], []]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = near_duplicate_vectors(frame).orderBy("vec_id").toPandas()
    same = got["n_links"][: len(unit)].to_numpy() == close.sum(axis=1) - 1
    assert same.mean() >= 0.99
    assert (got["component_id"][: len(unit)].to_numpy() == root).mean() >= 0.99
    assert (got["n_links"][len(unit) :] == 0).all() and got["kept"][len(unit) :].all()
    assert near_duplicate_vectors(frame.limit(0)).isEmpty()


def test_vectors_with_a_common_mean_are_linked(spark):
    rng = np.random.default_rng(10)
    rest = rng.normal(size=(2000, 64))
    rest = np.vstack([rest, 0.78 * rest[:1000] + 0.626 * rng.normal(size=(1000, 64))])
    vectors = 0.2**0.5 * rest / np.linalg.norm(rest, axis=1, keepdims=True)
    vectors[:, 0] += 0.8**0.5
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert links.sum() > 500
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = near_duplicate_vectors(frame).orderBy("vec_id").toPandas()["n_links"]
    assert got.sum() >= 0.998 * links.sum()
