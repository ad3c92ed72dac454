"""Tests for template inference and main text extraction. All pages, including malformed ones, are synthetic."""

from __future__ import annotations

import random
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarn.llm.html_templates import (
    infer_templates,
    extract_main_text,
    find_nested_classes,
)
from tarn.llm.html_tokens import CLOSE, KIND_MASK, TEXT, PageTokenizer, end_tag_code
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

# This layout has no semantic markup, so boilerplate can only be identified by comparing pages.
UNLABELLED_HTML = """<html><body><div class="a">The Daily Example, bringing you news since long ago</div>
<div class="b"><div class="c">{aside}</div>
<div class="d post-{number}"><h2>{title}</h2>{paragraphs}<div class="e">Liked this? Tell your friends.</div></div></div>
{extra}<div class="f">All rights reserved by the publisher of this made-up site</div></body></html>"""


def extracted(spark, rows) -> list[tuple]:
    pages = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    ).repartition(3)
    return collect_sorted_rows(
        extract_main_text(pages, infer_templates(pages)).drop("url")
    )


def words(rng: random.Random, num_words: int) -> str:
    return " ".join(f"w{rng.randrange(9999)}" for _ in range(num_words))


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_infers_template_without_semantic_markup(spark, settings, threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rng, rows, expected = random.Random(1), [], []

    def random_text(num_words: int) -> str:
        return " ".join(f"w{rng.randrange(9999)}" for _ in range(num_words))

    for page_id in range(40):
        # The first page's article is shorter than its aside. Half the articles quote the same passage.
        blocks = [
            random_text(3 if page_id == 0 else 60) for _ in range(1 + page_id % 3)
        ]
        blocks += ["A much quoted line."] * (page_id % 2)
        parts = {
            "aside": random_text(15),
            "title": random_text(4),
            "paragraphs": "".join(f"<p>{block}" for block in blocks),
        }
        extra = "<div class='g'>Offer ends soon</div>" * (page_id % 4 == 0)
        page = UNLABELLED_HTML.format(number=page_id, extra=extra, **parts)
        rows.append((page_id, f"https://news.test/{page_id}", page))
        expected.append((page_id, "\n\n".join([parts["title"], *blocks]), True))
    assert extracted(spark, rows) == expected


def test_falls_back_to_single_page_extraction_without_template(spark):
    boilerplate = (
        "<header>Site</header><nav>Menu</nav><aside>Side</aside><div class='x ad-slot'>Buy</div><form>Find</form>"
        "<div id=cookie-notice>Agree</div><section id='comments'><article>First!</article></section>"
        "<footer>End</footer>"
    )
    cases = {
        f"<title>T</title><body><article><h1>Head</h1>{boilerplate[21:]}<p>Body</article>{boilerplate}": "Head\n\nBody",
        "<p>a &amp; b&#33; &eacute;&#x41; &lt;p&gt; &#"
        + "9" * 5000
        + ";": "a & b! éA <p> \ufffd",
        "<p> one\n\t<b>t</b>wo <i>3</i> <i>4</i><br>five </p><p> </p><ul><li>a<li>b</ul>": "one two 3 4 five\n\na\n\nb",
        "<script>x='</p><p>no'</script><style>p{}</style><!-- <p>no --><P title='a>b'>1 < 2</p></div>": "1 < 2",
        "<div><h1>Title</h1></div><div class=x><a>a link</a></div><div id=y><p>The text of the page.</div>": (
            "Title\n\nThe text of the page."
        ),
        "<div>" * 20_000
        + "deep"
        + "<p>long" * 20_000: "\n\n".join(["deep", *["long"] * 20_000]),
        "<div class=sidebar-left><article><h1>Head</h1>Body<p class=share>Share</article>Side</div>": "Head\n\nBody",
        "just text": "just text",
        "<p>cut <a href='": "cut",
        f"<body>{boilerplate}</body>": "",
        "": "",
        None: "",
    }
    rows = [
        (page_id, None if page_id % 2 else f"x://host{page_id}/", page)
        for page_id, page in enumerate(cases)
    ]
    expected = [(page_id, text, False) for page_id, text in enumerate(cases.values())]
    assert extracted(spark, [*rows, rows[0], (None, "", "no id")]) == [
        (None, "no id", False),
        expected[0],
        *expected,
    ]


def test_keeps_text_when_host_has_only_duplicate_articles(spark):
    page = "<nav>Menu</nav><article><h1>Same</h1><p>The same text.</article><div class=ad>Advert {}</div>"
    actual = extracted(
        spark,
        [
            (page_id, "https://copies.test/", page.format(page_id))
            for page_id in range(9)
        ],
    )
    assert {text for _, text, _ in actual} == {"Same\n\nThe same text."}


def test_duplicated_article_is_not_treated_as_boilerplate(spark):
    bodies = ["<p>Copied.</p><blockquote>Quoted.</blockquote>"] * 5 + [
        f"<p>Text {i}." for i in range(10)
    ]
    actual = extracted(
        spark,
        [(0, "https://copies.test/", f"<article>{body}</article>") for body in bodies],
    )
    assert actual[:5] == [(0, "Copied.\n\nQuoted.", True)] * 5


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_exact_and_near_duplicates_count_as_one_article(spark, settings, threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    layout = "<article><h1>{}</h1><p><b>{}<br><p>{}</p><h2>{}</h2><p>{}</p><blockquote>{}</blockquote><a>{}</a>"
    rng, rows, expected = random.Random(2), [], []

    def make_article() -> list[str]:
        return [words(rng, size) for size in (4, 20, 60, 3, 60, 10, 2)]

    def make_near_duplicate(blocks: list[str]) -> list[str]:
        return [
            f"{block} {words(rng, 3)}" if i in (0, 2, 4) else block
            for i, block in enumerate(blocks)
        ]

    original = make_article()
    articles_by_host = {
        "exact": [original] * 4,
        "near": [make_near_duplicate(original) for _ in range(30)],
        "mixed": [
            *[original] * 10,
            *(make_near_duplicate(original) for _ in range(10)),
            *(make_article() for _ in range(6)),
        ],
    }
    for host, articles in articles_by_host.items():
        boilerplate = "<div class=e>Tell your friends.</div>" * (host == "mixed")
        for blocks in articles:
            expected.append((len(rows), "\n\n".join(blocks), host == "mixed"))
            rows.append(
                (
                    len(rows),
                    f"https://{host}.test/",
                    layout.format(*blocks) + boilerplate,
                )
            )
    assert extracted(spark, [*rows, rows[0]]) == [expected[0], *expected]


POST_TEMPLATES = [
    "<div class=post><h1>{}</h1><p>{}</p><div class=body>{}</div><p>{}</p></div>",
    "<div class=post><div class=top><h2>{}</h2></div><div class=lead>{}</div><div class=body>{}</div><a>{}</a></div>",
    "<div class=post><div class=body><h1>{}</h1><p>{}</p><p>{}</p></div><p>{}</p></div>",
    "<div class=post><h1>{}</h1><p>{}</p><article>{}</article><p>{}</p></div>",
]


def test_keeps_text_around_longest_article_block(spark):
    rng, rows, expected = random.Random(3), [], []
    no_headline_layout = "<div class=a>{}</div><div class=b>{}</div><div class=c>{}</div><div class=d>{}</div>"
    for host, layout in enumerate(
        [
            *(post + "<div class=x>{}</div>" for post in POST_TEMPLATES),
            no_headline_layout,
        ]
    ):
        for i in range(9):
            # The first page has no host. The second, unlike the others, has most of its text in the lead.
            blocks = [
                words(rng, size)
                for size in ((3, 150, 10, 10) if i == 1 else (3, 40, 150, 10))
            ]
            expected.append((len(rows), "\n\n".join(blocks), i > 0))
            rows.append(
                (
                    len(rows),
                    f"https://h{host}.test/" if i else None,
                    layout.format(*blocks, f"w{i}"),
                )
            )
    assert extracted(spark, rows) == expected


def test_keeps_text_outside_template_content_region(spark):
    layout = "<div class=post><div class=body><h1>{}</h1><p>{}</p></div>{}</div><div class=x>{}</div>"
    rng, rows, expected = random.Random(4), [], []
    for page_id in range(9):
        title, body, extra_text, aside = (words(rng, size) for size in (3, 60, 90, 5))
        page = layout.format(
            title, body, "" if page_id else f"<div class=more>{extra_text}</div>", aside
        )
        rows.append((page_id, "https://news.test/", page))
        expected.append(
            (
                page_id,
                "\n\n".join([title, body] if page_id else [title, body, extra_text]),
                True,
            )
        )
    assert extracted(spark, rows) == expected


def test_empty_input_returns_no_rows(spark):
    assert extracted(spark, []) == []


def test_only_ordered_and_nested_classes_are_valid():
    class_by_token = {
        1: "root",
        2: "root",
        3: "root",
        4: "list",
        5: "list",
        6: "across",
        7: "across",
        8: "mixed",
        9: "mixed",
    }
    tokens = [1, 6, 2, 4, 99, 5, 4, 5, 7, 8, 9, 9, 8, 3]
    assert list(find_nested_classes(tokens, class_by_token)) == [
        ("root", 0, (1, 2, 3)),
        ("list", 2, (4, 5)),
    ]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <li> <td> </div> <div <hr> <!-- --> <script> > ' = x".split()
        )
    )
)
def test_tokenizer_emits_balanced_tags(fragments):
    end_tag_stack = []
    for token in PageTokenizer().tokens(" ".join(fragments)):
        if token.code & KIND_MASK == CLOSE:
            assert token.code == end_tag_stack.pop()
        elif token.code & KIND_MASK != TEXT:
            end_tag_stack.append(end_tag_code(token.code))
    assert not end_tag_stack


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<a b='", "<!--", "<script>", "</x>", "<b>", "<p class=a ", "&#1"],
)
def test_tokenizes_adversarial_markup_in_linear_time(unit):
    start_time = time.process_time()
    PageTokenizer().tokens(unit * 50_000)
    assert time.process_time() - start_time < 5
