"""Test main text extraction on synthetic pages.

Boilerplate is removed based on markup or on repetition across a host's pages.
"""

import pyarrow as pa
import pytest

from decoylens.llm import corpus
from decoylens.llm.extraction import BoilerplateConfig, extract_main_text
from decoylens.llm.html_blocks import CHROME, parse_blocks
from tests.llm.corpora import (
    replace_words,
    generate_text,
    make_df_with_conflicting_columns,
)
from tests.support import assert_rows


def make_pages_df(spark, rows):
    types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    values = zip(*rows) if rows else ((), (), ())
    columns = {
        name: pa.array(column, types[name]) for name, column in zip(types, values)
    }
    return make_df_with_conflicting_columns(spark, columns)


def assert_extracted_texts(spark, rows, config=BoilerplateConfig()):
    result_df = extract_main_text(make_pages_df(spark, rows), config).select(
        "page_id", "url", "text"
    )
    assert_rows(result_df, [(page_id, url, text) for page_id, url, _, text in rows])


def wrap_in_divs(*blocks):
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a\n\tb <b>c</b>d<p>e &amp; &#233;&lt;p&gt;", ["a b cd", "e & é<p>"]),
        (
            '<script>var t="</p>x";</script><STYLE>p{}</STYLE><!-- <p>no --><p>yes',
            ["yes"],
        ),
        ("<head><title>t</title></head><p>1 < 2 > 0<br>next", ["1 < 2 > 0", "next"]),
        (
            '<p title="a > b">in</p><div hidden>no</div><i style="display: none">no</i>',
            ["in"],
        ),
        (
            "<nav><li>m<li>n</nav><header>site</header><p>body</p><footer>f</footer>",
            ["body"],
        ),
        (
            "<article><header><h1>T</h1></header><aside>s</aside><form>f</form>x",
            ["T", "x"],
        ),
        (
            '<p class="ad">buy<p>text<div id="userComments"><article>hi</article></div>',
            ["text"],
        ),
        ('<body class="sidebar"><div class="has-sidebar reading"><p>text', ["text"]),
        (
            '<div><a href="/">Home</a> | <a href="/a">About</a></div><p>see <a>it</a>',
            ["see it"],
        ),
        ("<p>a<svg><path/><text>no</text></svg>b<button>no</button>", ["ab"]),
        ("</div></b><p>cut off <a href='x", ["cut off"]),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
        (
            "<form><nav>m</nav><h1>Title</h1><p>all in a form</form>",
            ["Title", "all in a form"],
        ),
        ("<article><p>post</p><article>reply</article></article>", ["post"]),
        ('<pre>x <i class="comment"># y</i></pre><i class="ad">buy</i>', ["x # y"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(16),
)
def test_parses_content_blocks_from_markup(page, texts):
    assert [block.text for block in parse_blocks(page) if block.zone != CHROME] == texts


@pytest.mark.parametrize("part_bytes", [2**21, 1])
def test_removes_unmarked_boilerplate_regardless_of_host_partitioning(
    spark, part_bytes
):
    menu, legal_notice, at_threshold, below_threshold = (
        generate_text(seed, 12) for seed in "abcd"
    )
    short_at_threshold = generate_text("e", 7)
    short_below_threshold = generate_text("f", 7)
    rows = []
    for page_id in range(200):
        article = [generate_text(f"title{page_id}", 3), generate_text(page_id, 40)]
        article[1:1] = [short_below_threshold] if 60 <= page_id < 119 else []
        inner_blocks = [short_at_threshold] if page_id < 60 else []
        trailing_blocks = (
            [at_threshold]
            if page_id < 60
            else [below_threshold] if page_id < 119 else []
        )
        html = wrap_in_divs(
            menu,
            article[0],
            *inner_blocks,
            *article[1:],
            *trailing_blocks,
            f"{legal_notice} {page_id}",
        )
        rows.append(
            (page_id, f"https://Big.example:80/{page_id}", html, "\n".join(article))
        )
    unique_text = generate_text("other host", 30)
    rows.append(
        (
            900,
            "http://other.example/",
            wrap_in_divs(menu, unique_text),
            f"{menu}\n{unique_text}",
        )
    )
    assert_extracted_texts(spark, rows, BoilerplateConfig(part_bytes=part_bytes))


@pytest.mark.parametrize("part_bytes", [2**21, 1])
def test_removes_multiple_unmarked_templates_but_keeps_duplicates_and_quotes(
    spark, part_bytes
):
    notices = [generate_text(f"notice{section}", 15) for section in range(4)]
    menus = [generate_text(f"menu{section}", 8).split() for section in range(4)]
    at_threshold, below_threshold, quote, story = (
        generate_text(seed, 60) for seed in "abcd"
    )
    cases = []
    for i in range(400):
        article = [f"How to {generate_text(f'title{i}', 1)}", generate_text(i, 40)]
        article += [below_threshold] if i < 9 else []
        trailing_blocks = [at_threshold] if 20 <= i < 30 else []
        cases.append(
            (
                wrap_in_divs(*menus[i % 4], *article, *trailing_blocks, notices[i % 4]),
                article,
            )
        )
    for i in range(12):
        near_duplicate = [f"Seen {i} times", replace_words(story, 20 + i)]
        tagged_article = [generate_text(f"declared{i}", 40), quote]
        cases.append((wrap_in_divs(*menus[0], *near_duplicate), near_duplicate))
        cases.append(
            (f"<article>{wrap_in_divs(*tagged_article)}</article>", tagged_article)
        )
        cases.append(cases[1])
    rows = [
        (i, f"http://sections.example/{i}", html, "\n".join(article))
        for i, (html, article) in enumerate(cases)
    ]
    assert_extracted_texts(spark, rows, BoilerplateConfig(part_bytes=part_bytes))


def test_handles_article_tags_duplicates_and_edge_cases(spark):
    boilerplate = generate_text("plea", 9)
    quote = generate_text("quote", 9)
    duplicate_text = generate_text("copy", 30)
    long_text = generate_text("long", 40_000)
    rows = [
        (None, None, None, ""),
        (20, "http://odd.example/", "", ""),
        (None, "no url", "<p>kept", "kept"),
        (21, None, f"<p>{long_text}", long_text),
        *[(22, "http://copies.example/", wrap_in_divs(duplicate_text), duplicate_text)]
        * 4,
    ]
    for page_id in range(10):
        article = [generate_text(page_id, 30), *([quote] if page_id < 5 else [])]
        html = f"{wrap_in_divs(generate_text(-page_id - 1, 9))}<article>{wrap_in_divs(*article, boilerplate)}</article>"
        rows.append(
            (page_id, f"http://news.example/{page_id}", html, "\n".join(article))
        )
    assert_extracted_texts(spark, rows)


@pytest.mark.parametrize("broadcast_rows", [corpus.BROADCAST_ROWS, 0])
def test_each_page_is_read_once(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    boilerplate, rows = generate_text("plea", 8), []
    for page_id in range(140):
        unique_text = generate_text(page_id, 30)
        tag = "article" if page_id % 7 else "section"
        html = f"<{tag}>{wrap_in_divs(unique_text, boilerplate if page_id % 7 else generate_text('notice', 15))}</{tag}>"
        rows.append((page_id, f"http://once.example/{page_id}", html, unique_text))
    pages_df = make_pages_df(spark, rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    result_df = extract_main_text(
        pages_df.mapInArrow(count_rows, pages_df.schema),
        BoilerplateConfig(part_bytes=1),
    )
    assert_rows(result_df.select("page_id", "text"), [(row[0], row[3]) for row in rows])
    assert rows_read.value == len(rows)


def test_empty_input(spark):
    assert_extracted_texts(spark, [])
