"""Test HTML text extraction against hand-written pages and their expected text."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adstitch.llm.html_text import extract_text, render
from tests.llm.support import with_conflicting_columns
from tests.support import collect_tuples

BLOCK_CASES = {
    "<h1>Title</h1><p>One\n  two<p>Three<div>four</div><div>five</div>": "Title\n\nOne two\n\nThree\n\nfour\nfive",
    "a<b> b </b> <i>c</i>d<br>e<br><br>f<br>": "a b cd\ne\n\nf",
    "<p><b>bold<br><p>next</p>tail": "bold\n\nnext\n\ntail",
    "<pre>\n  a\n\n\t<b>b</b>  c</pre>d": "  a\n\n\tb  c\n\nd",
    "<b><p>mis</b>nested</p>tags": "misnested\n\ntags",
    "a</p>b<hr>c": "a\n\nb\n\nc",
    "<blockquote><p>a<p>b</blockquote>": "  a\n\n  b",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
}
LIST_CASES = {
    "<ul><li>a<li>b<br>c<ol start=9><li>d<li>e</ol><li>f</ul>": "- a\n- b\n  c\n  9. d\n  10. e\n- f",
    "<ol reversed><li>a<li>b</ol><ol><li value=5>c<li hidden>x<li>d</ol>": "2. a\n1. b\n\n5. c\n6. d",
    "<ol type=a start=26><li>a<ol type=I start=4><li>b</ol><li>c</ol>": "z. a\n   IV. b\naa. c",
    "<ol type=i start=0><li>a<li value=1994>b<li type=1>c</ol>": "0. a\nmcmxciv. b\n1995. c",
    "<dl><dt>term<dd>meaning<dt>other</dl>": "term\n  meaning\nother",
}
TABLE_CASES = {
    "<table><caption>Prices<tr><th>Item<th>Cost<tr><td>Tea pot<td>3</table>": "Prices\nItem    | Cost\nTea pot | 3",
    "<table><td>a<br>bb<td>c<tr><td>日本<td>d</table>": "a    | c\nbb\n日本 | d",
    "<table><tr><td rowspan=2>a<td colspan=2>b<td>c<tr><td>d<td>e<td>f</table>": "a | b |   | c\n  | d | e | f",
    "<table>stray<tfoot><tr><td>z<tbody><tr><td>y</table>": "stray\ny\nz",
    "<table><td><table><td>a<td>b</table><td>c</table>": "a | b | c",
    "<td>a</td><td>b</td>": "a b",
}
VISIBILITY_CASES = {
    '<title>t</title><style>p{}</style><script>x="</p>"</script>a<!-- <p>b --><noscript>c</noscript>': "a",
    "a<p hidden>b<p>c<span style='color:red; DISPLAY : none'>d<b>e</b></span>": "a\n\nc",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<details><summary>a</summary>b<p>c</details><details open>d</details><dialog>e</dialog>": "a\nd",
    "<template><p>a</template><svg><title/><path/><text>b</text></svg>": "b",
    '<a title="x > y" data-hidden href=a/b>c</a><span style="display:block">d</span>': "c\nd",
}
STYLE_SHEET_CASES = {
    "<p class='x ad'>a<p id=top>b<p class=AD>c<style>/* p{ */ .ad, P#top {DISPLAY: none}</style>": "c",
    "<style>#a{display:block} .x{display:none} .y{display:block}</style><p id=a class=x>a<p class='y x'>b": "a\n\nb",
    "<style>i{display:none}b{display:none!important}</style><i style=display:inline>a</i><b style=display:block>b": "a",
    "<style>@import 'a;{'; b{display:block} .code{white-space:pre}</style>a<b class=code>b  c</b>d": "a\nb  c\nd",
    "<style>.off{visibility:hidden} .on{visibility:visible}</style><p class=off>a<b class=on>b</b>": "b",
    "<style>@media print{p{display:none}} nav p, p:empty{display:none} b{display:none}</style><p>a<b>b": "a",
    "<style>.menu, .ad{display:none} .open > .menu:hover{display:block}</style><p class=menu>a<p class=ad>b": "a",
    "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>a": "a",
    "<!-- <style>p{display:none}</style> --><script>'<style>p{display:none}</style>'</script><p>a": "a",
}
CHARACTER_CASES = {
    "&lt;b&gt; &amp;amp; &copy &#233;&#x41; a&nbsp;b": "<b> &amp; © éA a\xa0b",
    "1 < 2 <3 <!DOCTYPE html><?xml?>x<a href='": "1 < 2 <3 x",
    f"&#{'9' * 5000};": "�",
    "<textarea><b>&amp;</textarea>": "<b>&",
}
PAGE_CASES = (
    BLOCK_CASES
    | LIST_CASES
    | TABLE_CASES
    | VISIBILITY_CASES
    | STYLE_SHEET_CASES
    | CHARACTER_CASES
)


@pytest.mark.parametrize("html, text", PAGE_CASES.items(), ids=lambda text: text[:30])
def test_renders_expected_text(html, text):
    assert render(html) == text


TAGS = "p div b a br ul ol li table tbody tfoot tr td th caption pre h1 h2 dl dd dt blockquote select option".split()


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{tag}>" for tag in TAGS),
                *(f"</{tag}>" for tag in TAGS),
                *["word"] * 20,
            ]
        )
    )
)
def test_arbitrary_nesting_renders_each_word_once(parts):
    html = "".join(
        f" w{i} " if part == "word" else part for i, part in enumerate(parts)
    )
    assert sorted(re.findall(r"w\d+", render(html))) == sorted(
        re.findall(r"w\d+", html)
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b></i>", "<a x='", '<p a="\'">']
)
def test_deeply_nested_or_malformed_markup_preserves_text_in_linear_time(opening):
    start_time = time.process_time()
    text = render(f"{opening}word " * 10_000)
    assert text.count("word") == (0 if opening == "<a x='" else 10_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("depth", [126, 127, 10_000])
@pytest.mark.parametrize(
    "page, text",
    [
        ("<div hidden>{}a</div>b", "b"),
        ("<div style='visibility:hidden'>{}a</div>b", "b"),
        ("<template>{}a</template>b", "b"),
        ("<p hidden>{}a<p>b", "b"),
        ("<ul><li hidden>{}a<li>b</ul>", "- b"),
        ("<div hidden><object>{}</div>a</object></div>b", "b"),
    ],
)
def test_hidden_element_closes_regardless_of_nesting_depth(page, text, depth):
    assert render(page.format("<span>" * depth)) == text


def test_end_tags_blocked_by_distant_scope_boundary_take_linear_time():
    start_time = time.process_time()
    assert (
        render("<div><object>" + "<span>" * 30_000 + "</div>" * 30_000 + "word")
        == "word"
    )
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "part", ["{", "}", "a", " ", "(", "[", ":", "'", "/*", ".a{display:block}", "a,"]
)
def test_malformed_or_repetitive_style_sheet_parses_in_linear_time(part):
    start_time = time.process_time()
    assert (
        render(
            f"<style>{part * 50_000}b{{display:none}}</style>"
            + "<p class=a>word" * 5000
        ).count("word")
        == 5000
    )
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    pages = [(1, None), (2, ""), (None, "plain"), (3, "<p>a"), (3, "<p>a")]
    df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, html string"), "text"
    )
    assert collect_tuples(extract_text(df)) == [
        (*page, text) for page, text in zip(pages, ["", "", "plain", "a", "a"])
    ]
    assert extract_text(df.limit(0)).count() == 0
    assert (
        extract_text(spark.sql("SELECT string(X'61FF') AS html"))
        .select("text")
        .first()
        .text
        == "a\ufffd"
    )
