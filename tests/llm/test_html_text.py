"""Test HTML-to-text rendering against hand-written expected output and on malformed markup."""

import random
import re

import pytest

from tallyhouse.llm.html_text import render_html, with_visible_text
from tallyhouse.llm.html_tree import MAX_DEPTH
from tallyhouse.sources.literals import create_literal_df
from tests.llm.corpora import add_conflicting_columns

CASES = {
    "<h1>Title</h1><p>one\n  two<p>three<br>four<div>five</div><div>six": (
        "Title\n\none two\n\nthree\nfour\n\nfive\nsix"
    ),
    "a<b>b</b> <i> c </i>d&nbsp;e &amp; &#233; 1 < 2": "ab c d e & é 1 < 2",
    "<head><title>no</title><meta x><p>implied body": "implied body",
    '<script>"</p><p>no"</script><style>p{}</style><!-- no -->a<template><p>no</template>b': "ab",
    '<p hidden>no<p style="color:red; DISPLAY : none">no<p title="a>b">yes': "yes",
    '<div style="visibility:hidden">no<b style="visibility:visible">yes</b></div>': "yes",
    "<style>.a, #b {display:none} @media print {p{display:none}}</style>"
    "<p class='x a'>no<p id=b>no<p class=a style=display:block>yes<p>too": "yes\n\ntoo",
    "<style>.on {display:block} .off {display:none}</style><p class='off on'>no<p class=on>yes": (
        "yes"
    ),
    "<style>#a {display:block} P.b.c {display:none} p {display:block}</style>"
    "<p id=a class='b c'>yes<p class='c b'>no<p class=b>too": "yes\n\ntoo",
    "<style>.a {display:none !important}</style><p class=a style=display:block>no<p>yes": "yes",
    "<style>nav .sub, .menu > b i {display:none}</style><nav><p><a class=sub>no</a>a</nav>"
    "<p class=sub>b<p class=menu><b><b><i>no</i></b></b><u><b><i>c": "a\n\nb\n\nc",
    "<html class=js><style>.js .plain, body.home > * > b {display:none}</style>"
    "<body class=home><p class=plain>no<p>yes<b>no</b>": "yes",
    "<style>p:hover, p + p, p[x] {display:none}</style><p>a<p>b": "a\n\nb",
    "<style media=print>p {display:none}</style>"
    "<style id=blueprint media='print, screen'>b {display:none}</style><p>yes<b>no": "yes",
    "<details><summary>shut</summary>no</details><details open><summary>s</summary>yes": (
        "shut\ns\nyes"
    ),
    "<ul><li>a<ol start=9><li>b<br>c<li hidden>no<li>d</ol><li>e</ul>f": (
        "* a\n  9. b\n     c\n  10. d\n* e\n\nf"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>quote": "term\n  meaning\nnext\n\n  quote",
    "x<pre>\n a  b\n\n  c</pre>y": "x\n\n a  b\n\n  c\n\ny",
    "<table><caption>Stock<tr><th>Item<th>Count<tr><td>Tea<td align=right>5<tr><td>漢字漢<td>12": (
        "Stock\nItem    Count\nTea         5\n漢字漢  12"
    ),
    "<table><td rowspan=2>a<td>bb<td>c<tr><td colspan=2>d<br>e<tr><td>f<td>g<td>h</table>": (
        "a  bb  c\n   d\n   e\nf  g   h"
    ),
    "<table>stray<tfoot><tr><td>foot<tbody><tr><td><table><td>x<td>y</table><td>z</table>": (
        "stray\n\nx  y  z\nfoot"
    ),
    "<b>a<p>b</b>c</p>d</p>e</div></td>": "a\n\nbc\n\nd\n\ne",
    "<svg><title/><text>drawn</text></svg> after<!-- never closed <p>no": "drawn after",
}


@pytest.mark.parametrize("html", CASES)
def test_renders_visible_text(html):
    assert render_html(html) == CASES[html]


def test_malformed_html_does_not_drop_or_duplicate_text():
    rng = random.Random(8)
    tag_names = (
        "a b p div ul ol li dd table tbody tr td th caption pre h1 h2 br option".split()
    )
    tag_names += ["head", "body"]
    for _ in range(3000):
        tags = [
            f"<{rng.choice(['', '', '/'])}{rng.choice(tag_names)}>" for _ in range(40)
        ]
        fragments = [
            f"{tag} w{n} " if rng.random() < 0.5 else tag for n, tag in enumerate(tags)
        ]
        html = "".join(fragments)
        assert sorted(re.findall(r"w\d+", render_html(html))) == sorted(
            re.findall(r"w\d+", html)
        ), html


@pytest.mark.parametrize(
    "opening", ["<div>", "<table><td>", "<ul><li>", "<b>", "<td colspan=999>", "&#9"]
)
def test_deeply_nested_markup_preserves_text(opening):
    assert render_html(f"<table><td>{opening * 5000}{'9' * 5000};end").endswith("end")


@pytest.mark.parametrize("depth", range(MAX_DEPTH - 5, MAX_DEPTH + 2))
def test_table_near_max_depth_preserves_text(depth):
    text = render_html("<div>" * depth + "<table> a <tbody> b <tr> c <td> d </table> e")
    assert sorted(text.split()) == list("abcde")


def test_extracts_text_for_every_row(spark):
    rows = [(1, None), (None, ""), (2, "<p>x"), (2, "<p>x"), (3, "<p>word" * 50_000)]
    pages_df = add_conflicting_columns(
        create_literal_df(spark, rows, "page_id bigint, html string"), "text"
    )
    rendered_df = with_visible_text(pages_df)
    assert rendered_df.columns == pages_df.columns
    assert [row.text for row in rendered_df.collect()] == [
        "",
        "",
        "x",
        "x",
        "\n\n".join(["word"] * 50_000),
    ]
    assert with_visible_text(pages_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "html, text",
    [
        ("<ol type=a start=26><li>x<li>y</ol>", "z. x\naa. y"),
        (
            "<ol type=I start=0><li>x<li value=1994>y<li>z</ol>",
            "0. x\nMCMXCIV. y\nMCMXCV. z",
        ),
        (
            "<ol reversed> <li>x<li hidden>no<li>y<ol><li>z</ol></ol>",
            "2. x\n1. y\n   1. z",
        ),
        ("<ol reversed start=9 type=disc><li>x<li>y</ol>", "9. x\n8. y"),
    ],
)
def test_ordered_lists_respect_numbering_style_and_direction(html, text):
    assert render_html(html) == text
