"""Test per-site boilerplate removal against a pure-Python line-counting reference."""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urlsplit

from statloom.frames import create_local_df
from statloom.llm.corpus import PAGES
from statloom.llm.jobs import site_line_dedup
from statloom.llm.line_dedup import drop_boilerplate_lines, extract_visible_text
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, collect_rows


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string, text string")
    )


def reference_line_dedup(
    rows: list[tuple], ratio: float, min_pages: int
) -> list[tuple]:
    parsed_pages = [
        (
            page_id,
            urlsplit(url or "").hostname,
            [line.strip(" \t\r") for line in (text or "").split("\n")],
        )
        for page_id, url, text in rows
    ]
    pages_per_host = Counter(host for _, host, _ in parsed_pages)
    pages_per_line = Counter(
        (host, line) for _, host, lines in parsed_pages if host for line in set(lines)
    )
    boilerplate = {
        key
        for key, count in pages_per_line.items()
        if count >= min_pages and count / pages_per_host[key[0]] > ratio
    }
    result = []
    for page_id, host, lines in parsed_pages:
        lines = [line for line in lines if line]
        content_lines = [line for line in lines if (host, line) not in boilerplate]
        result.append(
            (
                page_id,
                host,
                len(lines),
                len(lines) - len(content_lines),
                "\n".join(content_lines),
            )
        )
    return result


def test_boilerplate_threshold_applies_per_host(spark, capsys):
    rows = [
        (1, "https://a.example/1", "Menu\nfirst\nhalf\nfirst"),
        (2, "http://me@A.example:8080/2", " Menu\r\n\nhalf\nsecond"),
        (3, "//a.example?page=3", "third\nMenu"),
        (4, "https://a.example", None),
        (5, "https://b.example/", "Menu\nalone"),
    ]
    expected = [
        (1, "a.example", 4, 1, "first\nhalf\nfirst"),
        (2, "a.example", 3, 1, "half\nsecond"),
        (3, "a.example", 2, 1, "third"),
        (4, "a.example", 0, 0, ""),
        (5, "b.example", 2, 0, "Menu\nalone"),
    ]
    cleaned_df = drop_boilerplate_lines(pages(spark, rows), ratio=0.5, min_pages=2)
    assert_same_rows(cleaned_df, expected)
    assert "Python" not in physical_plan(cleaned_df, capsys)


def test_handles_edge_case_rows_and_host_skew(spark, both_plans):
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    rows = [
        (i, f"https://{i % 3 and i % 17}.example/", f"top\n{i % 5}\n{i % 60}")
        for i in range(300)
    ]
    rows += [(None, "https://long.example/", long_text)] * 3 + [
        (7, None, "top"),
        (7, "no address", "top"),
        (8, "", ""),
    ] * 3
    assert_same_rows(
        drop_boilerplate_lines(pages(spark, rows), 0.19, 3),
        reference_line_dedup(rows, 0.19, 3),
    )
    assert drop_boilerplate_lines(pages(spark, [])).isEmpty()


def test_extracts_visible_text(spark):
    cases = {
        '<P class="x">a <b>b</b> &amp; c<br/>d</p>': "\na b & c\nd\n",
        '<script>var t="</p>";</SCRIPT>1 < 2<!-- <p> --><style>p{}': "1 < 2",
        "&lt;p&gt;<param>&#" + "9" * 5000 + ";": "<p>\ufffd",
        None: "",
    }
    html_df = create_local_df(spark, [(case,) for case in cases], "html string")
    assert dict(html_df.select("html", extract_visible_text("html")).collect()) == cases


def test_matches_html_parser_on_custom_elements_and_quoted_brackets(spark):
    class VisibleTextParser(HTMLParser):
        text = ""

        def handle_data(self, data: str) -> None:
            self.text += "" if self.cdata_elem else data

    cases = [
        "<style-guide>hello</style-guide><p-x>body</p-x><style media='a'>p{}</style><scripted>text</scripted>",
        """<a title="a > b">link</a><i title = '<p>' x=1 y="it's">and</i><b title="<!--">more</b>""",
    ]
    for markup, text in (
        create_local_df(spark, zip(cases), "html string")
        .select("html", extract_visible_text("html"))
        .collect()
    ):
        parser = VisibleTextParser()
        parser.feed(markup)
        assert text == parser.text != ""


def test_job_matches_reference_on_sample_data(spark, medium):
    expected = reference_line_dedup(
        collect_rows(
            PAGES.read(spark, medium).select(
                "page_id", "url", extract_visible_text("html")
            )
        ),
        0.02,
        3,
    )
    assert any(n_dropped for *_, n_dropped, _ in expected)
    assert_same_rows(site_line_dedup(spark, medium), expected)
