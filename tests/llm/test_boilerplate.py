"""Tests for per-site boilerplate line removal. All sites and pages are synthetic."""

from collections import Counter
from urllib.parse import urlsplit

from callmeter.llm.boilerplate import drop_site_lines, extract_visible_text
from callmeter.llm.queries import read_corpus_table, site_line_dedup
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import table

PAGE_SCHEMA = "url string, text string"


def test_detects_boilerplate_per_site(spark):
    cases = {
        ("https://a.example/1", "Menu\nhalf\n\none\none\nMenu"): "half\n\none\none",
        ("http://user@A.Example:8080/2?x", " Menu\r\nhalf\n\ntwo"): "half\n\ntwo",
        ("//a.example#3", "Menu"): "",
        ("https://a.example/4", None): None,
        ("https://b.example/1", "Menu\nalone"): "Menu\nalone",
        (None, "Menu"): "Menu",
        ("not a url", "Menu"): "Menu",
        ("", "Menu"): "Menu",
    }
    cleaned_df = drop_site_lines(
        table(spark, PAGE_SCHEMA, cases), ratio=0.5, min_pages=2
    )
    assert dict(collect_rows(cleaned_df, "url", "text")) == {
        url: expected for (url, _), expected in cases.items()
    }
    assert_same_rows(
        cleaned_df.filter("host = 'a.example'").select("n_lines", "n_dropped"),
        [(6, 2), (4, 1), (1, 1), (0, 0)],
    )


def test_keeps_infrequent_duplicates_and_drops_small_site_menu(spark):
    bodies = {
        f"http://big.example/{n}": "article" if n < 4 else f"own {n}"
        for n in range(320)
    }
    bodies |= {f"http://small.example/{n}": f"own {n}" for n in range(2)}
    pages = table(
        spark, PAGE_SCHEMA, [(url, f"Menu\n{body}") for url, body in bodies.items()]
    )
    assert dict(collect_rows(drop_site_lines(pages), "url", "text")) == bodies


def test_handles_large_pages_of_mostly_boilerplate(spark):
    boilerplate = "\n".join(f"line {number}" for number in range(60_000))
    pages = table(
        spark,
        PAGE_SCHEMA,
        [("http://a.example/", f"{boilerplate}\nown {n}") for n in range(3)],
    )
    assert_same_rows(
        drop_site_lines(pages).select("text"), [(f"own {n}",) for n in range(3)]
    )


def test_extracts_visible_text_with_one_line_per_block(spark):
    cases = {
        '<!DOCTYPE html><script>x="</p>"</script><P>a <b>b</b><br/>c</p><!-- <p>d -->': "a b\nc",
        "<li>1 &lt; 2 &amp;lt; 3</li> <li>4 < 5 > 3": "1 < 2 &lt; 3\n4 < 5 > 3",
        "kept<style>never closed": "kept",
        "<" * 200_000: "<" * 200_000,
        "": "",
        None: None,
    }
    pages = table(spark, "html string", zip(cases))
    assert (
        dict(collect_rows(pages.select("html", extract_visible_text("html")))) == cases
    )


def test_site_line_dedup_matches_python_reference(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    raw_df = read_corpus_table(spark, data_dir, "pages")
    text_df = raw_df.select("page_id", "url", extract_visible_text("html"))
    pages = [
        (id_, urlsplit(url).hostname, text.split("\n"))
        for id_, url, text in collect_rows(text_df)
    ]
    page_counts = Counter(host for _, host, _ in pages)
    line_counts = Counter(
        (host, line) for _, host, lines in pages for line in set(lines)
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count >= 2 and count / page_counts[key[0]] > 0.1
    }
    expected = [
        (id_, "\n".join(line for line in lines if (host, line) not in boilerplate))
        for id_, host, lines in pages
    ]
    assert boilerplate
    assert_same_rows(
        site_line_dedup(spark, data_dir).select("page_id", "text"), expected
    )
