"""Remove boilerplate lines that repeat across a site's pages, such as menus and footers.

Line frequency is computed per host, so a sentence that is common across the web is kept on sites
that rarely use it. Lines are counted by hash, with partial aggregation before the shuffle. A host
has at most (mean lines per page / ratio) boilerplate lines. This short list is joined to its pages,
and adaptive query execution handles skew from large hosts. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.llm.columns import pack_rows, unpack_rows
from callmeter.session import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)

# HTML elements that begin or end a line, and elements whose content is not rendered.
_BLOCK_TAGS = (
    "p|br|div|li|ul|ol|dl|dt|dd|h[1-6]|hr|tr|table|title|nav|header|footer|main|article|section"
    "|aside|blockquote|pre|form|figure|figcaption|body"
)
_HIDDEN_TAGS = "script|style|noscript|template"
# The most common HTML entities. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def drop_site_lines(
    pages: DataFrame, ratio: float = 0.1, min_pages: int = 2
) -> DataFrame:
    """Remove lines from `text` that appear on more than `ratio` of the `url` host's pages.

    Adds `host`, `n_lines` and `n_dropped`. A line must also appear on at least `min_pages` pages,
    so small sites keep their content. Lines are trimmed for comparison and counted once per page.
    Blank lines and lines exactly at the threshold are kept, and line order is preserved.

    Every row counts as a page, including duplicates and rows with null or empty text; null text
    stays null. Pages whose URL is null or has no host keep all lines. Empty input is supported.
    Result columns replace input columns of the same name; all other columns pass through.
    """
    if not 0 < ratio <= 1:
        raise ValueError("the ratio must be above 0 and at most 1")
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    packed = pack_rows(pages, host=host, lines=F.split("text", "\n"))
    pages_with_host = packed.filter(F.col("host").isNotNull())
    line_hashes = F.array_distinct(F.array_compact(F.transform("lines", _line_hash)))
    boilerplate = materialize(
        pages_with_host.select("host", F.explode(line_hashes).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
        .join(materialize(pages_with_host.groupBy("host").count()), "host")
        .filter(F.col("pages") / F.col("count") > ratio)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("line")).alias("repeated"))
    )
    content_lines = F.filter(
        "lines",
        lambda line: ~_sorted_array_contains(F.col("repeated"), _line_hash(line)),
    )
    return unpack_rows(
        packed.join(boilerplate, "host", "left").withColumn("kept", content_lines),
        host=F.col("host"),
        text=F.array_join("kept", "\n"),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        n_dropped=F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0)),
    )


def extract_visible_text(html: Column | str) -> Column:
    """Extract visible text from HTML, one line per block, dropping blank lines. Preserves nulls."""
    hidden_pattern = rf"!--.*?(?:-->|\z)|({_HIDDEN_TAGS})\b.*?(?:</\1\s*>|\z)"
    with_line_breaks = F.regexp_replace(
        html, rf"(?is)<(?:{hidden_pattern}|/?(?:{_BLOCK_TAGS})\b[^<>]*+>)", "\n"
    )
    text = F.regexp_replace(with_line_breaks, "<[/!A-Za-z][^<>]*+>", "")

    def decode_line(line: Column) -> Column:
        decoded = line
        for entity, character in _HTML_ENTITIES.items():
            decoded = F.replace(decoded, F.lit(entity), F.lit(character))
        return _trim_line(F.when(line.contains("&"), decoded).otherwise(line))

    return F.array_join(
        F.array_remove(F.transform(F.split(text, "\n"), decode_line), ""), "\n"
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, returning null if it is blank."""
    return F.nullif(F.xxhash64(_trim_line(line)), F.xxhash64(F.lit("")))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Binary search an ascending array, avoiding quadratic time on large all-boilerplate pages."""

    def binary_search(target: Column) -> Column:
        def advance(low: Column, exponent: Column) -> Column:
            candidate = low + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(
                F.get(sorted_array, candidate) <= target, candidate
            ).otherwise(low)

        exponents = F.sequence(F.log2(F.array_size(sorted_array)).cast("int"), F.lit(0))
        return F.get(sorted_array, F.aggregate(exponents, F.lit(0), advance)) == target

    return F.coalesce(F.exists(F.array(value), binary_search), F.lit(False))
