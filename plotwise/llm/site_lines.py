"""Boilerplate lines of web sites: menus, notices and footers.

A line is boilerplate where a large share of its host's pages have it. The share
is taken within the host, so a line that is common on one site is kept on
others, and large sites have no say over small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.sources.tables import new_run_dir, write_snapshot

_HIDDEN = r"(?is)<!--.*?-->|<(script|style|head|template|noscript)\b.*?</\1\s*>"
_BREAKS = r"(?i)</?(p|div|br|li|ul|ol|h[1-6]|tr|table|nav|article|section|header|footer|main|aside|blockquote|pre|title|body|html)\b[^>]*>"
_ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port or `www.`; null if the
    text has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/:?#]+)", 1)
    return F.when(host != "", host)


def lines_of_html(html: Column) -> Column:
    """The visible lines of a page, trimmed, in order, without empty ones. Null has
    none."""
    text = F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, " "), r"\s+", " ")
    text = F.regexp_replace(F.regexp_replace(text, _BREAKS, "\n"), "<[^>]*>", "")
    for entity, sign in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(sign))
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def boilerplate_lines(pages: DataFrame, most_share: float = 0.2, least_pages: int = 5) -> DataFrame:
    """`host, line, share`: hashes of the lines that more than `most_share` of a
    host's pages have, and at least `least_pages` of them, or all of a host with fewer.

    `pages` has `page, host, lines`. A line counts once a page. Counts are summed
    before they are shuffled, so a host with a third of all pages, or a line
    that all of them have, is no more than one row of each task.
    """
    totals = pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    with_line = pages.select("page", "host", F.explode(hashes).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    return (
        with_line.where("n > 1")
        .join(totals.withColumnRenamed("host", "of"), F.col("host") == F.col("of"))
        .where(F.col("n") >= F.least("n_pages", F.lit(least_pages)))
        .withColumn("share", F.col("n") / F.col("n_pages"))
        .where(F.col("share") > most_share)
        .select("host", "line", "share")
    )


def drop_boilerplate(pages: DataFrame, most_share: float = 0.2, least_pages: int = 5, id_col: str = "page_id",
                     url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`page, host, text, n_lines, n_dropped` for every row of `pages`: its visible
    text without the boilerplate lines of its host.

    Pages without a host keep all lines. A page that is nothing but boilerplate
    has an empty text. Repeated rows count as so many pages. An empty table gives no rows.
    """
    folder = new_run_dir(pages.sparkSession, "site_lines")
    read = write_snapshot(
        pages.select(F.col(id_col).alias("page"), host_of(F.col(url_col)).alias("host"), lines_of_html(F.col(html_col)).alias("lines")),
        f"{folder}/lines",
    )
    common = boilerplate_lines(read, most_share, least_pages)
    # a host has at most 1 / most_share times the lines of its average page here
    per_host = write_snapshot(common.groupBy(F.col("host").alias("of")).agg(F.collect_set("line").alias("common")), f"{folder}/common")
    kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains(F.col("common"), F.xxhash64(line)), F.lit(False)))
    return (
        read.join(per_host, read.host == per_host.of, "left")
        .withColumn("kept", kept)
        .select("page", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped"))
    )
