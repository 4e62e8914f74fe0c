"""Text helpers: ids, addresses, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; (?U) makes \s match Unicode white space, as
# Python's str.strip() does.
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces too)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def normalize_id(c: Column) -> Column:
    """Listing id as stored by the crawl ledger: trimmed, and a float tail `.0`
    removed from an all-digit id (`123.0` -> `123`)."""
    return F.regexp_replace(strip_ws(c), r"^([0-9]+)\.0$", "$1")


def listing_id_from_url(url: Column, source: Column) -> Column:
    """Listing id by the site's URL rule.

    alpha: the first `pr` followed by digits, prefix kept (`/ban-nha-pr123` -> `pr123`).
    beta: the digits of the first `/<digits>.htm` (`/x/456.htm` -> `456`).
    Null when nothing matches or the source is neither site.
    """
    alpha = F.nullif(F.regexp_extract(url, r"(pr[0-9]+)", 1), F.lit(""))
    beta = F.nullif(F.regexp_extract(url, r"/([0-9]+)\.htm", 1), F.lit(""))
    return F.when(source == "alpha", alpha).when(source == "beta", beta)


def split_address(address: Column) -> tuple[Column, Column]:
    """(district, province) from a free-text address.

    province: the text after the last comma, trimmed; null without a comma.
    district: after the first `Quận`, `Huyện` or `Thị xã`, up to the next comma.
    """
    province = F.when(address.contains(","), strip_ws(F.substring_index(address, ",", -1)))
    marker = r"(?:Quận|Huyện|Thị xã)"
    district = F.when(
        address.rlike(marker),
        strip_ws(F.regexp_extract(address, marker + r"(?U)\s*([^,]*)", 1)),
    )
    return district, province


def parse_dmy_date(text: Column) -> Column:
    """`d/m/yyyy` text (one- or two-digit day and month) to a date; any other
    form, and impossible dates such as 31/02/2025, give null."""
    t = strip_ws(text)
    return F.when(
        t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
        F.try_to_date(t, "d/M/yyyy"),
    )


def merge_district_halves(name: Column) -> Column:
    """Reports and price lookups treat both halves of Từ Liêm as one district."""
    return F.when(name.isin("Bắc Từ Liêm", "Nam Từ Liêm"), F.lit("Từ Liêm")).otherwise(name)


def id_kind(url_id: Column) -> Column:
    """Shape of a listing id: `pr` (alpha ids), `digits` (beta ids) or `other`."""
    return (
        F.when(url_id.startswith("pr"), F.lit("pr"))
        .when(url_id.rlike(r"^[0-9]+$"), F.lit("digits"))
        .otherwise(F.lit("other"))
    )
