"""Vietnamese number, area, price and room-count parsing.

Listing sites write `84,7` for 84.7 and `1.200` for 1200. The number rule:

1. keep only ASCII digits, `.` and `,` (so `2 tỷ 500 triệu` reads `2500`);
2. nothing left: 0;
3. a comma present: dots are grouping, the comma is the decimal point;
4. several dots, or one dot followed by exactly three digits: dots are grouping;
5. otherwise read as written; anything unreadable (`1,2,3`, a lone dot) is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotwise.functions.text import strip_ws


def vn_number(text: Column) -> Column:
    s = F.regexp_replace(text, r"[^0-9.,]", "")
    grouping = s.rlike(r"^[0-9]*\.[0-9]{3}$|\..*\.")
    cleaned = (
        F.when(s.contains(","), F.translate(F.translate(s, ".", ""), ",", "."))
        .when(grouping, F.translate(s, ".", ""))
        .otherwise(s)
    )
    return F.coalesce(cleaned.try_cast("double"), F.lit(0.0))


def vn_area(text: Column) -> Column:
    """Area in m² from text such as `84,7 m²`; null or unreadable gives 0."""
    return vn_number(F.regexp_replace(text, " m²", ""))


def vn_width(text: Column) -> Column:
    """Frontage width in metres from text such as `6,5 m`."""
    return vn_number(F.regexp_replace(text, " m", ""))


def vn_price(text: Column, area: Column) -> Column:
    """Price text to billion VND, first matching rule on the lower-cased text:

    - null or blank: 0
    - a per-m² price (`/m2`, `/m²`): number before the first `/` times area / 1000,
      0 when area is not positive
    - `tỷ` (billion): the number
    - `triệu` (million): the number / 1000
    - otherwise the number, taken as billions.

    The number text is chosen first and parsed once, which keeps the generated
    expression small.
    """
    t = F.lower(text)
    per_m2 = t.contains("/m2") | t.contains("/m²")
    n = vn_number(F.when(per_m2, F.substring_index(t, "/", 1)).otherwise(t))
    return (
        F.when(text.isNull() | (strip_ws(text) == ""), F.lit(0.0))
        .when(per_m2, F.when(area > 0, n * area / 1000).otherwise(F.lit(0.0)))
        .when(t.contains("tỷ"), n)
        .when(t.contains("triệu"), n / 1000)
        .otherwise(n)
    )


def room_count(text: Column) -> Column:
    """`3 phòng` -> 3, `2.5` -> 2; anything that is not an unsigned decimal
    number after removing ` phòng` (and null) gives 0."""
    rest = strip_ws(F.regexp_replace(text, " phòng", ""))
    whole = F.regexp_extract(rest, r"^([0-9]+)(?:\.[0-9]+)?$", 1)
    return F.coalesce(F.nullif(whole, F.lit("")).try_cast("int"), F.lit(0))


def lenient_double(text: Column) -> Column:
    """Decimal text to double; anything else, such as `21.0d` or `Infinity`, is null."""
    v = strip_ws(text)
    return F.when(v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), v.try_cast("double"))


def price_per_area(price: Column, area: Column) -> Column:
    """Million VND per m² from billion VND and m²; null when area is 0."""
    return F.try_divide(price * 1000, area)
