"""Column expressions. Every function takes and returns `Column`s, so the rules
run inside whole-stage code generation on the JVM, never in Python."""

from plotwise.functions.text import (
    strip_ws,
    normalize_id,
    listing_id_from_url,
    split_address,
    parse_dmy_date,
    merge_district_halves,
    id_kind,
)
from plotwise.functions.numbers import (
    vn_number,
    vn_area,
    vn_width,
    vn_price,
    room_count,
    lenient_double,
    price_per_area,
)
from plotwise.functions.labels import (
    classify_legal,
    direction_mask,
    property_type_of_title,
    legal_report_label,
    legal_digest_label,
    property_type_label,
    search_type_code,
    price_legal_code,
    price_type_code,
)
from plotwise.functions.availability import availability_status

__all__ = [
    "strip_ws",
    "normalize_id",
    "listing_id_from_url",
    "split_address",
    "parse_dmy_date",
    "merge_district_halves",
    "id_kind",
    "vn_number",
    "vn_area",
    "vn_width",
    "vn_price",
    "room_count",
    "lenient_double",
    "price_per_area",
    "classify_legal",
    "direction_mask",
    "property_type_of_title",
    "legal_report_label",
    "legal_digest_label",
    "property_type_label",
    "search_type_code",
    "price_legal_code",
    "price_type_code",
    "availability_status",
]
