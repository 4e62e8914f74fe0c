"""Keyword rules and label vocabularies.

The keyword lists are matched as case-sensitive substrings; where a word is
listed with a capitalised first letter too, both spellings match. Text is not
Unicode-normalised: composed and decomposed forms count as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal-status keywords, by code; the first code with a matching word wins.
LEGAL_PENDING_WORDS = ["chưa", "Chưa", "đang", "Đang", "chờ", "Chờ", "làm sổ"]
LEGAL_CONTRACT_WORDS = ["Hợp đồng", "hợp đồng", "HĐMB", "HDMB"]
LEGAL_TITLED_WORDS = [
    "sổ đỏ", "Sổ đỏ", "SỔ ĐỎ", "Có sổ", "Sổ hồng", "sổ hồng", "SỔ HỒNG",
    "Đã có", "đã có", "sẵn sổ", "Sẵn sổ", "sổ đẹp", "Sổ đẹp", "đầy đủ", "Đầy đủ",
    "rõ ràng", "Rõ ràng", "chính chủ", "Chính chủ", "sẵn sàng", "Sẵn sàng",
]

# Compass words of the direction mask, in mask order.
DIRECTION_WORDS = ["Bắc", "Đông", "Nam", "Tây"]

# Property type from the lower-cased title: (keywords, id, label), first match wins.
PROPERTY_TYPE_RULES = [
    (["chung cư", "căn hộ"], 1, "Chung cư"),
    (["biệt thự", "liền kề"], 2, "Biệt thự"),
    (["nhà"], 3, "Nhà riêng"),
    (["đất"], 4, "Đất"),
]
PROPERTY_TYPE_OTHER = (0, "Khác")

# Display labels of legal codes in market reports and in notification digests.
LEGAL_REPORT_LABELS = {0: "Chưa có sổ", 1: "Hợp đồng mua bán", 2: "Sổ đỏ/Sổ hồng"}
LEGAL_DIGEST_LABELS = {0: "Chưa có sổ", 1: "Hợp đồng mua bán", 2: "Đã có sổ"}
LEGAL_UNKNOWN_LABEL = "Không xác định"

# Property-type labels accepted by search and subscribe requests.
SEARCH_TYPE_CODES = {"Chung cư": 1, "Biệt thự": 2, "Nhà riêng": 3, "Đất": 4}
# Labels accepted by price-estimate requests.
PRICE_LEGAL_CODES = {"Chưa có sổ": 0, "Hợp đồng": 1, "Sổ đỏ": 2}
PRICE_TYPE_CODES = {"Khác": 0, "Chung cư": 1, "Biệt thự": 2, "Nhà riêng": 3, "Đất": 4}
# Notification channels.
USER_TYPES = ["email", "telegram"]


def _any_contains(text: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def classify_legal(text: Column) -> Column:
    """Legal code: 0 pending, 1 sale contract, 2 titled, -1 unknown or null."""
    return (
        F.when(_any_contains(text, LEGAL_PENDING_WORDS), F.lit(0))
        .when(_any_contains(text, LEGAL_CONTRACT_WORDS), F.lit(1))
        .when(_any_contains(text, LEGAL_TITLED_WORDS), F.lit(2))
        .otherwise(F.lit(-1))
    )


def direction_mask(text: Column) -> Column:
    """Four characters for Bắc, Đông, Nam, Tây: `1` when the text holds the word."""
    return F.concat(
        *[F.when(F.coalesce(text.contains(w), F.lit(False)), "1").otherwise("0") for w in DIRECTION_WORDS]
    )


def property_type_of_title(title: Column) -> tuple[Column, Column]:
    """(label, id) of the property type inferred from a listing title."""
    t = F.lower(title)
    label = F.lit(PROPERTY_TYPE_OTHER[1])
    code = F.lit(PROPERTY_TYPE_OTHER[0])
    for words, type_id, type_label in reversed(PROPERTY_TYPE_RULES):
        cond = F.coalesce(_any_contains(t, words), F.lit(False))
        label = F.when(cond, F.lit(type_label)).otherwise(label)
        code = F.when(cond, F.lit(type_id)).otherwise(code)
    return label, code


def _map_lookup(mapping: dict, key: Column) -> Column:
    entries = []
    for k, v in mapping.items():
        entries += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*entries), key)


def legal_report_label(code: Column) -> Column:
    return F.coalesce(_map_lookup(LEGAL_REPORT_LABELS, code), F.lit(LEGAL_UNKNOWN_LABEL))


def legal_digest_label(code: Column) -> Column:
    return F.coalesce(_map_lookup(LEGAL_DIGEST_LABELS, code), F.lit(LEGAL_UNKNOWN_LABEL))


def property_type_label(code: Column) -> Column:
    """The label of a property type's id."""
    return F.coalesce(_map_lookup({v: k for k, v in PRICE_TYPE_CODES.items()}, code), F.lit(LEGAL_UNKNOWN_LABEL))


def search_type_code(label: Column) -> Column:
    """Search/subscribe property-type label to its id; null when unknown."""
    return _map_lookup(SEARCH_TYPE_CODES, label)


def price_legal_code(label: Column) -> Column:
    return _map_lookup(PRICE_LEGAL_CODES, label)


def price_type_code(label: Column) -> Column:
    return _map_lookup(PRICE_TYPE_CODES, label)
