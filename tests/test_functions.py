"""Worked cases of the scalar rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plotwise.functions import (
    availability_status,
    classify_legal,
    direction_mask,
    listing_id_from_url,
    normalize_id,
    parse_dmy_date,
    property_type_label,
    property_type_of_title,
    room_count,
    split_address,
    vn_area,
    vn_number,
    vn_price,
)


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_vn_number(spark):
    cases = {
        "84,7": 84.7, "3.600": 3600.0, "1.957,5": 1957.5, "3.5": 3.5, "1.234.567": 1234567.0,
        "1,234.5": 1.2345, "-5": 5.0, "abc": 0.0, "": 0.0, None: 0.0, "1,2,3": 0.0, ".": 0.0,
        ".500": 500.0, "5.": 5.0,
    }
    got = _eval(spark, list(cases), vn_number)
    assert got == pytest.approx(list(cases.values()))


def test_vn_area(spark):
    cases = {"84,7 m²": 84.7, "50 m2": 502.0, "50m²": 50.0, "1.200 m²": 1200.0, "1,2,3 m²": 0.0, None: 0.0}
    assert _eval(spark, list(cases), vn_area) == pytest.approx(list(cases.values()))


def test_vn_price(spark):
    rows = [
        ("165 triệu/m2", 100.0, 16.5), ("3,5 tỷ", 100.0, 3.5), ("1.234,5 triệu", 100.0, 1.2345),
        ("Thỏa thuận", 100.0, 0.0), ("2 tỷ 500 triệu", 100.0, 2500.0), ("7", 100.0, 7.0),
        ("165 triệu/m²", 0.0, 0.0), ("1.234 tỷ", 10.0, 1234.0), (None, 5.0, 0.0), ("  ", 5.0, 0.0),
        ("10,80 Tỷ", 1.0, 10.8),
    ]
    df = spark.createDataFrame(rows, "t string, a double, want double")
    got = df.select(vn_price(F.col("t"), F.col("a")).alias("p"), "want").collect()
    assert [r.p for r in got] == pytest.approx([r.want for r in got])


def test_property_type_label(spark):
    assert _eval(spark, [0, 3, 9, None], property_type_label, "int") == ["Khác", "Nhà riêng", "Không xác định", "Không xác định"]


def test_room_count(spark):
    cases = {"3 phòng": 3, "2.5": 2, "15 phòng": 15, "nhiều hơn 10 phòng": 0, None: 0, " 4 ": 4, "3d": 0}
    assert _eval(spark, list(cases), room_count) == list(cases.values())


def test_classify_legal(spark):
    cases = {
        "Đang chờ sổ đỏ": 0, "Hợp đồng mua bán": 1, "Sổ đỏ/ Sổ hồng": 2, "Có sổ": 2,
        "có sổ": -1, "Sổ Đỏ": -1, None: -1, "HDMB": 1, "Viết tay": -1,
    }
    assert _eval(spark, list(cases), classify_legal) == list(cases.values())


def test_direction_mask(spark):
    cases = {"Đông - Nam": "0110", "Tây Bắc": "1001", "đông nam": "0000", None: "0000"}
    assert _eval(spark, list(cases), direction_mask) == list(cases.values())


def test_property_type(spark):
    cases = {"Bán CĂN HỘ": 1, "Nhà liền kề": 2, "Bán đất tặng nhà": 3, "Đất nền": 4, "Kho xưởng": 0, None: 0}
    got = _eval(spark, list(cases), lambda c: property_type_of_title(c)[1])
    assert got == list(cases.values())
    labels = _eval(spark, ["BIỆT THỰ", None], lambda c: property_type_of_title(c)[0])
    assert labels == ["Biệt thự", "Khác"]


def test_ids_and_addresses(spark):
    assert _eval(spark, ["123456.0", " pr42 ", "12.05"], normalize_id) == ["123456", "pr42", "12.05"]
    df = spark.createDataFrame(
        [("/ban-nha-pr123", "alpha"), ("/x/456.htm", "beta"), ("/none", "alpha"), ("/x/1.htm", "gamma")],
        "u string, s string",
    )
    got = [r[0] for r in df.select(listing_id_from_url(F.col("u"), F.col("s"))).collect()]
    assert got == ["pr123", "456", None, None]
    addr = spark.createDataFrame(
        [("Số 1, Quận Cầu Giấy, Hà Nội",), ("Hà Nội",), (None,), ("Xã A, Huyện  Đông Anh",)], "a string"
    )
    parts = addr.select(*split_address(F.col("a"))).collect()
    assert [tuple(r) for r in parts] == [
        ("Cầu Giấy", "Hà Nội"), (None, None), (None, None), ("Đông Anh", "Huyện  Đông Anh"),
    ]


def test_dates(spark):
    got = _eval(spark, ["05/06/2025", "5/6/2025", "31/02/2025", "2025-06-05", None], parse_dmy_date)
    assert got == [dt.date(2025, 6, 5), dt.date(2025, 6, 5), None, None, None]


def test_availability(spark):
    rows = [
        ("alpha", 200, "TIN ĐÃ HẾT HẠN", None, "expired"),
        ("gamma", 200, "TIN ĐÃ HẾT HẠN", None, "available"),
        ("alpha", 404, None, None, "not_found"),
        ("beta", 503, None, None, "error_503"),
        ("beta", None, None, "timeout", "error_timeout"),
        ("alpha", 200, '<span class="pr-expired__title">x', None, "expired"),
        ("beta", 200, '<div class="NotFound_content_KtIbC">', None, "not_found"),
        ("beta", 200, None, None, "available"),
    ]
    df = spark.createDataFrame(rows, "s string, h int, b string, e string, want string")
    got = df.select(availability_status(F.col("s"), F.col("h"), F.col("b"), F.col("e")).alias("st"), "want").collect()
    assert [r.st for r in got] == [r.want for r in got]
