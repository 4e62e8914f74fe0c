"""Properties: the text rules never fail or return null on arbitrary text,
and the cleaning stage does not depend on how its input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plotwise.functions import classify_legal, direction_mask, room_count, split_address, vn_area, vn_number, vn_price
from plotwise.operators import cleaning

# Arbitrary short texts, biased towards the characters the rules look at.
TEXTS = st.lists(
    st.one_of(
        st.none(),
        st.text(max_size=30),
        st.text(alphabet="0123456789.,/m² tỷtriệu phòngQuậnHuyện", max_size=20),
    ),
    min_size=50,
    max_size=200,
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=TEXTS)
def test_text_rules_total(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    district, province = split_address(F.col("t"))
    out = df.select(
        vn_number(F.col("t")).alias("n"),
        vn_area(F.col("t")).alias("a"),
        vn_price(F.col("t"), vn_area(F.col("t"))).alias("p"),
        room_count(F.col("t")).alias("r"),
        classify_legal(F.col("t")).alias("l"),
        direction_mask(F.col("t")).alias("d"),
        district.alias("district"),
        province.alias("province"),
    ).collect()
    assert len(out) == len(values)
    for row in out:
        assert None not in (row.n, row.a, row.p, row.r, row.l, row.d)
        assert row.n >= 0 and row.a >= 0 and row.r >= 0 and row.l in (-1, 0, 1, 2) and len(row.d) == 4


def test_cleaning_ignores_partitioning(spark, tables_small):
    raw = spark.read.parquet(f"{tables_small}/raw_listings.parquet")
    names = spark.read.parquet(f"{tables_small}/district_names.parquet")
    one, _, _ = cleaning.clean_listings(raw.coalesce(1), names)
    many, _, _ = cleaning.clean_listings(raw.repartition(13, "url_id"), names)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
