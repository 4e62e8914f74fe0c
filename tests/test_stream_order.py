"""Files of one arrival are taken in any order."""

from pyspark.sql import functions as F

from plotwise.sources.tables import read_table
from plotwise.streaming import availability


def test_checks_apply_by_number_whatever_file_they_are_in(spark, tables_small, tmp_path):
    checks = read_table(spark, tables_small, "availability_checks")
    listings = read_table(spark, tables_small, "listings").where("is_available").limit(1)
    gone = {"url_id": F.lit(listings.first().url_id), "http_status": F.lit(404).cast(checks.schema["http_status"].dataType), "error": F.lit(None).cast("string")}
    one = checks.where("source = 'alpha'").limit(1).withColumns(gone)
    for seq in (7, 5):  # the later check lands first
        one.withColumn("seq", F.lit(seq).cast("bigint")).write.mode("append").parquet(str(tmp_path / "landing"))
    sink = str(tmp_path / "sink")
    availability.stream_availability(spark, str(tmp_path / "landing"), checks.schema, listings, sink, str(tmp_path / "checkpoint"))
    assert [r.seq for r in availability.applied_checks(spark, sink).collect()] == [5]
