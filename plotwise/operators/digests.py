"""Notification digests built from match rows.

Each digest is assembled with column expressions and bounded collections:
a district block holds at most k rows, a message at most one block per
requested district. Text from listings is escaped for its format.

Listing texts are most of the data, so a digest's are brought together by
subscription once, for all steps that follow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.functions import legal_digest_label, property_type_label
from plotwise.operators.common import ntz

# Message texts (Vietnamese, as the users read them).
EMAIL_SUBJECT = "Tin bất động sản phù hợp với tiêu chí của bạn"
EMAIL_HEADING = "Các tin phù hợp với tiêu chí của bạn"
EMAIL_COLUMNS = ["#", "Tiêu đề", "Giá (tỷ VND)", "Diện tích (m²)", "Phòng ngủ", "Phòng vệ sinh", "Pháp lý",
                 "Loại", "Nguồn", "Độ phù hợp", "Liên kết"]
CHAT_HEADING = "*Tin phù hợp hôm nay*"
SEARCH_HEADING = "Kết quả tìm kiếm"
NOTHING_FOUND = "Không tìm thấy tin nào phù hợp với tiêu chí của bạn."
REJECTED = "Không thể tìm kiếm vì yêu cầu chưa hợp lệ"
PRICE_UNIT = "tỷ VND"


def html_escape(c: Column) -> Column:
    out = F.coalesce(c.cast("string"), F.lit(""))
    for raw, esc in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]:
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def markdown_escape(c: Column) -> Column:
    return F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), r"([_*\[\]`])", r"\\$1")


def match_details(matches: DataFrame, listings: DataFrame) -> DataFrame:
    """Match rows with the listing fields a message shows. Every match has its
    listing, so the join is an inner one, which can broadcast the matches (at
    most k per subscription and district) and leave the listings in place."""
    shown = listings.select(
        "url_id", "title", "price", "area", "number_of_bedrooms", "number_of_toilets", "url", "source",
        property_type_label(F.col("property_type_id")).alias("type_label"),
    )
    return shown.join(matches, "url_id")


def criteria_line_html(subscriptions: DataFrame) -> DataFrame:
    mid_price = (F.col("min_price") + F.col("max_price")) / 2
    mid_area = (F.col("min_area") + F.col("max_area")) / 2
    line = F.concat(
        F.lit("<p>Giá khoảng "), F.format_number(mid_price, 2), F.lit(f" {PRICE_UNIT}; diện tích khoảng "),
        F.format_number(mid_area, 1), F.lit(" m²; "), F.col("num_bedrooms").cast("string"), F.lit(" phòng ngủ; "),
        F.col("num_toilets").cast("string"), F.lit(" phòng vệ sinh; pháp lý: "),
        html_escape(legal_digest_label(F.col("legal_status_id"))), F.lit("; loại: "),
        html_escape(property_type_label(F.col("property_type_id"))), F.lit(".</p>"),
    )
    return subscriptions.select(F.col("id").alias("subscription_id"), line.alias("criteria_html"))


def email_bodies(details: DataFrame, subscriptions: DataFrame, recipients: DataFrame) -> DataFrame:
    """One HTML body per email recipient's routed subscription."""
    row = F.concat(
        F.lit("<tr><td>"), F.col("rank").cast("string"),
        F.lit("</td><td>"), html_escape(F.col("title")),
        F.lit("</td><td>"), F.format_number(F.col("price"), 2),
        F.lit("</td><td>"), F.format_number(F.col("area"), 1),
        F.lit("</td><td>"), F.col("number_of_bedrooms").cast("string"),
        F.lit("</td><td>"), F.col("number_of_toilets").cast("string"),
        F.lit("</td><td>"), html_escape(F.col("legal_label")),
        F.lit("</td><td>"), html_escape(F.col("type_label")),
        F.lit("</td><td>"), html_escape(F.col("source")),
        F.lit("</td><td>"), F.format_number(F.col("similarity"), 3),
        F.lit('</td><td><a href="'), html_escape(F.col("url")), F.lit('">Xem tin</a></td></tr>'),
    )
    header = "<tr>" + "".join(f"<th>{c}</th>" for c in EMAIL_COLUMNS) + "</tr>"
    routed = recipients.where(F.col("user_type") == "email").select("user_id", "subscription_id")
    rows = details.repartition("subscription_id").join(routed, "subscription_id").withColumn("tr", row)
    blocks = rows.groupBy("user_id", "subscription_id", "district_id", "district_name").agg(
        F.array_sort(F.collect_list(F.struct("rank", "tr"))).alias("rows")
    ).select(
        "user_id", "subscription_id", "district_id",
        F.concat(
            F.lit("<h3>"), html_escape(F.col("district_name")), F.lit(f"</h3><table>{header}"),
            F.array_join(F.transform("rows", lambda r: r["tr"]), ""), F.lit("</table>"),
        ).alias("block"),
    )
    bodies = blocks.groupBy("user_id", "subscription_id").agg(
        F.array_sort(F.collect_list(F.struct("district_id", "block"))).alias("blocks")
    )
    return bodies.join(criteria_line_html(subscriptions), "subscription_id", "left").select(
        F.lit("email").alias("channel"),
        "user_id",
        "subscription_id",
        F.lit(EMAIL_SUBJECT).alias("subject"),
        F.concat(
            F.lit(f"<html><body><h2>{EMAIL_HEADING}</h2>"), F.coalesce(F.col("criteria_html"), F.lit("")),
            F.array_join(F.transform("blocks", lambda b: b["block"]), ""), F.lit("</body></html>"),
        ).alias("body"),
    )


def _chat_line() -> Column:
    return F.concat(
        F.col("rank").cast("string"), F.lit(". ["), markdown_escape(F.col("title")), F.lit("]("),
        F.coalesce(F.col("url"), F.lit("")), F.lit(") — "), F.format_number(F.col("price"), 2),
        F.lit(f" {PRICE_UNIT}, "), F.format_number(F.col("area"), 1), F.lit(" m², "),
        F.col("number_of_bedrooms").cast("string"), F.lit(" PN, "), F.col("number_of_toilets").cast("string"),
        F.lit(" WC, "), markdown_escape(F.col("legal_label")), F.lit(", "), markdown_escape(F.col("type_label")),
        F.lit(", "), markdown_escape(F.col("source")),
    )


def chat_messages(details: DataFrame, recipients: DataFrame) -> DataFrame:
    """One Markdown digest per chat recipient's routed subscription."""
    routed = recipients.where(F.col("user_type") == "telegram").select("user_id", "subscription_id")
    rows = details.repartition("subscription_id").join(routed, "subscription_id").withColumn("line", _chat_line())
    blocks = rows.groupBy("user_id", "subscription_id", "district_id", "district_name").agg(
        F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("lines")
    ).select(
        "user_id", "subscription_id", "district_id",
        F.concat(
            F.lit("*"), markdown_escape(F.col("district_name")), F.lit("*\n"),
            F.array_join(F.transform("lines", lambda r: r["line"]), "\n"),
        ).alias("block"),
    )
    return blocks.groupBy("user_id", "subscription_id").agg(
        F.array_sort(F.collect_list(F.struct("district_id", "block"))).alias("blocks")
    ).select(
        F.lit("telegram").alias("channel"),
        "user_id",
        F.col("subscription_id").cast("bigint").alias("ref_id"),
        F.concat(F.lit(CHAT_HEADING + "\n\n"), F.array_join(F.transform("blocks", lambda b: b["block"]), "\n\n")).alias(
            "text"
        ),
    )


def search_replies(ranked: DataFrame, listings: DataFrame, names: DataFrame) -> DataFrame:
    """One plain-text reply per search request, grouped by district."""
    shown = listings.select(
        "url_id", "title", "price", "area", "number_of_bedrooms", "number_of_toilets", "url",
        legal_digest_label(F.col("legal")).alias("legal_label"),
    )
    dim = names.select("district_id", F.col("district_name"))
    rows = shown.join(ranked, "url_id").join(dim, "district_id", "left")
    line = F.concat(
        F.col("rank").cast("string"), F.lit(". "), F.coalesce(F.col("title"), F.lit("")), F.lit(" — "),
        F.format_number(F.col("price"), 2), F.lit(f" {PRICE_UNIT}, "), F.format_number(F.col("area"), 1),
        F.lit(" m², "), F.col("number_of_bedrooms").cast("string"), F.lit(" PN, "),
        F.col("number_of_toilets").cast("string"), F.lit(" WC, "), F.col("legal_label"), F.lit(" "),
        F.coalesce(F.col("url"), F.lit("")),
    )
    blocks = rows.withColumn("line", line).groupBy("request_id", "district_id", "district_name").agg(
        F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("lines")
    ).select(
        "request_id", "district_id",
        F.concat(
            F.coalesce(F.col("district_name"), F.concat(F.lit("District "), F.col("district_id").cast("string"))),
            F.lit(":\n"), F.array_join(F.transform("lines", lambda r: r["line"]), "\n"),
        ).alias("block"),
    )
    return blocks.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("district_id", "block"))).alias("blocks")
    ).select(
        F.lit("search").alias("channel"),
        F.lit(None).cast("string").alias("user_id"),
        F.col("request_id").cast("bigint").alias("ref_id"),
        F.concat(F.lit(SEARCH_HEADING + "\n\n"), F.array_join(F.transform("blocks", lambda b: b["block"]), "\n\n")).alias(
            "text"
        ),
    )


def answer_all(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """A reply to every validated search: its listings, or word that nothing fits
    or that the request was rejected, with the failed rule."""
    asked = searches.select(F.col("request_id").cast("bigint").alias("asked_id"), "error").distinct()
    text = F.when(F.col("error").isNotNull(), F.concat(F.lit(f"{REJECTED} ("), "error", F.lit(").")))
    return asked.join(replies, F.col("asked_id") == F.col("ref_id"), "left").select(
        F.lit("search").alias("channel"), "user_id", F.col("asked_id").alias("ref_id"),
        F.coalesce(text, "text", F.lit(NOTHING_FOUND)).alias("text"),
    )


def search_answers(ranked: DataFrame, validated: DataFrame, listings: DataFrame, names: DataFrame) -> DataFrame:
    """`request_id, outcome, error, url_ids, reply` for every search in `validated`: its
    ranked listings by the order of its districts, or why there are none."""
    shown = listings.select(
        "url_id", "title", "price", "area", "number_of_bedrooms", "number_of_toilets", "url",
        legal_digest_label(F.col("legal")).alias("legal_label"), property_type_label(F.col("property_type_id")).alias("type_label"),
    )
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    line = F.concat(
        text("rank"), F.lit(". "), text("title"), F.lit(" — "), F.format_number("price", 2), F.lit(f" {PRICE_UNIT}, "),
        F.format_number("area", 1), F.lit(" m², "), text("number_of_bedrooms"), F.lit(" PN, "), text("number_of_toilets"),
        F.lit(" WC, "), text("type_label"), F.lit(", "), text("legal_label"), F.lit(" "), text("url"),
    )
    district = F.coalesce("district_name", F.concat(F.lit("District "), F.col("district_id").cast("string")))
    places = validated.select("request_id", F.posexplode("requested_ids").alias("place", "district_id"))
    places = places.groupBy("request_id", "district_id").agg(F.min("place").alias("place"))
    found = (
        shown.join(ranked, "url_id")
        .join(places, ["request_id", "district_id"])
        .join(names.groupBy("district_id").agg(F.first("district_name").alias("district_name")), "district_id", "left")
        .groupBy("request_id", "place", district.alias("district"))
        .agg(F.sort_array(F.collect_list(F.struct("rank", "url_id", line.alias("line")))).alias("rows"))
        .withColumn("block", F.concat("district", F.lit(":\n"), F.array_join("rows.line", "\n")))
        .groupBy("request_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "block", F.col("rows.url_id").alias("ids")))).alias("blocks"))
        .select("request_id", F.flatten("blocks.ids").alias("ids"), F.array_join("blocks.block", "\n\n").alias("listed"))
    )
    rejected = F.col("error").isNotNull()
    answer = (
        F.when(rejected, F.concat(F.lit(f"{REJECTED} ("), "error", F.lit(").")))
        .when(F.col("listed").isNull(), F.lit(NOTHING_FOUND))
        .otherwise(F.concat(F.lit(SEARCH_HEADING + "\n\n"), "listed"))
    )
    return validated.where("mode = 'search'").select("request_id", "error").join(found, "request_id", "left").select(
        "request_id",
        F.when(rejected, "rejected").when(F.col("listed").isNull(), "nothing_found").otherwise("found").alias("outcome"),
        "error",
        F.when(~rejected & F.col("ids").isNotNull(), F.col("ids")).otherwise(F.array().cast("array<string>")).alias("url_ids"),
        answer.alias("reply"),
    )


def outbox(emails: DataFrame, chats: DataFrame, now: dt.datetime) -> DataFrame:
    """Messages ready to send: one row per message."""
    e = emails.select("channel", "user_id", "subscription_id", "subject", "body")
    c = chats.select(
        "channel", "user_id", F.col("ref_id").alias("subscription_id"), F.lit(None).cast("string").alias("subject"),
        F.col("text").alias("body"),
    )
    return e.unionByName(c).withColumn("created_at", ntz(now))
