"""Classification of stored availability re-check responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers in the page bodies of the two sites.
ALPHA_EXPIRED_MARKER = '<span class="pr-expired__title">'
EXPIRED_PHRASES = ["tin đã hết hạn", "tin không tồn tại"]
BETA_NOT_FOUND_MARKER = '<div class="NotFound_content_KtIbC">'


def availability_status(source: Column, http_status: Column, body: Column, error: Column) -> Column:
    """`available`, `expired`, `not_found` or `error_<reason>`, first match wins.

    A transport error or a non-200 status is an error (404 is `not_found`);
    then the site's expiry and not-found markers; otherwise the listing is
    available, unknown sites included. A null body counts as empty.
    """
    b = F.coalesce(body, F.lit(""))
    lower = F.lower(b)
    expired_text = F.lit(False)
    for phrase in EXPIRED_PHRASES:
        expired_text = expired_text | lower.contains(phrase)
    return (
        F.when(error.isNotNull(), F.concat(F.lit("error_"), error))
        .when(http_status == 404, F.lit("not_found"))
        .when(http_status.isNull() | (http_status != 200), F.concat(F.lit("error_"), F.coalesce(http_status.cast("string"), F.lit("None"))))
        .when((source == "alpha") & b.contains(ALPHA_EXPIRED_MARKER), F.lit("expired"))
        .when(source.isin("alpha", "beta") & expired_text, F.lit("expired"))
        .when((source == "beta") & b.contains(BETA_NOT_FOUND_MARKER), F.lit("not_found"))
        .otherwise(F.lit("available"))
    )
