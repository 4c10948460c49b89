"""Scoring requests as received: untyped text fields, redeliveries and invalid ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.parsing import parse_request_rating, request_rating_is_invalid
from leadlens.sources.tables import conform


def parse_requests(raw: DataFrame) -> DataFrame:
    """Typed requests: rating text to an int 1-5, ``status`` 'ok' or 'invalid_rating'.

    A rating that is present but no valid rating becomes null with status
    'invalid_rating'; a null or blank rating is 'ok'.  Other fields are
    unchanged.  The raw rating text is kept as ``raw_rating``.
    """
    raw = conform(raw, "scoring_requests")
    invalid = request_rating_is_invalid("member_rating")
    return raw.select(
        "request_id",
        "received_at",
        parse_request_rating("member_rating").alias("member_rating"),
        "country_code",
        F.when(invalid, F.lit("invalid_rating")).otherwise(F.lit("ok")).alias("status"),
        F.col("member_rating").alias("raw_rating"),
    )


def validate_requests(raw: DataFrame) -> DataFrame:
    """One row per request id (redelivered copies are identical, so any one is kept), parsed and flagged."""
    return parse_requests(raw).dropDuplicates(["request_id"])
