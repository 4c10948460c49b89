"""Column expressions shared by the operators."""

from leadlens.functions.parsing import (
    parse_calendar_date,
    parse_request_rating,
    parse_star_rating,
    request_rating_is_invalid,
    whole_number,
)
from leadlens.functions.arith import percent, ratio
from leadlens.functions.costs import (
    COST_DEFAULTS,
    cost_factor,
    geometric_total,
    resolved_parameter,
)
from leadlens.functions.hashing import stable_hash, unsigned_order_key

__all__ = [
    "COST_DEFAULTS",
    "cost_factor",
    "geometric_total",
    "parse_calendar_date",
    "parse_request_rating",
    "parse_star_rating",
    "percent",
    "ratio",
    "request_rating_is_invalid",
    "resolved_parameter",
    "stable_hash",
    "unsigned_order_key",
    "whole_number",
]
