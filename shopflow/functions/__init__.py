"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from shopflow.functions.jsonfields import body_variant, is_json_object, field_text, stamped_json
from shopflow.functions.timefields import epoch_ms, utc_date_of_ms, utc_hour_of_ms, days_div_365
from shopflow.functions.text import mask_phone, tokens, keyword_tokens
from shopflow.functions.shares import truncated_percent, rounded_percent

__all__ = [
    "body_variant",
    "is_json_object",
    "field_text",
    "stamped_json",
    "epoch_ms",
    "utc_date_of_ms",
    "utc_hour_of_ms",
    "days_div_365",
    "mask_phone",
    "tokens",
    "keyword_tokens",
    "truncated_percent",
    "rounded_percent",
]
