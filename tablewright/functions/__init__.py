"""Column builders: native Spark expressions, never Python UDFs."""

from tablewright.functions.columns import (
    as_text, cut_blank_excess, distinct_from, duration, exceeds_length, money, pad_code,
    price_category, rule_list, trimmed_length,
)

__all__ = ["as_text", "cut_blank_excess", "distinct_from", "duration", "exceeds_length", "money",
           "pad_code", "price_category", "rule_list", "trimmed_length"]
