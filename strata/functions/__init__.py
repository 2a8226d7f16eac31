"""Column expressions: built-in Spark functions composed, never Python UDFs."""

from strata.functions.scalars import (
    CHANGE_TYPES,
    change_sign,
    clean_country,
    month_key,
    null_flag,
    signed,
    text_to_decimal,
    text_to_long,
    utc_day,
)

__all__ = [
    "CHANGE_TYPES",
    "change_sign",
    "clean_country",
    "month_key",
    "null_flag",
    "signed",
    "text_to_decimal",
    "text_to_long",
    "utc_day",
]
