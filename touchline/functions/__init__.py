"""Column expressions shared by the feeds and the model jobs."""

from touchline.functions.scalars import (
    DECIMAL_POSITION,
    is_decimal_text,
    is_integer_text,
    loan_flag,
    null_sentinel,
    parse_date_lenient,
    parse_decimal,
    parse_int,
    parse_iso_timestamp,
    parse_results_timestamp,
    prefix_key,
    strip_key_prefix,
)
from touchline.functions.xmlcols import first_text, last_stat, last_text, last_where
