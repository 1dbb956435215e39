"""Column expressions: text cleaning, strict parsers and fixed code tables."""

from casefile.functions.parse import (
    clean_text, first_char_upper, first_name, parse_capped_income, parse_day_month_year, parse_decimal,
    parse_digits, parse_flag, parse_whole, strip_enclosing_quotes,
)

__all__ = [
    "clean_text", "first_char_upper", "first_name", "parse_capped_income", "parse_day_month_year",
    "parse_decimal", "parse_digits", "parse_flag", "parse_whole", "strip_enclosing_quotes",
]
