"""Money as display text in each account's currency convention.

Built from ``format_number`` (which rounds half to even) and plain string
replacement, so the whole rendering stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display convention of an account without its own profile, and of profile
# fields left null: Indonesian rupiah with two decimals, "Rp 1.234,50".
DEFAULT_PROFILE = {
    "symbol": "Rp",
    "decimals": 2,
    "thousands_sep": ".",
    "decimal_sep": ",",
    "tracks_payment": False,
}

def _grouped_digits(magnitude: Column, decimals: Column, thousands_sep: Column,
                    decimal_sep: Column) -> Column:
    # format_number writes "1,234,567.50": whole units in groups, then the rest.
    text = F.call_function("format_number", magnitude, decimals)
    groups = F.split(F.split_part(text, F.lit("."), F.lit(1)), ",")
    rest = F.split_part(text, F.lit("."), F.lit(2))
    whole = F.call_function("array_join", groups, thousands_sep)
    return F.when(decimals > 0, F.concat(whole, decimal_sep, rest)).otherwise(whole)


def money_text(value, symbol="symbol", decimals="decimals",
               thousands_sep="thousands_sep", decimal_sep="decimal_sep") -> Column:
    """``Rp -1.234.567,50`` / ``¥ 1,234``: symbol, space, minus, digits.

    A null value is written as zero; an exact zero has no minus, while a
    negative value that rounds to zero keeps it.
    """
    value = F.coalesce(_col(value), F.lit(0))
    digits = _grouped_digits(F.abs(value), _col(decimals), _col(thousands_sep),
                             _col(decimal_sep))
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(_col(symbol), F.lit(" "), sign, digits)


def signed_money_text(value, symbol="symbol", decimals="decimals",
                      thousands_sep="thousands_sep", decimal_sep="decimal_sep") -> Column:
    """Receipt style, sign before the symbol: ``-Rp 300,00``, ``+¥ 1,500``."""
    value = _col(value)
    sign = F.when(value > 0, F.lit("+")).otherwise(F.lit("-"))
    digits = _grouped_digits(F.abs(F.coalesce(value, F.lit(0))), _col(decimals),
                             _col(thousands_sep), _col(decimal_sep))
    return F.concat(sign, _col(symbol), F.lit(" "), digits)


def money_digits_sql(value: str, decimals: str, thousands_sep: str, decimal_sep: str) -> str:
    """DuckDB text of the digits of ``value``, for reference SQL."""
    cases = " ".join(f"WHEN {d} THEN format('{{:,.{d}f}}', round_even(ABS({value}), {d}))"
                     for d in range(5))
    text = f"(CASE {decimals} {cases} END)"
    whole = f"replace(split_part({text}, '.', 1), ',', {thousands_sep})"
    return f"{whole} || CASE WHEN {decimals} > 0 THEN {decimal_sep} || split_part({text}, '.', 2) ELSE '' END"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
