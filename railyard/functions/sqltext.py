"""SQL text fragments for the DuckDB reference queries kept beside each operator.

They mirror the exact integer rounding of ``railyard.functions.numeric`` so the
reference queries and the Spark operators round identically.
"""

from __future__ import annotations


def half_even_div(a: str, b: str) -> str:
    """SQL for a / b rounded half to even, for non-negative integral a and positive b."""
    q = f"(({a}) // ({b}))"
    r = f"(({a}) % ({b}))"
    return (f"CASE WHEN ({b}) > 0 THEN {q} + CASE WHEN 2 * {r} > ({b}) THEN 1 "
            f"WHEN 2 * {r} = ({b}) THEN {q} % 2 ELSE 0 END END")


def units(value: str, decimals: int) -> str:
    """SQL for a value as an integer count of 10^-decimals units."""
    if decimals == 0:
        return f"CAST({value} AS BIGINT)"
    return f"CAST(round({value} * {10 ** decimals}) AS BIGINT)"


def rounded_mean(value: str, value_decimals: int, decimals: int) -> str:
    """SQL for the exact mean of ``value`` rounded half to even to ``decimals`` places."""
    s = f"sum({units(value, value_decimals)})"
    n = f"count({value})"
    shift = decimals - value_decimals
    if shift >= 0:
        q = half_even_div(f"{s} * {10 ** shift}", n)
    else:
        q = half_even_div(s, f"{n} * {10 ** -shift}")
    return f"CAST(({q}) AS DOUBLE) / {10 ** decimals}"


def rounded_ratio(num: str, den: str, decimals: int) -> str:
    """SQL for num / den rounded half to even to ``decimals`` places (integral inputs)."""
    return f"CAST(({half_even_div(f'CAST({num} AS HUGEINT) * {10 ** decimals}', den)}) AS DOUBLE) / {10 ** decimals}"
