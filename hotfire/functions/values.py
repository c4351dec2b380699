"""Row-level SQL expressions."""

import math
from collections.abc import Iterable, Mapping

from hotfire.schema import PHYSICAL_RANGES


def double_literal(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Turn ``{name: expression}`` into a select list."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def all_not_null(values: Iterable[str]) -> str:
    """Return a predicate that is true if none of ``values`` is null."""
    return " AND ".join(f"{value} IS NOT NULL" for value in values)


def unit_label(serial_number: str) -> str:
    """Format a serial number as the unit label used in reports, such as ``SN07``."""
    return f"format_string('SN%02d', {serial_number})"


def title(name: str) -> str:
    """Format a column name as a chart or table title, such as ``Mfr Mean``."""
    return " ".join(word.capitalize() for word in name.split("_"))


def within_sensor_range(signals: Iterable[str] = tuple(PHYSICAL_RANGES)) -> str:
    """Return a predicate that is true if every signal is non-null and within its sensor's range."""
    range_checks = (
        "{} BETWEEN {} AND {}".format(name, *map(double_literal, PHYSICAL_RANGES[name]))
        for name in signals
    )
    return f"coalesce({' AND '.join(range_checks)}, false)"


def outlier_fences(q1: str, q3: str) -> tuple[str, str]:
    """Return Tukey's fences, 1.5 * IQR below ``q1`` and above ``q3``."""
    margin = f"1.5D * ({q3} - {q1})"
    return f"({q1} - {margin})", f"({q3} + {margin})"


def interpolate(low: str, high: str, fraction: str) -> str:
    """Interpolate linearly from ``low`` to ``high`` by ``fraction``, returning exactly ``low`` if the two are equal."""
    return f"({low} + ({high} - {low}) * ({fraction}))"
