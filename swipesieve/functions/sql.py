"""Helpers for safely building Spark SQL fragments, for DDL and expressions that span dozens of columns."""

import math
from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str], qualifier: str | None = None) -> str:
    """Return a comma-separated list of quoted identifiers, optionally qualified with a table alias."""
    prefix = f"{qualifier}." if qualifier else ""
    return ", ".join(prefix + quote(name) for name in names)


def text(value: str) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def without_whole_stage_codegen(expression: str) -> str:
    """Wrap an expression in a no-op that disables whole-stage code generation for its entire projection.

    Whole-stage codegen puts a very wide projection in a single method that is too large to JIT-compile. A lambda
    disables it, so Spark emits many short methods instead, which run several times faster.
    """
    return f"transform(array({expression}), same -> same)[0]"
