"""Render Python values as Spark SQL literals.

Every Column operation is a call into the JVM, so an expression with one term per feature or weight
is much faster to build as a single SQL string.
"""

from collections.abc import Sequence


def literal(value: str | int | float | Sequence) -> str:
    """Return a lossless SQL literal for a value. Strings are hex-encoded to avoid escaping."""
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    return f"array({', '.join(map(literal, value))})"
