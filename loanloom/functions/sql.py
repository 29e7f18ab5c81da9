"""Safe building blocks for SQL expression text.

Plans over wide tables hold hundreds of expressions. Written as text they reach the JVM in one
call, where the same tree of ``Column`` objects needs thousands of calls.
"""

import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """An identifier that may hold any character."""
    return "`" + name.replace("`", "``") + "`"


def identifier_list(names: Iterable[str]) -> str:
    """Comma-separated identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: object) -> str:
    """A Python constant as a typed literal; lists become arrays and tuples become structs."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"CAST('{value}' AS DOUBLE)"
        )
    if isinstance(value, str):
        # "${" would otherwise be taken for a configuration variable.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        )
        return f"'{escaped}'"
    if isinstance(value, (list, tuple)):
        constructor = "array" if isinstance(value, list) else "struct"
        return f"{constructor}({', '.join(map(literal, value))})"
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def is_in(expression: str, values: Iterable[object]) -> str:
    """Membership in a list of constants, which may be empty."""
    listed = ", ".join(map(literal, values))
    return f"({expression} IN ({listed}))" if listed else "FALSE"


def any_of(conditions: Iterable[str]) -> str:
    """True where at least one of the conditions is."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "FALSE")
        + ")"
    )


def any_null(names: Iterable[str]) -> str:
    """True where at least one of the columns is null."""
    return any_of(f"{quoted(name)} IS NULL" for name in names)


def matching_labels(conditions: dict[str, str]) -> str:
    """The sorted array of the labels whose condition holds."""
    cases = (
        f"IF({conditions[label]}, {literal(label)}, NULL)"
        for label in sorted(conditions)
    )
    return f"array_compact(array({', '.join(cases)}))"


def percentage(part: str, whole: str) -> str:
    """``part`` in percent of ``whole``, rounded half to even at two places; null if empty."""
    return f"rint(try_divide({part}, {whole}) * 100 * 100) / 100"
