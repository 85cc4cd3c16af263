"""Reading text cells as numbers and labels.

A cell is a number when, trimmed of spaces, it is a decimal or exponent
numeral (``12``, ``-1.5``, ``.5``, ``1e3``) or, for features, ``inf`` /
``infinity`` with an optional sign in any case. Everything else - empty text,
``NaN``, ``1,000``, hex, ``true``, dates, suffixed forms such as ``1d`` - is
missing. A plain ``try_cast`` is not enough: Spark accepts ``1d``/``1f`` and
turns ``NaN`` into a NaN that counts as present, so the numeral is matched
first and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INFINITY = r"^(?i)[+-]?inf(inity)?\z"
NUMBER = r"^(?i)[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without leading and trailing spaces."""
    return F.trim(_col(c).cast("string"))


def is_infinity_text(c: Column | str) -> Column:
    return trimmed(c).rlike(INFINITY)


def parse_number(c: Column | str, allow_infinity: bool = True) -> Column:
    """Text to DOUBLE, null unless the text is a number (see module doc).

    The text is matched against the number pattern once and then cast;
    Spark's cast reads signed ``inf``/``infinity`` in any case itself.
    """
    t = trimmed(c)
    return F.when(t.rlike(NUMBER if allow_infinity else NUMERAL), t.try_cast("double"))


def parse_label(c: Column | str) -> Column:
    """Label text to INT: a numeral truncated toward zero, else null.

    ``"1"``, ``" 1 "``, ``"1.0"`` and ``"1e0"`` give 1; ``"yes"``, ``""`` and
    ``"NaN"`` give null. A value outside the INT range is null as well.
    """
    return parse_number(c, allow_infinity=False).try_cast("int")


def is_junk(c: Column | str) -> Column:
    """True for text that is non-empty after trimming yet not a number."""
    t = trimmed(c)
    return t.isNotNull() & (t != "") & parse_number(c).isNull()


def finite_or_null(c: Column | str) -> Column:
    """The value when it is a finite number; null for null, NaN and infinities.

    Spark orders NaN above every number, so ``abs(x) < inf`` is false for
    NaN and for both infinities.
    """
    x = _col(c)
    return F.when(F.abs(x) < F.lit(float("inf")), x)
