"""Text normalisation, number parsing, and SQL quoting for names that come from the data."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+3000, the ideographic space, is the highest whitespace code point in Unicode.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_HALF_WIDTH = "".join(map(chr, range(ord("!"), ord("~") + 1)))
_FULL_WIDTH = "".join(map(chr, range(ord("！"), ord("～") + 1)))
_DECIMAL_NUMBER = (
    r"(?U)\A\s*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\s*+\z"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape ``text`` as a Spark SQL string literal, preventing ``${name}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_one_of(name: str, values: Iterable[str]) -> Column:
    """Return whether column ``name`` is in ``values``. Unlike ``isin``, this sends the list in one JVM call."""
    literals = ", ".join(map(to_sql_literal, values))
    return F.expr(f"{quoted(name)} IN ({literals})" if literals else "false")


def strip_whitespace(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends. ``trim`` is a fast path that only removes ASCII spaces."""
    return F.btrim(F.trim(text), F.lit(WHITE_SPACE))


def folded(text: Column | str) -> Column:
    """Normalise manually entered text for comparison: strip, convert full-width to half-width, and lowercase."""
    return F.lower(F.translate(strip_whitespace(text), _FULL_WIDTH, _HALF_WIDTH))


def parse_decimal(text: Column | str) -> Column:
    """Parse an ASCII decimal number. Anything else is null, even castable values such as ``NaN`` and ``1d``."""
    # The cast already ignores ASCII whitespace, so the slower stripping fallback rarely runs.
    number = F.coalesce(
        as_column(text).try_cast("double"), strip_whitespace(text).try_cast("double")
    )
    return F.when(as_column(text).rlike(_DECIMAL_NUMBER), number)
