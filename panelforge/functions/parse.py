"""Column expressions that turn raw extract text into typed values.

Every function takes and returns a ``Column`` and stays inside Spark's
built-in expression set, so parsing runs JVM-side in whole-stage codegen
and works identically in batch and streaming plans.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decimal text with a dot, optional sign and exponent. Anything else
# (empty cells, NaN/NA tokens, words, decimal commas, Java suffixes such
# as "1.5d" that a plain cast would accept) is treated as missing.
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
NUMBER_PATTERN = f"^{_NUMBER}$"

# Standard padded base64: the alphabet A-Z a-z 0-9 + /, at most two "="
# at the end, total length a multiple of four. Java looks letters that are
# listed one by one up in a table; ranges are tried one after the other.
BASE64_PATTERN = f"^[{string.ascii_letters}{string.digits}+/]*={{0,2}}$"

WHITE_SPACE = " \t\n\x0b\f\r"

ENTITY_ID_WIDTH = 7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add named ``columns`` that are computed once per row.

    Spark copies the expression of an ordinary column into every later filter on it, once per mention. For costly
    ones such as parsing JSON that multiplies the work; filters do not pass a generator, so here they read the value.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def strip_space(c) -> Column:
    """Trim leading and trailing white space, tabs included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def pad_id(c, width: int = ENTITY_ID_WIDTH) -> Column:
    """Trim an id and zero-fill it on the left when shorter than ``width``.

    Longer ids are kept whole (``lpad`` alone would truncate them) and a
    null id stays null.
    """
    s = strip_space(c)
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)


def state_code(c) -> Column:
    """Trimmed, upper-cased state code."""
    return F.upper(strip_space(c))


def to_number(c) -> Column:
    """Parse dot-decimal text into a double; anything unparsable is null.

    Text that is no number becomes null before the cast: a cast that fails costs more than all the rest.
    """
    s = _col(c)
    return F.when(s.rlike(rf"^\s*{_NUMBER}\s*\z"), s).try_cast("double")


def to_whole_int(c) -> Column:
    """Parse numeric text holding a whole value into an int, else null.

    ``'2024'`` and ``'2024.0'`` both give 2024; ``'2024.5'`` gives null.
    """
    return whole_int(to_number(c))


def whole_int(d: Column) -> Column:
    """A whole double as an int, else null."""
    return F.when((d == F.floor(d)) & (F.abs(d) < 2147483648.0), d.cast("int"))


def to_timestamp_iso(c) -> Column:
    """Parse ISO-8601 text in any common layout; no zone means UTC, whatever the session's zone.

    Unparsable text and null give null.
    """
    s = strip_space(c)
    zoned = F.when(s.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.concat(s, F.lit("T00:00:00Z")))
    zoned = zoned.when(s.rlike(r"\d[T ]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d*)?)?$"), F.concat(s, F.lit("Z")))
    return zoned.otherwise(s).try_cast("timestamp")


def is_std_base64(c) -> Column:
    s = _col(c)
    return (F.length(s) % 4 == 0) & s.rlike(BASE64_PATTERN)


def payload_text(c) -> Column:
    """UTF-8 text of a standard base64 payload, null when invalid."""
    s = _col(c)
    return F.when(is_std_base64(s), F.try_validate_utf8(F.try_to_binary(s, F.lit("base64")).cast("string")))


def payload_object(text: Column) -> Column:
    """VARIANT of JSON text whose top level is an object, else null."""
    return F.try_parse_json(F.when(text.rlike(r"^\s*\{"), text))


def json_text(v: Column, key: str) -> Column:
    """Value of a top-level key as text; non-string values give JSON text."""
    return F.try_variant_get(v, f"$.{key}", "string")


def half_even(c, digits: int) -> Column:
    """Round half to even at ``digits`` decimals on the binary value.

    ``rint(x * 10^d) / 10^d`` rounds the double actually stored, as NumPy
    does, so 1.015 (stored just below) gives 1.01; ``bround`` would first
    go through the decimal text and give 1.02.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale
