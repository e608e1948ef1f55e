"""Parse and validate numeric strings. Invalid input returns null or false instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, when

from voltmart.functions.expressions import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"


def is_integer(text: ColumnOrName, integer_type: str) -> Column:
    """Check whether the text is an ASCII integer that fits `integer_type`, allowing a sign and surrounding spaces."""
    text = as_column(text)
    return text.rlike(_INTEGER_PATTERN) & text.try_cast(integer_type).isNotNull()


def parse_integer_lenient(text: ColumnOrName, integer_type: str) -> Column:
    """Parse a number and truncate it toward zero ('2019.0' -> 2019). Non-numeric text such as 'NULL' returns null."""
    return as_column(text).try_cast("decimal(38,18)").try_cast(integer_type)


def whole_number_text(text: ColumnOrName) -> Column:
    """Return a decimal's integer part as a normalised string ('43.9' -> '43', ' 07' -> '7'), or null if invalid.

    The digits are never cast to a numeric type, so long values cannot overflow.
    """
    text = as_column(text)
    digits = regexp_extract(text, r"\A[ +-]*+0*+([0-9]*+)", 1)
    signed = when(digits == "", "0").when(text.contains("-"), concat(lit("-"), digits))
    return when(text.rlike(_DECIMAL_PATTERN), signed.otherwise(digits))
