"""Column expressions for parsing manually entered text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_extract_all, when

WHITE_SPACE = r"\p{IsWhite_Space}"

# Characters stripped from both ends of a list item: whitespace, quotes, square brackets and parentheses.
LIST_PUNCTUATION = WHITE_SPACE + r"""'"\[\]()"""


def whole_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a 32-bit integer, or null if invalid."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def tokens(texts: Sequence[Column | str]) -> Column:
    """Split the text columns on Unicode whitespace into one ordered array of tokens, skipping nulls."""
    return regexp_extract_all(concat_ws(" ", *texts), lit(f"[^{WHITE_SPACE}]+"), 0)


def list_items(text: Column) -> Column:
    """The non-empty items of a list typed as `['May', 'June']`, `("May",)`, `May, June` or `May`."""
    boundary_char = f"[^,{LIST_PUNCTUATION}]"
    return regexp_extract_all(text, lit(f"{boundary_char}(?:[^,]*{boundary_char})?"), 0)
