"""Text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName

# Code points with the Unicode White_Space property. Spark's `trim` only strips ASCII spaces by default.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def normalize_text(text: ColumnOrName, *, upper: bool = False) -> Column:
    """Trim Unicode whitespace and optionally convert to uppercase. Empty results become null."""
    stripped = F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))
    return F.upper(stripped) if upper else stripped


def decode_text(content: Column, encoding: str) -> Column:
    """Decode bytes. Malformed UTF-8 becomes U+FFFD, so that one bad byte does not fail a load."""
    if encoding.upper() == "UTF-8":
        return F.make_valid_utf8(content.cast("string"))
    return F.decode(content, encoding)
