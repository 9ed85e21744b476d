"""Text cleaning and encoding helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, replace, translate, url_encode

# All characters with the Unicode White_Space property. Spark's default trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def clean(text: Column | str) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return null_if_empty(strip(text))


def encode_file_name_part(text: Column | str) -> Column:
    """Encode text for use in a file name: replace spaces with ``_``, then percent-encode (RFC 3986)."""
    form_encoded = url_encode(translate(text, " ", "_"))
    # Form encoding differs from RFC 3986 in just these two characters.
    return replace(replace(form_encoded, lit("*"), lit("%2A")), lit("%7E"), lit("~"))
