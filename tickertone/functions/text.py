"""Column expressions for processing post text and cashtags."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_text(text: Column) -> Column:
    """Replace newlines with spaces and trim leading and trailing whitespace."""
    return F.btrim(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """Tokenize the text into lowercase sequences of ASCII letters, preserving order.

    Only ASCII is lowercased, because ``lower`` would map a few non-ASCII characters to ASCII letters.
    """
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit("[a-z]+"), 0
    )


def word_count(text: Column) -> Column:
    """Count the tokens in the text, as defined by :func:`words`."""
    return F.regexp_count(text, F.lit("[A-Za-z]+"))


def extract_cashtags(text: Column) -> Column:
    """Extract all cashtags (``$`` followed by ASCII letters) and convert them to uppercase."""
    raw_cashtags = F.regexp_extract_all(text, F.lit(r"\$[A-Za-z]+"), 0)
    return F.transform(
        raw_cashtags, lambda tag: F.translate(tag, ascii_lowercase, ascii_uppercase)
    )


def to_cashtag(symbol: Column) -> Column:
    """Convert an exchange symbol to a cashtag by prefixing it with ``$``."""
    return F.concat(F.lit("$"), symbol)


def to_symbol(ticker: Column) -> Column:
    """Strip the leading ``$`` from a ticker."""
    return F.regexp_replace(ticker, r"^\$", "")
