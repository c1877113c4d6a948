"""Text cleaning that goes further than `trim` and `initcap`, which know only the plain space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, no-break spaces included.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED_LETTER = r"[\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}]"


def strip(text: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    """Read null as the empty string."""
    return F.coalesce(text, F.lit(""))


def title_case(text: Column) -> Column:
    """Start every run of cased letters with a capital: `NORTH-EAST (UT)` gives `North-East (Ut)`.

    `initcap` starts a word only after a space, so each run borrows one for the call. That costs several
    times the call itself, and plain words in capitals, which most names are, go without.
    """
    spaced = F.regexp_replace(text, f"{_CASED_LETTER}+", " $0")
    general = F.regexp_replace(F.initcap(spaced), f" (?={_CASED_LETTER})", "")
    return F.when(text.rlike("[^A-Z ]"), general).otherwise(F.initcap(text))
