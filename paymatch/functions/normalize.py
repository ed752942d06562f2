"""Column rules that turn raw partner text into comparable, typed values.

Every function here takes and returns a :class:`pyspark.sql.Column` built only
from built-in Spark expressions, so the rules run inside whole-stage codegen on
the executors and can be reused by any job (batch or streaming).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters removed at both ends of a text: ASCII white space and the
# Unicode space separators (no-break space, en/em spaces, ideographic space ...).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
    "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Texts that mean "no value" in a key or a status, compared case-insensitively.
NULL_TOKENS = ("", "nan", "none")

# Status synonyms that mean a successful payment.
SUCCESS_SYNONYMS = ("COMPLETED", "SUCCESSFUL")
SUCCESS = "SUCCESS"

# Amount tolerance: statement and ledger agree when at most one cent apart.
DEFAULT_TOLERANCE = "0.01"


def strip_space(c: Column) -> Column:
    """Remove white space at both ends (plain ``trim`` only removes spaces)."""
    # Most texts have none. A look at both ends shows it and costs less than trimming.
    first, last = F.substring(c, 1, 1), F.substring(c, -1, 1)
    return F.when(first.between("!", "~") & last.between("!", "~"), c).otherwise(F.trim(c, F.lit(WHITE_SPACE)))


def normalize_token(c: Column) -> Column:
    """Header comparison token: lower case, only ASCII letters and digits; null gives ''."""
    return F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), "[^a-z0-9]", "")


def standardize_key(c: Column) -> Column:
    """Comparable payment key: trimmed, blank/nan/none to null, ``123.0`` to ``123``.

    Letter case is kept. The rule is idempotent.
    """
    t = strip_space(c.cast("string"))
    return (
        F.when(t.isNull() | ((F.octet_length(t) <= 4) & F.lower(t).isin(*NULL_TOKENS)), F.lit(None).cast("string"))
        .when(t.contains(".") & t.rlike(r"^[0-9]+\.0+$"), F.substring_index(t, ".", 1))
        .otherwise(t)
    )


def parse_amount(c: Column) -> Column:
    """Exact signed decimal(18,4) from plain decimal text; anything else gives null.

    Grouping commas, currency words and junk are rejected rather than guessed.
    """
    t = strip_space(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), t.try_cast("decimal(18,4)"))


def normalize_status(c: Column) -> Column:
    """Upper-cased trimmed status; blanks, NAN and NONE are null; synonyms become SUCCESS."""
    t = F.upper(strip_space(c))
    return (
        F.when(c == SUCCESS, F.lit(SUCCESS))
        .when(t.isNull() | t.isin("", "NAN", "NONE"), F.lit(None).cast("string"))
        .when(t.isin(*SUCCESS_SYNONYMS), F.lit(SUCCESS))
        .otherwise(t)
    )


# Accepted transaction-time layouts, tried in order (first valid calendar time wins):
#   dd/mm/yyyy HH:mm:ss, dd/mm/yyyy HH:mm, dd/mm/yyyy,
#   dd-mm-yyyy HH:mm:ss, dd-mm-yyyy HH:mm, dd-mm-yyyy,
#   yyyy-mm-dd HH:mm:ss, yyyy-mm-ddTHH:mm:ss, yyyy-mm-dd
# Day, month and hour may have one or two digits. At most one layout can match a
# text. Day-first texts are put into ISO order, which Spark's own cast reads.
DAY_FIRST = r"^([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"
ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}:[0-9]{2})?$"


def parse_timestamp(c: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` from day-first or ISO text; impossible or free text gives null."""
    t = strip_space(c)
    # A day-first text always changes here, any other never does.
    iso = F.regexp_replace(t, DAY_FIRST, "$4-$3-$1$5")
    return F.when((iso != t) | t.rlike(ISO), iso.try_cast("timestamp_ntz"))


def reference_from_details(details: Column) -> Column:
    """Payment reference carried in free text after its first colon, standardized."""
    pos = F.instr(details, ":")
    part = strip_space(F.when(pos > 0, F.substring(details, pos + 1, 1 << 30)))
    return standardize_key(F.when(~part.isin("", "nan", "None"), part))


def is_success(status: Column) -> Column:
    """Non-null flag: the status is exactly SUCCESS."""
    return F.coalesce(status == F.lit(SUCCESS), F.lit(False))
