"""String, number and date helpers expressed as Spark ``Column`` expressions.

All of them stay inside the JVM so they take part in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode White_Space characters: the set removed when a time or value cell is
# trimmed (tab, line feed, vertical tab, form feed, carriage return, space, next
# line, no-break space, ogham space mark, en quad through hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space, ideographic space).
WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A finite decimal number in plain or exponent notation: optional sign, digits
# with an optional point and digits on at least one side, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Numbers with more digits before the point are not formatted: they are 1e20 or more.
MAX_WHOLE_DIGITS = 20

# Exact decimal type for computing with values: 20 integer digits hold every
# magnitude below 1e20.
EXACT_DECIMAL = "decimal(38,18)"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included).

    Text that begins and ends with a visible ASCII character is not searched for
    each of the many white space characters, which takes far longer than the rest.
    """
    bare = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def parse_number(value: Column) -> Column:
    """The exact decimal of a plain number below 1e20 in magnitude, else null."""
    return F.when(value.rlike(PLAIN_NUMBER), value.try_cast(EXACT_DECIMAL))


def is_plain_number(value: Column) -> Column:
    """True for finite decimal numbers below 1e20 in magnitude."""
    return parse_number(value).isNotNull()


def with_formatted(df: DataFrame, name: str, decimals: str) -> DataFrame:
    """Round the numeric text in column ``name`` half away from zero to ``decimals`` places.

    The result has exactly ``decimals`` fraction digits, no exponent and no minus
    sign on zero.  Text that is not a plain number below 1e20, and any value whose
    ``decimals`` is null or negative, pass unchanged.  The digits themselves are
    rounded as text, so that neither their number nor the precision is limited.
    Each step is a column of its own, as later ones use it several times.
    """
    value, places = F.col(name), F.col(decimals).cast("int")
    bare, whole, digits, significant, keep, kept, head, rounded, full = (
        F.col(f"_{c}") for c in ("bare", "whole", "digits", "significant", "keep", "kept", "head", "rounded", "full")
    )
    mantissa, exponent = F.substring_index(bare, "e", 1), F.substring_index(bare, "e", -1)
    # An exponent beyond 32 bits is as good as an endless one.
    endless = F.when(exponent.startswith("-"), F.lit(-(2**31))).otherwise(2**31 - 1)
    shift = F.when(bare.contains("e"), F.coalesce(exponent.try_cast("int"), endless)).otherwise(0).cast("long")
    steps = {
        "_bare": F.when(value.rlike(PLAIN_NUMBER) & (places >= 0), F.replace(F.ltrim(value, F.lit("+-")), F.lit("E"), F.lit("e"))),
        "_whole": F.substring_index(mantissa, ".", 1),
        "_digits": F.replace(mantissa, F.lit("."), F.lit("")),
        "_significant": F.ltrim(digits, F.lit("0")),
        # Digits before the point, counted from the first that is not zero; there are fewer than none in 0.01.
        "_point": F.when(significant != "", shift + F.length(whole) - F.length(digits) + F.length(significant)).otherwise(-places),
        "_keep": F.when(F.col("_point") <= MAX_WHOLE_DIGITS, F.greatest(F.col("_point") + places, F.lit(-1)).cast("int")),
        "_kept": F.rpad(significant, keep, F.lit("0")),
        # What is left of the kept digits before nines that turn to zeros; null if the rest is cut off.
        "_head": F.when((keep >= 0) & (F.substr(significant, keep + 1, F.lit(1)) >= "5"), F.rtrim(kept, F.lit("9"))),
        "_rounded": F.when(head.isNull(), kept).otherwise(F.concat(
            F.substr(head, F.lit(1), F.length(head) - 1),
            F.when(head == "", "1").otherwise(F.char(F.ascii(F.right(head, F.lit(1))) + 1)),
            F.repeat(F.lit("0"), F.length(kept) - F.length(head)),
        )),
        "_full": F.lpad(rounded, F.greatest(places + 1, F.length(rounded)), F.lit("0")),
    }
    out = df
    for step, expression in steps.items():
        out = out.withColumn(step, expression)
    sign = F.when(value.startswith("-") & (rounded != ""), "-").otherwise("")
    point = F.length(full) - places
    text = F.concat(sign, F.substr(full, F.lit(1), point), F.when(places > 0, ".").otherwise(""), F.substr(full, point + 1))
    # A generator's output is never replaced by its expression, as a later filter on the column would otherwise do with every step.
    return out.withColumn(name, F.explode(F.array(F.coalesce(text, value)))).drop(*steps)


def archive_symbol(id_parts: Column) -> Column:
    """Exchange symbol of a set: upper-case concatenation of its first two id parts."""
    return F.upper(F.concat(F.get(id_parts, 0), F.get(id_parts, 1)))


def day_text(day: Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(day, "yyyy-MM-dd")


def is_integer_text(c: Column) -> Column:
    """True for an optionally signed run of ASCII digits."""
    return c.rlike(r"^[+-]?[0-9]+$")


def parse_integer(c: Column) -> Column:
    """The 64-bit value of integer text, else null.

    Other text never reaches the cast, which takes far longer to fail than to succeed.
    """
    return F.when(is_integer_text(c), c).try_cast("bigint")


def hours_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
