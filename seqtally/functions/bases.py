"""Column functions over DNA text.

Every function maps Columns to a Column made only of built-in Spark SQL
expressions, so it stays inside whole-stage code generation and never
leaves the JVM.  NULL in gives NULL out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four known bases and their complements, in the same order.
BASES = "ACGT"
COMPLEMENTS = "TGCA"

# Letters that a FASTA sequence line may legally hold: the four bases, U for
# RNA, N for unknown and the IUPAC ambiguity codes.
IUPAC_LETTERS = "ACGTUNRYKMSWBDHV"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_bases(c: Column | str) -> Column:
    """Map each character (code point) to A, C, G, T or N.

    a, c, g, t are upper-cased; every other character, including other
    letters, white space and non-ASCII letters, becomes N.  The replacement
    runs before upper-casing so that no non-ASCII letter can turn into a base.
    The result has as many characters as the input.
    """
    return F.upper(F.regexp_replace(_col(c), "[^ACGTacgt]", "N"))


def reverse_complement(c: Column | str) -> Column:
    """Reverse the bases and swap A-T and C-G; N (or anything else) is kept."""
    return F.reverse(F.translate(_col(c), BASES, COMPLEMENTS))


def canonical(c: Column | str) -> Column:
    """The smaller of a sequence and its reverse complement (byte order A<C<G<N<T)."""
    col = _col(c)
    return F.least(col, reverse_complement(col))


def is_palindromic(c: Column | str) -> Column:
    """True when a sequence equals its own reverse complement."""
    col = _col(c)
    return col == reverse_complement(col)


def count_matches(c: Column | str, pattern: str) -> Column:
    """Number of characters of `c` matched by the one-character regex `pattern`."""
    col = _col(c)
    return F.length(col) - F.length(F.regexp_replace(col, pattern, ""))


def strip_line_end(c: Column | str) -> Column:
    """Drop one final carriage return, as left by CRLF line endings."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def is_blank(c: Column | str) -> Column:
    """Empty or only white space."""
    return F.regexp_like(_col(c), F.lit("^\\s*$"))


def line_kind(c: Column | str) -> Column:
    """Classify a FASTA line (line ending already removed).

    'header' when it starts with '>', 'comment' with ';', 'blank' when empty or
    only white space, else 'sequence'.  Only the first character decides.
    """
    col = _col(c)
    return (
        F.when(col.startswith(">"), F.lit("header"))
        .when(col.startswith(";"), F.lit("comment"))
        .when(is_blank(col), F.lit("blank"))
        .otherwise(F.lit("sequence"))
    )


def strict_clean(c: Column | str) -> Column:
    """The strict record cleaning: drop text from ';' to the end of each line,
    then every character outside A-Z, a-z and 0-9.  Case is kept."""
    col = _col(c)
    no_comment = F.regexp_replace(col, "(?m);[^\n]*", "")
    return F.regexp_replace(no_comment, "[^A-Za-z0-9]", "")


def split_bases(c: Column | str) -> Column:
    """Array of single-character strings; an empty or NULL input gives an empty array."""
    col = _col(c)
    return F.when((col.isNull()) | (F.length(col) == 0), F.array().cast("array<string>")).otherwise(
        F.split(col, "")
    )
