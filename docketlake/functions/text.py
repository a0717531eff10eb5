"""Text keys for matching names and courts that differ only in case or spacing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketlake.functions.dates import strip


#: Small letters with a second form, and the form that simple case folding gives both.
_SECOND_FORMS, _FOLDED = "ςµſϐϑϕϖϰϱϵẛ", "σμsβθφπκρεṡ"
#: The dotted capital I has no single small letter, so folding leaves it; a private character holds its place.
_DOTTED_I, _HELD = "\u0130", "\ue000"


def fold_case(text: Column) -> Column:
    """Letters without their case, by Unicode's simple folding: one letter for one."""
    small = F.lower(F.translate(text, _DOTTED_I, _HELD))
    return F.translate(small, _SECOND_FORMS + _HELD, _FOLDED + _DOTTED_I)


def loose_key(text: Column) -> Column:
    """Trim, collapse inner runs of white space to one space, fold the case."""
    return fold_case(F.regexp_replace(strip(text), r"(?U)\s+", " "))


def blank(text: Column) -> Column:
    """True for NULL or ''; white space is not blank."""
    return text.isNull() | (text == "")


def named(text: Column) -> Column:
    """True for a value that is neither NULL nor ''."""
    return text.isNotNull() & (text != "")
