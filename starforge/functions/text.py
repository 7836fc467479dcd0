"""White-space normalisation and place-name title casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the file/group/record/unit separators U+001C..U+001F,
# which is what a "split on any white space" treats as a gap.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"
LETTER_OR_OTHER_RUN = r"\p{L}+|\P{L}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Trim and collapse every run of Unicode white space to one space; NULL becomes ''."""
    return F.trim(F.regexp_replace(F.coalesce(_col(c), F.lit("")), WHITESPACE_RUN, " "))


def or_unknown(c) -> Column:
    """Normalised text, or 'Unknown' when nothing is left."""
    s = normalize_text(c)
    return F.when(s == "", F.lit("Unknown")).otherwise(s)


def _title_runs(s: Column) -> Column:
    runs = F.regexp_extract_all(s, F.lit(LETTER_OR_OTHER_RUN), 0)
    titled = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substr(r, F.lit(1), F.lit(1))), F.lower(F.substr(r, F.lit(2)))),
        ).otherwise(r),
    )
    return F.array_join(titled, "")


def smart_title(c) -> Column:
    """Title-case text written all in lower or all in upper case.

    Upper-case codes of up to three characters (``USA``) and mixed-case
    spellings (``FedEx``) are kept.  Title casing capitalises the first letter
    of every maximal run of letters, so ``o'fallon`` gives ``O'Fallon`` and
    ``3rd ave`` gives ``3Rd Ave``.
    """
    s = normalize_text(c)
    is_upper = (F.upper(s) == s) & (F.lower(s) != s)
    is_lower = (F.lower(s) == s) & (F.upper(s) != s)
    return (
        F.when(is_upper & (F.length(s) <= 3), s)
        .when(is_upper | is_lower, _title_runs(s))
        .otherwise(s)
    )
