"""Text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split points: just after every character that is not a letter. Each piece is
# then a run that starts where a word starts.
_AFTER_NON_LETTER = r"(?<=\P{L})"


def title_case(text: Column) -> Column:
    """Lower-case every letter, then upper-case each letter that starts the text
    or follows a non-letter (space, apostrophe, hyphen, period, digit).

    `sam o'neil` becomes `Sam O'Neil` and `r.k. rao-iyer` becomes
    `R.K. Rao-Iyer`; accented letters count as letters, spacing is kept and
    null stays null. Spark's `initcap` differs: it only starts words at spaces.
    """
    pieces = F.split(F.lower(text), _AFTER_NON_LETTER)
    capitalised = F.transform(
        pieces,
        lambda p: F.concat(F.upper(p.substr(F.lit(1), F.lit(1))), p.substr(F.lit(2), F.length(p))),
    )
    return F.array_join(capitalised, "")
