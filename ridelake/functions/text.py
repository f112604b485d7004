"""Column expressions for normalising names and codes."""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_fold(text: Column | str) -> Column:
    """NFKD-normalise, then drop non-ASCII characters: ``Nîmes`` gives ``Nimes`` and ``Cœur`` gives ``Cur``.

    Spark has no Unicode normalisation function, but each character folds independently, so a lookup
    per non-ASCII character gives the same result without a Python UDF.
    """
    characters, replacements = _build_ascii_folding_map()

    def fold_token(token: Column) -> Column:
        replacement = F.get(
            F.split(F.lit(replacements), "\t"), F.instr(F.lit(characters), token) - 1
        )
        return F.when(F.ascii(token) < 128, token).otherwise(replacement)

    # Split into ASCII runs and single non-ASCII characters. Combining marks are dropped and need no lookup.
    tokens = F.regexp_extract_all(text, F.lit(r"\p{ASCII}+|\P{Mn}"), 0)
    return F.array_join(F.transform(tokens, fold_token), "")


@functools.cache
def _build_ascii_folding_map() -> tuple[str, str]:
    """Return the characters whose decomposition contains ASCII, and their tab-separated ASCII replacements."""
    decomposable = filter(
        unicodedata.decomposition, map(chr, range(128, sys.maxunicode + 1))
    )
    replacements = {
        character: replacement
        for character in decomposable
        if (
            replacement := "".join(
                filter(str.isascii, unicodedata.normalize("NFKD", character))
            )
        )
    }
    return "".join(replacements), "\t".join(replacements.values())


def coerce_code(code: Column | str) -> Column:
    """Cast an all-digit code to an integer (``06`` gives 6); null for anything else, such as ``2A``."""
    return F.regexp_substr(code, F.lit(r"\A[0-9]+\z")).try_cast("int")


def stated_gender(gender: Column | str) -> Column:
    """Normalise gender to ``M`` or ``F``, ignoring case and surrounding spaces; ``unknown`` for anything else."""
    normalised = F.translate(F.trim(gender), "mf", "MF")
    return F.when(normalised.isin("M", "F"), normalised).otherwise("unknown")
