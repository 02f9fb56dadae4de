"""Name handling for jurisdictions and their display labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ICU ships with Spark (it backs string collations); its NFC composer is a static method,
# so Spark SQL's built-in reflect can call it without any Python in the plan.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


#: What counts as white space around a name: blanks, tabs, line ends and no-break spaces.
WHITE_SPACE = " \t\n\r\f\v\u00a0"


def stripped(col: Column | str) -> Column:
    """A name without white space of any kind around it."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def name_key(col: Column | str) -> Column:
    """Case- and outer-space-insensitive form of a name."""
    return F.lower(F.trim(_c(col)))


def fold_unicode(col: Column | str) -> Column:
    """NFC-normalise a name so that composed and decomposed spellings agree.

    ASCII text (byte length equal to character length) is already in NFC and passes
    through; only other text reaches the ICU composer. Runs in the JVM.
    """
    c = _c(col)
    nfc = F.reflect(F.lit(_ICU_NORMALIZER), F.lit("compose"), c, F.lit(False))
    return F.when(c.isNull() | (F.octet_length(c) == F.length(c)), c).otherwise(nfc)


def canonical_name(col: Column | str) -> Column:
    """Trimmed, NFC-normalised, lower-cased name: the key of a jurisdiction."""
    return fold_unicode(name_key(col))


def entity_label(entity: Column | str, parent: Column | str) -> Column:
    """Display label ``'<entity> - <parent>'``; NULL when either part is NULL."""
    return F.concat(_c(entity), F.lit(" - "), _c(parent))


def with_folded_names(df: DataFrame, cols: list[str], prefix: str = "norm_") -> DataFrame:
    """Add ``<prefix><col>``: each name trimmed, NFC-normalised and lower-cased, NULL kept."""
    return df.withColumns({f"{prefix}{c}": canonical_name(c) for c in cols})
