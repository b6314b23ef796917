"""Class labels and path rules shared by the picture jobs.

Labels are 1 for REAL (camera pictures) and 0 for FAKE (machine-made).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vireo.functions.text import col_of

# Member-name suffixes that count as pictures, compared in lower case.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png")


def class_name(c: str | Column) -> Column:
    """'REAL' for 1, 'FAKE' for 0, null otherwise."""
    v = col_of(c).cast("double")
    return F.when(v == 1, F.lit("REAL")).when(v == 0, F.lit("FAKE"))


def has_image_extension(name: str | Column) -> Column:
    lower = F.lower(col_of(name))
    cond = lower.endswith(IMAGE_EXTENSIONS[0])
    for ext in IMAGE_EXTENSIONS[1:]:
        cond = cond | lower.endswith(ext)
    return F.coalesce(cond, F.lit(False))


def label_from_member(name: str | Column) -> Column:
    """1 when the name holds a /REAL/ or \\REAL\\ folder, else 0 for FAKE, else null."""
    upper = F.upper(col_of(name))
    real = upper.contains("/REAL/") | upper.contains("\\REAL\\")
    fake = upper.contains("/FAKE/") | upper.contains("\\FAKE\\")
    return F.when(real, F.lit(1)).when(fake, F.lit(0)).cast("int")


def label_from_path(path: str | Column) -> Column:
    """1 under a /REAL/ folder, 0 under /FAKE/, else null (forward slashes only)."""
    upper = F.upper(col_of(path))
    return F.when(upper.contains("/REAL/"), F.lit(1)).when(upper.contains("/FAKE/"), F.lit(0)).cast("int")


def base_name(name: str | Column) -> Column:
    """Text after the last separator, with backslashes read as slashes."""
    return F.substring_index(F.translate(col_of(name), "\\", "/"), "/", -1)
