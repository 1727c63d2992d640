"""Diagnosis labels: the seven condition names and their canonical spelling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven condition names, in canonical (lower-case) form.
CONDITIONS = (
    "healthy",
    "iron deficiency anemia",
    "normocytic anemia",
    "macrocytic anemia",
    "thalassemia trait",
    "thrombocytopenia",
    "leukocytosis",
)

# The four conditions that count as an anemia in binary audits.
ANEMIAS = (
    "iron deficiency anemia",
    "normocytic anemia",
    "macrocytic anemia",
    "thalassemia trait",
)

# British spellings folded into the American ones.
SPELLING_FOLDS = (
    ("anaemia", "anemia"),
    ("thalassaemia", "thalassemia"),
    ("leucocytosis", "leukocytosis"),
)


def canonical_diagnosis(c: Column | str) -> Column:
    """Trimmed, blank-collapsed, lower-case, American-spelled label text.

    Returns NULL unless the result is one of CONDITIONS, so the output is
    either a valid canonical label or NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))
    for british, american in SPELLING_FOLDS:
        s = F.replace(s, F.lit(british), F.lit(american))
    return F.when(s.isin(*CONDITIONS), s)


def valid_diagnosis(c: Column | str) -> Column:
    """True when the text canonicalises to one of the seven conditions."""
    return canonical_diagnosis(c).isNotNull()


def is_anemia(canonical: Column | str) -> Column:
    """1 if a canonical label is one of the four anemias, else 0."""
    canonical = F.col(canonical) if isinstance(canonical, str) else canonical
    return F.when(canonical.isin(*ANEMIAS), 1).otherwise(0)
