"""Small helpers for writing the DuckDB statements of the plans."""

from cbcflow.sources.schemas import MEASUREMENTS


def num(c: str) -> str:
    """A double column with NaN read as NULL."""
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


def mean2(a: str, b: str) -> str:
    x, y = num(a), num(b)
    return (f"(CASE WHEN {x} IS NULL AND {y} IS NULL THEN NULL WHEN {x} IS NULL THEN {y} "
            f"WHEN {y} IS NULL THEN {x} ELSE ({x} + {y}) / 2 END)")


def std2(a: str, b: str) -> str:
    x, y = num(a), num(b)
    return f"(CASE WHEN {x} IS NULL OR {y} IS NULL THEN NULL ELSE abs({x} - {y}) / sqrt(2) END)"


def canonical(c: str) -> str:
    """Canonical diagnosis text, NULL unless one of the seven conditions."""
    s = f"lower(trim(regexp_replace({c}, '[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+', ' ', 'g')))"
    s = f"replace(replace(replace({s}, 'anaemia', 'anemia'), 'thalassaemia', 'thalassemia'), 'leucocytosis', 'leukocytosis')"
    names = ("'healthy', 'iron deficiency anemia', 'normocytic anemia', 'macrocytic anemia', "
             "'thalassemia trait', 'thrombocytopenia', 'leukocytosis'")
    return f"(CASE WHEN {s} IN ({names}) THEN {s} END)"


ANEMIA_LIST = "('iron deficiency anemia', 'normocytic anemia', 'macrocytic anemia', 'thalassemia trait')"

PANEL_COLUMNS = ('"index", patient_id, site_id, analyzer, collected_at, received_at, draw_date, '
                 + ", ".join(MEASUREMENTS) + ", comment")


_PANEL_REST = ["patient_id", "site_id", "analyzer", "collected_at", "draw_date"] + \
    [m for m in MEASUREMENTS if m != "HGB"] + ["comment"]

# Arrival order of panels with every tie broken (matches the Spark numbering).
PANEL_ORDER = ('received_at, "index", '
               + ", ".join(f"{c} IS NOT NULL, NOT isnan({c}), {c}" if c in MEASUREMENTS else f"{c} NULLS FIRST"
                           for c in ["HGB", *_PANEL_REST]))


def newest_measurements_order() -> str:
    """ORDER BY for the newest measurements of a panel: received_at, then the greater HGB, then the others; missing lowest."""
    return "received_at DESC, " + ", ".join(
        f"{num(c)} DESC NULLS LAST" for c in ["HGB", *[m for m in MEASUREMENTS if m != "HGB"]])


def latest_panel_order(cols) -> str:
    """ORDER BY for the latest version of a panel: received_at, then greater HGB, then the other columns."""
    rest = [c for c in cols if c not in ("index", "received_at")]
    return (f"received_at DESC, CASE WHEN {missing('HGB')} THEN 0 ELSE 1 END DESC, {num('HGB')} DESC NULLS LAST, "
            + ", ".join(f'"{c}" DESC NULLS LAST' for c in rest))
