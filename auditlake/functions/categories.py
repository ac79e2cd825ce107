"""Normalisation of category spellings to their canonical labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

from auditlake.functions.text import upper_code
from auditlake.schemas import RAG_ALIASES, SEVERITY_CODES, STATUS_CODES, UNKNOWN


def normalise(c: Column | str, mapping: dict[str, str], default: str = UNKNOWN,
              coded: bool = False) -> Column:
    """Map the trimmed, upper-cased form of ``c`` through ``mapping``; NULL
    and unrecognised spellings become ``default``. Inner spaces are kept, so
    'IN  PROGRESS' is not 'IN PROGRESS'. With ``coded`` the input is already
    trimmed and upper-cased."""
    code = (F.col(c) if isinstance(c, str) else c) if coded else upper_code(c)
    by_label: dict[str, list[str]] = {}
    for raw, label in mapping.items():
        by_label.setdefault(label, []).append(raw)
    branches = [(code.isin(raws), label) for label, raws in by_label.items()]
    first_cond, first_label = branches[0]
    expr = reduce(lambda acc, b: acc.when(b[0], F.lit(b[1])), branches[1:],
                  F.when(first_cond, F.lit(first_label)))
    return expr.otherwise(F.lit(default))


def normalise_rag(c: Column | str, coded: bool = False) -> Column:
    """RAG status: AMBER, A, AMBER FLAG -> Amber; GREEN, G -> Green; RED, R -> Red."""
    return normalise(c, RAG_ALIASES, coded=coded)


def normalise_status(c: Column | str, coded: bool = False) -> Column:
    """Finding status: OPEN, IN PROGRESS, CLOSED -> Open, In Progress, Closed."""
    return normalise(c, STATUS_CODES, coded=coded)


def normalise_severity(c: Column | str, coded: bool = False) -> Column:
    """Severity: CRITICAL, HIGH, MEDIUM, LOW -> title case."""
    return normalise(c, SEVERITY_CODES, coded=coded)
