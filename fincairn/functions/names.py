"""Names of columns and managed tables."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fincairn.functions.columns import as_col

# Characters of an imported header that become '_' (space, punctuation, quotes).
HEADER_PUNCTUATION = " -/\\()[]{}.,;:!@#$%^&*+=|<>?'\""

_PUNCT_RE = re.compile("[" + re.escape(HEADER_PUNCTUATION) + "]")
_RUNS_RE = re.compile("_+")


def clean_column_name(name: str | None) -> str:
    """Sanitise an imported header: punctuation → '_', runs collapsed, trimmed, lower case."""
    text = (name or "").lstrip("\ufeff").strip()
    text = _RUNS_RE.sub("_", _PUNCT_RE.sub("_", text)).strip("_").lower()
    return text or "unnamed"


def unique_names(names: list[str]) -> list[str]:
    """Make cleaned names unique by suffixing repeats with ``_2``, ``_3``…"""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        count = seen.get(name, 0) + 1
        seen[name] = count
        out.append(name if count == 1 else f"{name}_{count}")
    return out


def managed_name(prefix: str, raw_name: str) -> str:
    """Managed table name: ``prefix__raw`` with schema dots as ``__``."""
    return f"{prefix}__{raw_name.replace('.', '__')}"


def managed_name_col(prefix: str | Column, raw_name: str | Column) -> Column:
    """Column form of :func:`managed_name`."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(p, F.lit("__"), F.replace(as_col(raw_name), F.lit("."), F.lit("__")))


def unprefixed_name(name: str) -> str | None:
    """Raw source name of a managed name: ``ss__dbo__Sites`` → ``dbo.Sites``."""
    if "__" not in name:
        return None
    return name.split("__", 1)[1].replace("__", ".")
