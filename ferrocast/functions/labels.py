"""Normalize and match spreadsheet labels."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, substring_index, trim


def extract_label_prefix(label: Column, delimiter: str) -> Column:
    """Trim the label and return the text before the first delimiter: ' Germany:DE' becomes 'Germany'."""
    return substring_index(trim(label), delimiter, 1)


def contains_any_keyword(label: Column, keywords: Sequence[str]) -> Column:
    """Check whether the label contains any keyword as a case-insensitive substring."""
    return label.rlike("(?iu)" + "|".join(re.escape(keyword) for keyword in keywords))


def normalize_country(label: Column) -> Column:
    """Strip a country label's code suffix, then trim and lowercase it so that spelling variants match."""
    return lower(btrim(substring_index(label, ":", 1), lit(" \N{NO-BREAK SPACE}")))
