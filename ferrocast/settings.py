"""The business assumptions behind the forecast."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from decimal import Decimal

# Years that have a column in the indicator sheet.
SHEET_YEARS = range(1995, 2034)

_DECIMAL_FIELDS = (
    "correlation_threshold",
    "fallback_tons",
    "iron_ore_factor",
    "coking_coal_factor",
    "scrap_factor",
)


@dataclass(frozen=True)
class Settings:
    """Forecast assumptions that can be configured without changing job code.

    Attributes:
        first_year, last_year: the reporting horizon, both inclusive.
        base_year: the year from which outlooks and implied growth are measured.
        correlation_threshold: the minimum correlation required to use a country's model.
        strict_params: fail on an unparseable model parameter instead of treating it as missing.
        fallback_column: the parameter column in which 'SWIP' triggers the fallback forecast, either
            the analyst-set ``swip_flag`` or the correlation-based ``primary_indicator``.
        fallback_year, fallback_tons: the year and tonnage of the fallback forecast.
        eaf_keywords: substrings that identify an indicator as an electric arc furnace (EAF) share.
        iron_ore_factor, coking_coal_factor: tonnes per tonne of basic oxygen furnace (BOF) steel.
        scrap_factor: tonnes per tonne of EAF steel.
        typo_factor: growth models ignore indicator changes that exceed this factor in either direction.
        outage_growth: growth models also ignore years whose absolute log growth in output exceeds this,
            treating them as outages or restarts that no indicator can predict.
    """

    first_year: int = 2003
    last_year: int = 2033
    base_year: int = 2023
    correlation_threshold: Decimal = Decimal("0.7")
    strict_params: bool = False
    fallback_column: str = "swip_flag"
    fallback_year: int = 2023
    fallback_tons: Decimal = Decimal("1000")
    eaf_keywords: tuple[str, ...] = ("eaf", "arc furnace")
    iron_ore_factor: Decimal = Decimal("1.6")
    coking_coal_factor: Decimal = Decimal("0.8")
    scrap_factor: Decimal = Decimal("1.1")
    typo_factor: float = 2.0
    outage_growth: float = 0.3

    def __post_init__(self) -> None:
        # A float factor would silently promote decimal tonnages to doubles.
        for name in _DECIMAL_FIELDS:
            object.__setattr__(self, name, Decimal(str(getattr(self, name))))
        for name in ("typo_factor", "outage_growth"):
            object.__setattr__(self, name, float(getattr(self, name)))
        if isinstance(self.eaf_keywords, str) or not self.eaf_keywords:
            raise ValueError("eaf_keywords must be a list of at least one keyword")
        object.__setattr__(self, "eaf_keywords", tuple(self.eaf_keywords))
        if not SHEET_YEARS[0] <= self.first_year <= self.last_year <= SHEET_YEARS[-1]:
            raise ValueError(
                f"The horizon must lie within {SHEET_YEARS[0]}-{SHEET_YEARS[-1]}"
            )
        if self.base_year not in self.years:
            raise ValueError("base_year must lie within the horizon")
        if self.fallback_column not in ("swip_flag", "primary_indicator"):
            raise ValueError(
                "fallback_column must be 'swip_flag' or 'primary_indicator'"
            )

    @property
    def years(self) -> range:
        """Every year of the reporting horizon."""
        return range(self.first_year, self.last_year + 1)

    def from_base_year(self) -> Settings:
        """Return a copy whose horizon starts at the base year, so earlier year columns are pruned."""
        return replace(self, first_year=self.base_year)

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object, using defaults for omitted fields."""
        return cls(**json.loads(text, parse_float=Decimal))


DEFAULTS = Settings()
