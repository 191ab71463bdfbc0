"""Column names, keys, types and labels shared across tables."""

# Tonnages (in thousands of tonnes), indicator values and coefficients.
AMOUNT_TYPE = "decimal(18,6)"
# Shares and rates, where 1 means 100%.
FRACTION_TYPE = "decimal(18,8)"
# Fractions in [0, 1]; the precision is low enough for multiplication to stay exact.
UNIT_FRACTION_TYPE = "decimal(9,8)"
# Sums and differences of amounts.
TOTAL_TYPE = "decimal(28,6)"

TONS = "crude_steel_tons_thousands"
BOF = "bof_production"
EAF = "eaf_production"
IRON_ORE = "iron_ore_demand_thousands_tons"
COKING_COAL = "coking_coal_demand_thousands_tons"
SCRAP = "scrap_demand_thousands_tons"

MATERIAL_COLUMNS = {"iron_ore": IRON_ORE, "coking_coal": COKING_COAL, "scrap": SCRAP}
DEMAND_COLUMNS = tuple(MATERIAL_COLUMNS.values())

COUNTRY_YEAR = ("country", "year")
MODEL_KEY = ("country", "indicator")
SERIES_KEY = ("country", "indicator", "sector")
# Series key in the raw sheet and releases, before label cleaning.
RAW_SERIES_KEY = ("location", "indicator", "sector")

# Forecast route selected by a country's parameters: its indicator model or the fallback index.
MODEL_ROUTE = "OE_INDICATOR"
FALLBACK_ROUTE = "SWIP"

# Sources of the final forecast, in order of precedence.
OVERRIDE = "manual_override"
MODELED = "modeled"
FALLBACK = "swip_fallback"

OTHER_REGION = "Other"
