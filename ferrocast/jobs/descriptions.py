"""Column descriptions for the output tables, stored as column comments."""

from ferrocast.columns import BOF, COKING_COAL, EAF, IRON_ORE, SCRAP, TONS
from ferrocast.plans.dashboard import CHANGE, GROWTH

COLUMN_DESCRIPTIONS = {
    "country": "The country, as the inputs spell it",
    "region": "The country's reporting region, or 'Other'",
    "year": "Calendar year",
    "indicator": "What the series measures",
    "sector": "The industry that the series covers",
    "nace_code": "That industry's NACE classification code",
    "source": "Who publishes the series",
    "contact_email": "The publisher's address",
    "value": "The indicator's level in that year",
    "indicator_used": "The indicator that drives the country's model",
    "corr": "Correlation of that indicator with steel output",
    "slope": "Thousands of tonnes per unit of the indicator",
    "intercept": "Thousands of tonnes when the indicator is zero",
    "cagr": "Stated compound annual growth, as a fraction",
    "primary_indicator": "'OE_INDICATOR' if the correlation is strong enough to model, else 'SWIP'",
    "swip_flag": "'SWIP' if analysts asked for the fallback",
    "eaf_ratio_pct": "Percent of steel made in electric arc furnaces",
    "eaf_ratio": "Fraction of steel made in electric arc furnaces",
    "method": "How the figure was obtained",
    "forecast_method": "'manual_override', 'modeled' or 'swip_fallback'",
    TONS: "Crude steel output, thousands of tonnes",
    BOF: "Output of basic oxygen furnaces, thousands of tonnes",
    EAF: "Output of electric arc furnaces, thousands of tonnes",
    "total_crude_steel_thousands_tons": "Output of both furnace types, thousands of tonnes",
    IRON_ORE: "Iron ore consumed, thousands of tonnes",
    COKING_COAL: "Coking coal consumed, thousands of tonnes",
    SCRAP: "Scrap consumed, thousands of tonnes",
    CHANGE: "Crude steel minus that of the country's previous row, thousands of tonnes",
    GROWTH: "That change as a fraction of the previous tonnage, if it is positive",
}
