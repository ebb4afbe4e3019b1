"""Fixed values of the monitoring domain: durations, units, overrides, names.

Texts are compared exactly (case and spaces matter), as the agency files spell them.
"""

from __future__ import annotations

# Sample durations averaged to daily values, with the completeness rule of a day:
# (least, greatest) number of samples in the day; None = no upper bound.
SUBDAILY_RULES = {
    "1 HOUR": (18, None),
    "3 HOURS": (6, None),
    "8 HOUR": (3, 3),
    "12 HOUR": (2, 2),
    "15 MINUTE": (72, None),
}

# Duration passed through as one daily value per sample.
DAILY_DURATION = "24 HOUR"

# All durations that reach the daily table; others (composite, 4 h, 6 h) are left out.
SUPPORTED_DURATIONS = (DAILY_DURATION, *SUBDAILY_RULES)

# Units converted to micrograms per cubic meter.
UG_UNITS = ("Micrograms/cubic meter (25 C)", "Micrograms/cubic meter (LC)")
NG_UNIT = "Nanograms/cubic meter (25 C)"
PPBC_UNIT = "Parts per billion Carbon"
CONVERTED_UNITS = (*UG_UNITS, NG_UNIT, PPBC_UNIT)

# Molar volume of an ideal gas at 25 C and 1 atm, litres per mole (ppb -> ug/m3).
MOLAR_VOLUME_25C = 24.46

# Toxicity overrides by parameter code: (cancer unit risk per ug/m3, reference conc. ug/m3).
# Chromium species assume a 1.5% hexavalent share; the two 1,3-dichloropropene isomers
# take the factors of the mixture.
TOXICITY_OVERRIDES = {
    "88112": (0.00018, 0.0015),
    "82112": (0.00018, 0.0015),
    "12112": (0.00018, 0.0015),
    "43830": (0.000004, 20.0),
    "43831": (0.000004, 20.0),
}

# Twelve risk-driver pollutants that mark a "risk species site", verbatim
# (including the unbalanced parenthesis of one chromium name).
RISK_SPECIES = (
    "Formaldehyde",
    "1,3-Butadiene",
    "Acetaldehyde",
    "Benzene",
    "Carbon tetrachloride",
    "Arsenic PM2.5 LC",
    "Arsenic PM10 STP",
    "Ethylbenzene",
    "Chromium VI (TSP) LC)",
    "Chromium VI (TSP) STP",
    "Chromium PM2.5 LC",
    "Chromium PM10 STP",
)
MIN_RISK_SPECIES = 5

# Site categories in presentation order.
SITE_CATEGORIES = ("Trend and Risk site", "5+ year trend site", "Risk species site", "Other")

# Event treatments kept from annual summary files, verbatim (the first is misspelled
# in the accepted list, so correctly spelled rows do not match it).
ACCEPTED_EVENT_TYPES = ("Events Inclucded", "No Events")

# Completeness of aggregates: a quarter needs this many days, a year more than 3 quarters.
MIN_DAYS_PER_QUARTER = 6
MIN_QUARTERS_PER_YEAR = 4

# Trend series: more than 4 complete years spanning more than 4 years.
MIN_TREND_YEARS = 5

# Dashboard defaults and chart ranges.
DEFAULT_YEAR = 2019
DEFAULT_POLLUTANT = "Benzene"
DEFAULT_METHODS = ("150", "176")
DEFAULT_SPECIES = ("Benzene", "Formaldehyde", "1,3-Butadiene")
TREND_YEAR_RANGE = (2000, 2020)
RANKING_RISK_RANGE = (0.008, 3500.0)
PAGE_SIZE = 10
TOP_SITES = 5
