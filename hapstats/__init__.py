"""hapstats: air-toxics monitoring analytics on Spark DataFrames.

Raw lab samples of hazardous air pollutants are deduplicated, aggregated to
daily, quarterly and annual means under completeness rules, converted to
micrograms per cubic meter, weighted with toxicity factors into cancer risk and
hazard quotients, and reshaped into site, trend and national statistics tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
