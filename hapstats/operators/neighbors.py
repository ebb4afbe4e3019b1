"""The nearest other site that measured the same pollutant in the same year.

Sites are points of a sphere in space, sorted into cubes.  A site first looks for others
in its own and the adjoining cubes of a few kilometers.  Only sites that find none near
enough look again, in cubes eight times as wide, until one cube could hold the earth.  A
dense region is thus compared closely within itself, not with the whole country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapstats.functions.materialize import reuse
from hapstats.operators.risk import site_risk

EARTH_KM = 6371.0
#: Widths of the cubes; the last one exceeds the earth's diameter.
CUBES_KM = (4.0, 32.0, 256.0, 2048.0, 16384.0)
#: Distances that agree to this many decimals of a kilometer count as equal.
TIE_DECIMALS = 3
GROUP = ("parameter", "yr")
AXES = ("x", "y", "z")


def site_positions(monitor_sites: DataFrame, samples: DataFrame) -> DataFrame:
    """One position per site: its greatest complete (latitude, longitude) in the site list, or else among its samples.

    Both inputs have aqs_sitecode, latitude and longitude.
    """
    def greatest(rows: DataFrame, listed: bool) -> DataFrame:
        known = rows.where("latitude IS NOT NULL AND longitude IS NOT NULL AND aqs_sitecode IS NOT NULL")
        place = F.struct(F.lit(listed).alias("listed"), "latitude", "longitude")
        return known.groupBy("aqs_sitecode").agg(F.max(place).alias("place"))

    both = greatest(monitor_sites, True).unionByName(greatest(samples, False))
    return both.groupBy("aqs_sitecode").agg(F.max("place").alias("place")).select("aqs_sitecode", "place.latitude", "place.longitude")


def _distance(a: str, b: str) -> Column:
    """Great-circle distance in kilometers (haversine formula)."""
    def half(name: str) -> Column:
        return F.pow(F.sin((F.radians(f"{b}.{name}") - F.radians(f"{a}.{name}")) / 2), 2)

    part = half("latitude") + F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude")) * half("longitude")
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(part)))


def nearest_sites(sites: DataFrame) -> DataFrame:
    """The nearest other site per row of aqs_sitecode, parameter, yr, siteRisk, latitude and longitude.

    Rows without another site of the same pollutant and year, or without a position, are left out.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = reuse(sites.where("latitude IS NOT NULL AND longitude IS NOT NULL").withColumns({
        "x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon), "z": EARTH_KM * F.sin(lat)}))
    key = ["aqs_sitecode", *GROUP]
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    looking, answers = points, []
    for width in CUBES_KM:
        cube = {f"c{a}": F.floor(F.col(a) / width) for a in AXES}
        held = points.withColumns(cube)
        asked = looking.withColumns(cube)
        for a in AXES:
            asked = asked.withColumn("step", F.explode(around)).withColumn(f"c{a}", F.col(f"c{a}") + F.col("step")).drop("step")
        meet = [F.col(f"q.{c}") == F.col(f"p.{c}") for c in (*GROUP, *cube)]
        found = (
            asked.alias("q").join(held.alias("p"), meet).where(F.col("q.aqs_sitecode") != F.col("p.aqs_sitecode"))
            .select(*[F.col(f"q.{c}") for c in key], F.struct(
                F.round(_distance("q", "p"), TIE_DECIMALS).alias("rounded"), F.col("p.aqs_sitecode").alias("site"),
                _distance("q", "p").alias("km"), F.col("p.siteRisk").alias("risk")).alias("near"))
            .groupBy(*key).agg(F.min("near").alias("near"))
        )
        if width != CUBES_KM[-1]:
            # Whatever lies within a cube's width in a straight line has been seen.
            chord = 2 * EARTH_KM * F.sin(F.col("near.km") / (2 * EARTH_KM))
            found = reuse(found.where(chord + 10 ** -TIE_DECIMALS < width))
            looking = looking.join(found, key, "left_anti")
        answers.append(found)
    nearest = answers[0]
    for found in answers[1:]:
        nearest = nearest.unionByName(found)
    return nearest.select(*key, F.col("near.site").alias("nearest_site"), F.col("near.km").alias("distance_km"), F.col("near.risk").alias("nearest_risk"))


def nearest_site_comparison(annual_risk: DataFrame, positions: DataFrame) -> DataFrame:
    """Every site's risk beside that of the nearest other site, per pollutant and year; null where no other site has one."""
    sites = reuse(site_risk(annual_risk).join(positions, "aqs_sitecode", "left"))
    key = ["aqs_sitecode", *GROUP]
    return sites.select(*key, "siteRisk").join(nearest_sites(sites), key, "left").select(
        *key, "siteRisk", "nearest_site", "distance_km", "nearest_risk", (F.col("siteRisk") / F.col("nearest_risk")).alias("ratio"))
