"""Selections of the resolved tables: one variable, a box, a month of years, a request."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.functions.grid import PRESSURE_VARIABLES, SURFACE_VARIABLES
from climgrid.operators.anomaly import in_years


def select_variable(resolved: DataFrame, variable: str) -> DataFrame:
    """Date, coordinates and one variable (as ``value``) of every resolved row."""
    return resolved.select("date", "latitude", "longitude", F.col(variable).alias("value"))


def _between(col: str, bounds) -> F.Column:
    lo, hi = bounds
    return (F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(hi))


def subset_landed_box(landed: DataFrame, latitudes, longitudes, dates) -> DataFrame:
    """Restrict landed rows to a box before resolving; every test reaches the scan.

    The date test becomes a ``time`` range covering whole months, so resolving
    the restricted rows gives exactly the box of the resolved table.
    """
    d0, d1 = dates
    first = dt.date(d0.year, d0.month, 1)
    if d0 != first:
        first = dt.date(d0.year + (d0.month == 12), d0.month % 12 + 1, 1)
    after = dt.date(d1.year + (d1.month == 12), d1.month % 12 + 1, 1)
    return landed.where(_between("latitude", latitudes) & _between("longitude", longitudes)
                        & (F.col("time") >= F.lit(first.isoformat()).cast("timestamp_ntz"))
                        & (F.col("time") < F.lit(after.isoformat()).cast("timestamp_ntz")))


def subset_box(resolved: DataFrame, variable: str, latitudes, longitudes, dates) -> DataFrame:
    """One variable inside a latitude, longitude and date box, both ends included."""
    box = _between("latitude", latitudes) & _between("longitude", longitudes) & (
        (F.col("date") >= F.lit(dates[0]).cast("date")) & (F.col("date") <= F.lit(dates[1]).cast("date")))
    return select_variable(resolved.where(box), variable)


def select_month_years(resolved: DataFrame, variable: str, month: int, years) -> DataFrame:
    """Calendar ``month`` of one variable from each year in ``[y1, y2)``."""
    keep = (F.month("date") == F.lit(int(month))) & in_years(F.year("date"), years)
    return select_variable(resolved.where(keep), variable)


def subset_request(surface: DataFrame | None, pressure: DataFrame | None, variables: Sequence[str],
                   levels: Sequence[float], years: Sequence[int], months: Sequence[int]) -> DataFrame:
    """Select by lists of variables, levels, years and months into one long table.

    Surface rows carry a NULL level and ignore the level list. Names match
    exactly; unknown names and empty lists select nothing.
    """
    years = [int(y) for y in years]
    months = [int(m) for m in months]
    when = F.year("date").isin(years) & F.month("date").isin(months)
    parts = []
    surf_vars = [v for v in SURFACE_VARIABLES if v in variables]
    if surface is not None and surf_vars and years and months:
        rows = surface.where(when)
        parts.append(rows.select(
            F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value"))
                               for v in surf_vars])),
            F.lit(None).cast("double").alias("level"), "latitude", "longitude", "date"))
    pres_vars = [v for v in PRESSURE_VARIABLES if v in variables]
    if pressure is not None and pres_vars and years and months and levels:
        rows = pressure.where(when & F.col("level").isin([float(x) for x in levels]))
        parts.append(rows.select(
            F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value"))
                               for v in pres_vars])),
            "level", "latitude", "longitude", "date"))
    cols = ["variable", "level", "latitude", "longitude", "date", "value"]
    if not parts:
        spark = (surface if surface is not None else pressure).sparkSession
        return spark.createDataFrame([], "variable string, level double, latitude double, "
                                         "longitude double, date date, value double")
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out


def great_circle(lat1, lon1, lat2, lon2) -> F.Column:
    """Central angle between two points (haversine), in radians."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _nearness(latitude: float, longitude: float) -> F.Column:
    """Orders cells by their distance to a point, then by falling latitude and rising longitude."""
    d = great_circle(F.lit(float(latitude)), F.lit(float(longitude)), F.col("latitude"), F.col("longitude"))
    here = (F.col("latitude") == float(latitude)) & (F.col("longitude") == float(longitude))
    return F.struct((~here).alias("elsewhere"), F.round(d, 12).alias("d"), (-F.col("latitude")).alias("nlat"), F.col("longitude").alias("lon"))


def nearest_cells(rows: DataFrame, points: Sequence[tuple[float, float]]) -> list[tuple[float, float]]:
    """For each point the nearest of the rows' cells; ties go to the larger latitude, then smaller longitude.

    Distances that differ by less than a billionth of a degree or so count as
    equal. Without rows the cells are NaN.

    Only the distinct cells are compared, and ``min_by`` reduces them map-side,
    so a single row (the winners) reaches the driver.
    """
    cells = rows.select("latitude", "longitude").distinct()
    nearest = [F.min_by(F.struct("latitude", "longitude"), _nearness(*point)) for point in points]
    found = cells.agg(F.array(*nearest)).first()[0]
    return [(math.nan, math.nan) if cell is None else (cell["latitude"], cell["longitude"]) for cell in found]
