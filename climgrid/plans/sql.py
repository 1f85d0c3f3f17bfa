"""Reference SQL (DuckDB dialect) shared by the query statements of the plans.

Each statement reads the input tables as views under their own names.
"""

from __future__ import annotations


def latest_usable(column: str) -> str:
    """Aggregate picking the usable value of the latest-landed row."""
    return (f"arg_max({column}, struct_pack(l := landed_at, s := source_file)) "
            f"FILTER (WHERE {column} IS NOT NULL AND NOT isnan({column}) AND abs({column}) < 1e30) "
            f"AS {column}")


# The resolved surface table: per cell and month, each variable's latest usable value.
RESOLVED_SURFACE_SQL = (
    "SELECT latitude, longitude, CAST(date_trunc('month', time) AS DATE) AS date, "
    + ", ".join(latest_usable(v) for v in ("u10", "v10", "d2m", "t2m", "msl", "sst", "sp", "tp"))
    + " FROM surface_landed GROUP BY 1, 2, 3")

# The resolved pressure table: per level, cell and month, each variable's latest usable value.
RESOLVED_PRESSURE_SQL = (
    "SELECT level, latitude, longitude, CAST(date_trunc('month', time) AS DATE) AS date, "
    + ", ".join(latest_usable(v) for v in ("u", "v", "t", "z", "o3"))
    + " FROM pressure_landed GROUP BY 1, 2, 3, 4")

# The resolved zonal-mean table: plain means over longitude of the resolved pressure table.
RESOLVED_ZONAL_SQL = (
    "SELECT level, latitude, date, avg(u) AS u, avg(v) AS v, avg(t) AS t, avg(z) AS z, "
    "avg(o3) AS o3 FROM (" + RESOLVED_PRESSURE_SQL + ") GROUP BY 1, 2, 3")

# Wrapped longitude in SQL.
WRAPPED_LONGITUDE_SQL = "CASE WHEN longitude >= 180 THEN longitude - 360 ELSE longitude END"


def with_surface(body: str) -> str:
    """Prefix a statement with the resolved surface table as CTE ``surface``."""
    return f"WITH surface AS ({RESOLVED_SURFACE_SQL}) {body}"


def with_zonal(body: str) -> str:
    """Prefix a statement with the resolved zonal-mean table as CTE ``zonal``."""
    return f"WITH zonal AS ({RESOLVED_ZONAL_SQL}) {body}"
