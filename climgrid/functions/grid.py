"""Column expressions for gridded climate values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight single-level variables, in the column order of the surface table.
SURFACE_VARIABLES = ("u10", "v10", "d2m", "t2m", "msl", "sst", "sp", "tp")
# The five pressure-level variables, in the column order of the pressure table.
PRESSURE_VARIABLES = ("u", "v", "t", "z", "o3")

# Values of this magnitude or more are unapplied fill values, not data.
FILL_MAGNITUDE = 1e30
# First year of the record; month positions count from its January.
EPOCH_YEAR = 1979
# Precipitation is stored in metres and shown in millimetres.
PRECIP_VARIABLE = "tp"
PRECIP_FACTOR = 1000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c) -> Column:
    """True when a measure holds data: not NULL, not NaN, magnitude below 1e30."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(FILL_MAGNITUDE))


def usable_or_null(c) -> Column:
    """The measure itself when usable, else NULL (NaN and fill values become NULL)."""
    return F.when(usable(c), _col(c))


def date_of(ts) -> Column:
    """First day of the month holding a timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def wrap_longitude(lon) -> Column:
    """Map [0, 360) to [-180, 180); 180 itself becomes -180."""
    lon = _col(lon)
    return F.when(lon >= 180, lon - 360).otherwise(lon)


def display_units(variable, value) -> Column:
    """Precipitation in millimetres (x 1000); every other variable unchanged.

    ``variable`` may be a Python string (decided while planning) or a Column.
    """
    value = _col(value)
    if isinstance(variable, str):
        return value * PRECIP_FACTOR if variable == PRECIP_VARIABLE else value
    return F.when(variable == F.lit(PRECIP_VARIABLE), value * PRECIP_FACTOR).otherwise(value)


def month_index(date, epoch: int = EPOCH_YEAR) -> Column:
    """Zero-based month position: 12 * (year - epoch) + month - 1."""
    date = _col(date)
    return (F.lit(12) * (F.year(date) - F.lit(epoch)) + F.month(date) - F.lit(1)).cast("int")


def index_to_month(idx, epoch: int = EPOCH_YEAR) -> Column:
    """Inverse of ``month_index``: the first day of the month at a position."""
    return F.add_months(F.make_date(F.lit(epoch), F.lit(1), F.lit(1)), _col(idx).cast("int"))


def unpack(raw, scale, offset, fill) -> Column:
    """Packed integer to physical value, ``raw * scale + offset``; the fill value is NULL."""
    raw, scale, offset, fill = (_col(x) for x in (raw, scale, offset, fill))
    return F.when(raw != fill, raw.cast("double") * scale + offset)


def contour_band(value, limit, interval) -> Column:
    """Display band of a value among the levels from -limit to +limit.

    0 below -limit, 2 * limit / interval + 1 from +limit up, else
    floor((value + limit) / interval) + 1; NULL stays NULL.
    """
    value, limit, interval = (_col(x) if not isinstance(x, (int, float)) else F.lit(float(x))
                              for x in (value, limit, interval))
    top = F.round(F.lit(2.0) * limit / interval).cast("int") + F.lit(1)
    return (F.when(value.isNull(), F.lit(None).cast("int"))
            .when(value < -limit, F.lit(0))
            .when(value >= limit, top)
            .otherwise(F.floor((value + limit) / interval).cast("int") + F.lit(1)))
