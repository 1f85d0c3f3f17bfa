"""Köppen-Geiger climate zones from monthly temperature and precipitation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREEZING = 273.15
#: The warmer half of the year is one of these; the other one is the winter.
HALVES = ((4, 5, 6, 7, 8, 9), (10, 11, 12, 1, 2, 3))
#: Days of the calendar months in an average year.
DAYS = (31, 28.25, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def _zone(t: list[Column], p: list[Column]) -> dict[str, Column]:
    """Steps from twelve temperatures (°C) and precipitation sums (mm) to the zone, in order, each a column of its own."""
    mean = lambda values: sum(values[1:], values[0]) / len(values)
    total = lambda values: sum(values[1:], values[0])
    of = lambda values, half: [values[m - 1] for m in half]
    north_is_warm = mean(of(t, HALVES[0])) >= mean(of(t, HALVES[1]))
    halves = lambda take: (F.when(north_is_warm, take(of(p, HALVES[0]))).otherwise(take(of(p, HALVES[1]))),
                           F.when(north_is_warm, take(of(p, HALVES[1]))).otherwise(take(of(p, HALVES[0]))))
    least, most = lambda v: F.least(*v), lambda v: F.greatest(*v)
    c = F.col
    numbers = {"mean": mean(t), "cold": least(t), "hot": most(t), "mild": total([(v >= 10).cast("int") for v in t]),
               "rain": total(p), "driest": least(p)}
    for name, take in (("sum", total), ("dry", least), ("wet", most)):
        numbers[f"summer_{name}"], numbers[f"winter_{name}"] = halves(take)
    need = 20 * c("mean") + F.when(c("summer_sum") >= 0.7 * c("rain"), 280).when(c("winter_sum") >= 0.7 * c("rain"), 0).otherwise(140)
    dry_summer = (c("summer_dry") < 40) & (c("summer_dry") < c("winter_wet") / 3) & (c("winter_sum") > c("summer_sum"))
    dry_winter = (c("winter_dry") < c("summer_wet") / 10) & (c("winter_sum") <= c("summer_sum"))
    season = F.when(dry_summer, "s").when(dry_winter, "w").otherwise("f")
    warmth = F.when(c("hot") >= 22, "a").when(c("mild") >= 4, "b").when(c("cold") < -38, "d").otherwise("c")
    zone = (F.when(c("hot") < 10, F.when(c("hot") >= 0, "ET").otherwise("EF"))
            .when(c("rain") < c("need"), F.concat(F.when(c("rain") < c("need") / 2, "BW").otherwise("BS"),
                                                  F.when(c("mean") >= 18, "h").otherwise("k")))
            .when(c("cold") >= 18, F.when(c("driest") >= 60, "Af").when(c("driest") >= 100 - c("rain") / 25, "Am").otherwise("Aw"))
            .otherwise(F.concat(F.when(c("cold") > 0, "C").otherwise("D"), season, warmth)))
    return numbers | {"need": need, "zone": zone}


def climate_zones(resolved: DataFrame, years: tuple[int, int], later_years: tuple[int, int]) -> DataFrame:
    """(latitude, longitude, zone, later_zone, changed) of every cell, in two half-open spans of years.

    ``resolved`` has ``t2m`` in kelvins and ``tp`` in metres a day, as monthly means.
    Zones are named by letters, as in ``Cfb``:

    * E: no month reaches 10 °C; T if one reaches 0 °C, else F.
    * B: less rain in mm than 20 times the mean temperature, plus 280 if 70% falls in
      summer, 0 if 70% falls in winter, else 140; W below half of that, else S; h from a
      mean of 18 °C on, else k.
    * A: every month has 18 °C or more; f if each has 60 mm, m if each has 100 mm less
      1/25 of the year's rain, else w.
    * C and D: the coldest month is above 0 °C, or not. s: the driest month of summer has
      under 40 mm and a third of winter's wettest, and winter has more rain; w: the driest
      month of winter has under a tenth of summer's wettest, and winter has no more rain;
      else f. a: a month of 22 °C; b: four months of 10 °C; d: a month below -38 °C; else c.

    Summer is the warmer half of the year, April to September or the rest. A span in
    which a calendar month has no temperature or no precipitation gives a null zone,
    and ``changed`` is null with it. One aggregate per cell holds all means.
    """
    def monthly(span: tuple[int, int], name: str) -> list[Column]:
        within = (F.year("date") >= span[0]) & (F.year("date") < span[1])
        means = lambda v: [F.avg(F.when(within & (F.month("date") == m), F.col(v))) for m in range(1, 13)]
        return [F.array(*means("t2m")).alias(f"t_{name}"), F.array(*means("tp")).alias(f"p_{name}")]

    cells = resolved.groupBy("latitude", "longitude").agg(*monthly(years, "zone"), *monthly(later_years, "later_zone"))
    spans = cells.select("latitude", "longitude", F.inline(F.array(*(
        F.struct(F.lit(name).alias("span"), F.col(f"t_{name}").alias("t"), F.col(f"p_{name}").alias("p")) for name in ("zone", "later_zone")))))
    known = ~F.exists(F.concat("t", "p"), lambda v: v.isNull())
    steps = _zone([F.col("t")[m] - FREEZING for m in range(12)], [F.col("p")[m] * (1000 * DAYS[m]) for m in range(12)])
    need, zone = steps.pop("need"), steps.pop("zone")
    named = (spans.withColumns(steps).withColumn("need", need)
             .select("latitude", "longitude", "span", F.when(known, zone).alias("zone")))
    pick = lambda span: F.max(F.when(F.col("span") == span, F.col("zone"))).alias(span)
    return (named.groupBy("latitude", "longitude").agg(pick("zone"), pick("later_zone"))
            .withColumn("changed", F.col("zone") != F.col("later_zone")))
