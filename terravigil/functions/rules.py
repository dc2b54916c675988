"""Domain rules as column expressions: thresholds, ladders and labels.

Labels are output values and are kept exactly as the lake's consumers expect
them, accents and arrows included.  In every ladder the first matching rung
wins and a null input falls through to the final label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closed validity ranges of raw weather measures: (low, high) per column.
WEATHER_RANGES = {
    "max_temp": (-50.0, 60.0),
    "min_temp": (-50.0, 60.0),
    "precipitation": (0.0, 1000.0),
    "snow": (0.0, 500.0),
    "avg_wind_speed": (0.0, 200.0),
}

# Closed validity ranges of earthquake records.
QUAKE_RANGES = {
    "magnitude": (0.0, 10.0),
    "depth": (0.0, 1000.0),
    "latitude": (-90.0, 90.0),
    "longitude": (-180.0, 180.0),
}

# Region boxes, checked in order: name, (lat low, lat high), (lon low, lon high).
REGION_BOXES = (
    ("USA_West", (30.0, 50.0), (-130.0, -60.0)),
    ("Alaska", (50.0, 70.0), (-180.0, -130.0)),
    ("Hawaii", (18.0, 30.0), (-160.0, -154.0)),
)
REGION_OTHER = "Autre"

# Six right-closed magnitude classes of the dashboards: label, (low, high].
FINE_INTENSITY_CLASSES = (
    ("Très Faible", 0.0, 3.0),
    ("Faible", 3.0, 4.0),
    ("Léger", 4.0, 5.0),
    ("Modéré", 5.0, 6.0),
    ("Fort", 6.0, 7.0),
    ("Majeur", 7.0, 10.0),
)

# English weekday names, Monday first.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                 "Saturday", "Sunday")

STABLE = "→ Stable"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quake_intensity(mag: Column | str) -> Column:
    """Four-level intensity of the cleaning job: <4, <6, <7, else."""
    m = _col(mag)
    return (F.when(m < 4, "Faible").when(m < 6, "Modéré")
            .when(m < 7, "Fort").otherwise("Majeur"))


def quake_intensity_fine(mag: Column | str) -> Column:
    """Six right-closed classes; values outside (0, 10] get null."""
    m = _col(mag)
    expr = None
    for label, low, high in FINE_INTENSITY_CLASSES:
        cond = (m > low) & (m <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def severity_from_magnitude(mag: Column | str) -> Column:
    """1..5 severity scale used when a catalogue carries none."""
    m = _col(mag)
    return (F.when(m < 4, 1).when(m < 5, 2).when(m < 6, 3)
            .when(m < 7, 4).otherwise(5)).cast("int")


def precipitation_category(total: Column | str) -> Column:
    c = _col(total)
    return (F.when(c == 0, "Sec").when(c < 5, "Léger")
            .when(c < 20, "Modéré").otherwise("Fort"))


def activity_level(count: Column | str) -> Column:
    c = _col(count)
    return (F.when(c == 0, "Calme").when(c < 5, "Faible")
            .when(c < 10, "Modéré").otherwise("Élevé"))


def assign_region(lat: Column | str = "latitude", lon: Column | str = "longitude",
                  boxes: Sequence = REGION_BOXES, other: str = REGION_OTHER) -> Column:
    """First closed box containing the point, else ``other``."""
    la, lo = _col(lat), _col(lon)
    expr = None
    for name, (lat_lo, lat_hi), (lon_lo, lon_hi) in boxes:
        cond = la.between(lat_lo, lat_hi) & lo.between(lon_lo, lon_hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(other)


def weather_seismic_label(count: Column | str = "earthquake_count",
                          mean_temp: Column | str = "avg_temp_all_stations",
                          max_temp: Column | str = "max_temp_day",
                          min_temp: Column | str = "min_temp_day") -> Column:
    n, t = _col(count), _col(mean_temp)
    spread = _col(max_temp) - _col(min_temp)
    return (F.when((n > 5) & (t > 25), "Possible")
            .when((n > 0) & (spread > 15), "À étudier")
            .otherwise("Non détectée"))


def direction_trend(cur: Column | str, prev: Column | str) -> Column:
    c, p = _col(cur), _col(prev)
    return F.when(c > p, "↑ Hausse").when(c < p, "↓ Baisse").otherwise(STABLE)


def ratio_trend(cur: Column | str, prev: Column | str) -> Column:
    c, p = _col(cur), _col(prev)
    return (F.when(c > p * 1.5, "↑ Forte hausse").when(c > p, "↑ Hausse")
            .when(c < p * 0.5, "↓ Forte baisse").when(c < p, "↓ Baisse")
            .otherwise(STABLE))


def delta_trend(cur: Column | str, prev: Column | str, step: float = 0.5) -> Column:
    c, p = _col(cur), _col(prev)
    return (F.when(c > p + step, "↑ Hausse significative")
            .when(c > p, "↑ Légère hausse")
            .when(c < p - step, "↓ Baisse significative")
            .when(c < p, "↓ Légère baisse")
            .otherwise(STABLE))


def latitude_band(lat: Column | str = "latitude", width: int = 5) -> Column:
    """``floor(lat / width) * width`` as int, so -0.1 falls in band -5; a
    null or NaN latitude has no band."""
    la = _col(lat)
    return F.when(~F.isnan(la), (F.floor(la / width) * width).cast("int"))


def decade(year: Column | str = "year") -> Column:
    y = _col(year)
    return (y - y % 10).cast("int")
