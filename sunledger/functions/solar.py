"""Solar position and the clear-sky UV index, which is used as a baseline for the models."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

DAYS_PER_YEAR = 365.25

# UV index = 12.5 * cos(zenith angle)^2.42 for typical ozone (Madronich, "Analytic formula for
# the clear-sky UV index", 2007).
_OVERHEAD_UV = 12.5
_UV_EXPONENT = 2.42
_AXIAL_TILT_DEG = 23.44
# Perihelion is on 3 January, when solar irradiance exceeds the annual mean by this fraction.
_NEAREST_DAY, _NEAREST_GAIN = 3, 0.0334


def sun_height(lat: str, day_of_year: str, solar_hour: str = "12") -> Column:
    """Return the cosine of the solar zenith angle: 1 overhead, and 0 below the horizon."""
    declination = f"radians(-{_AXIAL_TILT_DEG}D * cos(2 * pi() * ({day_of_year} + 10) / {DAYS_PER_YEAR}D))"
    cos_zenith = f"""sin(radians({lat})) * sin({declination})
        + cos(radians({lat})) * cos({declination}) * cos(radians(15 * ({solar_hour} - 12)))"""
    return expr(f"greatest({cos_zenith}, 0)")


def relative_irradiance(day_of_year: str) -> Column:
    """Return solar irradiance at that day's Earth-sun distance, relative to the annual mean."""
    orbital_angle = f"2 * pi() * ({day_of_year} - {_NEAREST_DAY}) / {DAYS_PER_YEAR}D"
    return expr(f"1 + {_NEAREST_GAIN}D * cos({orbital_angle})")


def uv_at_sun_height(cos_zenith):
    """Return the clear-sky UV index for a :func:`sun_height`, given as a column or NumPy array."""
    return _OVERHEAD_UV * cos_zenith**_UV_EXPONENT


def clear_sky_uv(lat: str, day_of_year: str, solar_hour: str = "12") -> Column:
    """Return the clear-sky UV index, at solar noon by default. It is 0 while the sun is down."""
    return uv_at_sun_height(sun_height(lat, day_of_year, solar_hour))
