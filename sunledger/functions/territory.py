"""Built-in lookup from a sensor's coordinates to its state or territory."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

# Territory, latitude and longitude of the seven main monitoring sites.
SITES = (
    ("New South Wales", -34.04, 151.1),
    ("South Australia", -34.92, 138.62),
    ("Victoria", -37.73, 145.1),
    ("Queensland", -27.45, 153.03),
    ("Western Australia", -31.92, 115.96),
    ("Tasmania", -42.99, 147.29),
    ("Australian Capital Territory", -35.31, 149.2),
)
DEFAULT_TERRITORY = "Northern Territory"


def lookup_territory(
    lat: str,
    lon: str,
    sites: Sequence[tuple[str, float, float]] = SITES,
    default: str | None = DEFAULT_TERRITORY,
) -> Column:
    """Return the territory of the site that exactly matches the coordinates, which must be numeric.

    Unmatched or null coordinates map to ``default``. Pass ``None`` to surface them as nulls.
    """
    matches = [
        when(expr(f"{lat} = {site_lat!r}D AND {lon} = {site_lon!r}D"), territory)
        for territory, site_lat, site_lon in sites
    ]
    return coalesce(*matches, lit(default).cast("string"))
