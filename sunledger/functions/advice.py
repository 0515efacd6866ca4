"""Sun-protection advice for a UV level."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit


@dataclass(frozen=True)
class AdviceBand:
    """A UV index range and its advice. Bounds are exclusive by default."""

    low: float
    high: float
    advice: str
    includes_low: bool = False
    includes_high: bool = False

    def holds(self, uv: str) -> str:
        """Return a SQL predicate that is true when ``uv`` is within the band."""
        lower_op = ">=" if self.includes_low else ">"
        upper_op = "<=" if self.includes_high else "<"
        return f"{uv} {lower_op} double('{self.low}') AND {uv} {upper_op} double('{self.high}')"


# The published advice, verbatim. It does not cover exactly 2, 4 and 6, or 8 and above, which is
# the most dangerous range. Pass custom bands to close those gaps.
ADVICE_BANDS = (
    AdviceBand(0, 0, "Safe", includes_low=True, includes_high=True),
    AdviceBand(0, 2, "Wear sunglasses"),
    AdviceBand(2, 4, "Wear sunglasses, cover head and body and use low SPF sunscreen"),
    AdviceBand(
        4, 6, "Cover head and body, use high SPF sunscreen, limit sun from 11am-5am"
    ),
    AdviceBand(
        6, 8, "Cover head and body, use high SPF sunscreen, avoid sun from 11am-5am"
    ),
)
UNKNOWN_ADVICE = "Unknown"
UNKNOWN_BAND = -1

SUNSCREEN_UV_THRESHOLD = 2.0
EXTREME_UV_THRESHOLD = 8.0

# Duration of each advice window, in seconds.
ADVICE_INTERVAL_S = 21

LEVELS_WITHOUT_ADVICE = ("boundary", "8+", "negative", "missing")

# Typical minimal erythema (sunburn) dose in J/m^2, by Fitzpatrick skin type.
BURN_JOULES_BY_SKIN_TYPE = {1: 200, 2: 250, 3: 350, 4: 450, 5: 600, 6: 1000}
FAIR_SKIN_TYPE = 2
# Dose in J/m^2 from one hour at a UV index of 1, which is 25 mW/m^2.
_JOULES_PER_UV_HOUR = 90


def burning_dose(skin_type: int = FAIR_SKIN_TYPE) -> float:
    """Return the dose, in UV-index hours, that burns unprotected skin of the given type (1 to 6)."""
    return BURN_JOULES_BY_SKIN_TYPE[skin_type] / _JOULES_PER_UV_HOUR


def advice_band(mean_uv: str, bands: Sequence[AdviceBand] = ADVICE_BANDS) -> Column:
    """Return the index of the first band that contains ``mean_uv``, or -1 if none does.

    The mean is rounded to nine decimals so that summation order cannot move it across a bound.
    """
    rounded_sql = f"round({mean_uv}, 9)"
    when_clauses = " ".join(
        f"WHEN {band.holds(rounded_sql)} THEN {i}" for i, band in enumerate(bands)
    )
    return expr(f"CASE {when_clauses} ELSE {UNKNOWN_BAND} END")


def advice(
    mean_uv: str,
    bands: Sequence[AdviceBand] = ADVICE_BANDS,
    default: str = UNKNOWN_ADVICE,
) -> Column:
    """Return the advice for a mean UV index, or ``default`` if it is null or outside all bands."""
    advice_array = lit([default, *(band.advice for band in bands)])
    return get(advice_array, advice_band(mean_uv, bands) - UNKNOWN_BAND)


def uv_level(uv: str) -> Column:
    """Return the band label for a single reading, or the reason it matches no band."""
    when_clauses = " ".join(
        f"WHEN {band.holds(uv)} THEN '{band.low}-{band.high}'"
        for band in ADVICE_BANDS[1:]
    )
    return expr(f"""CASE WHEN {uv} IS NULL THEN 'missing'
                 WHEN {uv} = 0 THEN 'zero'
                 {when_clauses}
                 WHEN {uv} < 0 THEN 'negative'
                 WHEN {uv} >= {EXTREME_UV_THRESHOLD}D THEN '8+'
                 ELSE 'boundary' END""")
