"""Bands and labels for temperature, wind and precipitation."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


@dataclass(frozen=True)
class Bands:
    """Labels for consecutive ranges: ascending ``(upper bound, label)`` pairs, plus a label for the top band."""

    below: tuple[tuple[float, str], ...]
    top: str

    @property
    def labels(self) -> tuple[str, ...]:
        return (*(label for _, label in self.below), self.top)

    def label(self, value: Column, if_null: str | None = None) -> Column:
        """Return a value's band label. Upper bounds are exclusive; null maps to ``if_null`` (default: the top band)."""
        case_expr = when(value.isNull(), if_null or self.top)
        for upper_bound, label in self.below:
            case_expr = case_expr.when(value < upper_bound, label)
        return case_expr.otherwise(self.top)


# Temperature bands are in degrees Fahrenheit and wind bands in miles per hour.
TEMPERATURE_BANDS = Bands(
    ((32, "freezing"), (55, "cold"), (70, "mild"), (85, "warm")), "hot"
)
WIND_BANDS = Bands(
    ((5, "calm"), (15, "light"), (25, "moderate"), (40, "strong")), "storm"
)
PRECIP_TYPES = ("none", "rain", "snow", "rain_and_snow")


def precip_type(rain: Column, snow: Column) -> Column:
    """Classify precipitation as one of ``PRECIP_TYPES``, treating null amounts as zero."""
    has_rain, has_snow = rain > 0, snow > 0
    return (
        when(has_rain & has_snow, "rain_and_snow")
        .when(has_rain, "rain")
        .when(has_snow, "snow")
        .otherwise("none")
    )


def is_wet(rain: Column, snow: Column) -> Column:
    """Return whether there is any rain or snow. The result is never null."""
    return coalesce((rain > 0) | (snow > 0), lit(False))
