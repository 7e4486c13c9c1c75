"""Business parameters for a market study."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field


@dataclass(frozen=True)
class Settings:
    """Immutable configuration for a run.

    Lists that analysts edit from quarter to quarter (packs, cities, segments, factors, price overrides) are stored
    in the ``market_rules`` input table instead.
    """

    # Delivery scope. ``extra_packs`` are included in the market even though no rule lists them.
    market: str = "CA"
    channel: str = "CHC"
    extra_packs: Sequence[str] = ()

    # The target-year quarters to estimate, and the fully reported base year they are compared with.
    base_year: int = 2018
    target_year: int = 2020
    quarters: Sequence[int] = (1, 2)

    # Ingestion. Deduplication removes resent uploads, but also collapses separate purchases with identical values.
    capital: str = "岚京"
    city_feed_province: str = "岭泽"
    city_feed_city: str = "榕湾"
    drop_repeated_lines: bool = True

    # Imputation. Growth above the trim quantile is replaced by the mean growth between the central quantiles.
    imputed_city: str = "澜浦"
    neighbours: int = 3
    plausible_growth: Sequence[float] = (0.1, 10.0)
    growth_cap: float = 3.0
    central_quantiles: Sequence[float] = (0.25, 0.75)
    trim_quantile: float = 0.9

    # Projection: cities segmented by district, each mapped to the default segment for its unlisted districts.
    split_cities: Mapping[str, int] = field(
        default_factory=lambda: {"澜浦": 1, "榕湾": 6}
    )
    fallback_segment: int = 1

    # Delivery: city -> multiplier; city -> local product name -> multiplier; local name substring -> owner.
    non_panel_multipliers: Mapping[str, float] = field(
        default_factory=lambda: {"澜浦": 0.5}
    )
    product_multipliers: Mapping[str, Mapping[str, float]] = field(
        default_factory=lambda: {"潮屿": {"骨澄 D500": 1.5}}
    )
    renamed_owners: Mapping[str, str] = field(
        default_factory=lambda: {"骨澄": "ORVELAN"}
    )
    excluded_products: Sequence[str] = ("KELVO MIRAD",)

    # Review: the last quarter in the review tables, such as "2020Q3". Defaults to the last target quarter.
    last_reviewed_quarter: str | None = None

    def __post_init__(self) -> None:
        if self.base_year >= self.target_year:
            raise ValueError("base_year must lie before target_year")
        quarters = list(self.quarters)
        if not quarters or quarters != [
            q for q in (1, 2, 3, 4) if quarters[0] <= q <= quarters[-1]
        ]:
            raise ValueError("quarters must be consecutive numbers between 1 and 4")
        if self.neighbours < 1:
            raise ValueError("neighbours must be at least 1")
        if self.last_reviewed_quarter and not re.fullmatch(
            "[0-9]{4}Q[1-4]", self.last_reviewed_quarter
        ):
            raise ValueError("last_reviewed_quarter must be a label such as 2020Q3")

    @property
    def base_quarters(self) -> list[str]:
        return [f"{self.base_year}Q{quarter}" for quarter in self.quarters]

    @property
    def target_quarters(self) -> list[str]:
        return [f"{self.target_year}Q{quarter}" for quarter in self.quarters]

    @property
    def target_months(self) -> list[str]:
        months = range(3 * self.quarters[0] - 2, 3 * self.quarters[-1] + 1)
        return [f"{self.target_year}{month:02d}" for month in months]

    @property
    def base_year_months(self) -> list[str]:
        return [f"{self.base_year}{month:02d}" for month in range(1, 13)]

    @property
    def reviewed_quarters(self) -> list[str]:
        """All quarters from the start of the base year through the last reviewed quarter."""
        last = self.last_reviewed_quarter or self.target_quarters[-1]
        labels = [
            f"{year}Q{quarter}"
            for year in range(self.base_year, int(last[:4]) + 1)
            for quarter in (1, 2, 3, 4)
        ]
        return [label for label in labels if label <= last]

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object, using defaults for omitted fields."""
        return cls(**json.loads(text))


DEFAULT_SETTINGS = Settings()
