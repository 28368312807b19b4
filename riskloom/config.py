"""Thresholds, windows and weights of the fraud rules."""

from __future__ import annotations

import json
from dataclasses import dataclass

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

ALLOWED_LATENESS_MS = 10 * SECOND_MS


@dataclass(frozen=True)
class RuleConfig:
    """Configuration for the seven additive rules. The defaults are rule set 1.0.0."""

    version: str = "1.0.0"
    alert_threshold: float = 0.5

    # HIGH_AMOUNT: points scale with the amount above the threshold, up to a cap.
    high_amount: float = 2000.0
    high_amount_per_point: float = 10000.0
    high_amount_max_points: float = 0.4

    # SPEND_DEVIATION: the threshold is a multiple of the account's mean; requires a minimum history.
    deviation_min_history: int = 5
    deviation_factor: float = 5.0
    deviation_points: float = 0.2

    # HIGH_RISK_COUNTRY: country codes must match exactly.
    risky_countries: tuple[str, ...] = ("NG", "RO", "UA", "VN", "PK", "KP", "IR", "SY")
    risky_country_points: float = 0.25

    # GEO_VELOCITY and CROSS_BORDER_RISK: a change of country within the travel window.
    travel_window_ms: int = 30 * MINUTE_MS
    max_speed_kmh: float = 900.0
    impossible_travel_points: float = 0.6
    risky_border_points: float = 0.3

    # VELOCITY: points increase by one step per recent payment, starting at `velocity_count`.
    velocity_window_ms: int = 5 * MINUTE_MS
    velocity_count: int = 10
    velocity_step_points: float = 0.1
    velocity_max_points: float = 0.5

    # CARD_TESTING: several recent payments below `micro_amount`.
    micro_window_ms: int = 5 * MINUTE_MS
    micro_amount: float = 2.0
    micro_count: int = 5
    card_testing_points: float = 0.5

    # Maximum number of earlier payments considered by VELOCITY and CARD_TESTING.
    recent_limit: int = 50

    def __post_init__(self) -> None:
        if isinstance(self.risky_countries, str):
            raise ValueError("risky_countries must be a list of country codes")
        object.__setattr__(self, "risky_countries", tuple(self.risky_countries))
        for name in (
            "high_amount_per_point",
            "travel_window_ms",
            "velocity_window_ms",
            "micro_window_ms",
            "recent_limit",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    @classmethod
    def from_json(cls, text: str) -> RuleConfig:
        """Build a config from a JSON object, using the defaults for missing keys."""
        return cls(**json.loads(text))

    @property
    def retention_ms(self) -> int:
        """The longest lookback window of the rules that count recent payments."""
        return max(self.velocity_window_ms, self.micro_window_ms)


DEFAULT_RULES = RuleConfig()
