"""Business rules for customer segmentation and risk scoring, shared by batch and streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, least, lit, when

# Value segments and risk tiers, ordered from highest to lowest.
SEGMENTS = ("whale", "high_value", "active", "light")
TIERS = ("critical", "elevated", "moderate", "low")


@dataclass(frozen=True)
class Rules:
    """Segmentation and risk thresholds and weights. Pass a modified copy to a job to test a different policy."""

    # Minimum traded notional for each segment.
    whale_from: int = 400_000
    high_value_from: int = 100_000
    active_from: int = 30_000

    # Minimum event counts for each tier.
    critical_high_events: int = 3
    critical_compliance_flags: int = 2
    elevated_high_events: int = 1
    moderate_medium_events: int = 3

    # Points per event and the score cap.
    high_points: int = 25
    medium_points: int = 10
    low_points: int = 3
    compliance_points: int = 20
    max_score: int = 100

    def customer_segment(self, notional: Column) -> Column:
        """Return the segment for an unrounded total notional. A null total maps to 'light'."""
        return (
            when(notional >= self.whale_from, "whale")
            .when(notional >= self.high_value_from, "high_value")
            .when(notional >= self.active_from, "active")
            .otherwise("light")
        )

    def risk_tier(self, high: Column, medium: Column, flags: Column) -> Column:
        """Return the tier for counts of high- and medium-severity events and compliance flags. Ignores the score."""
        return (
            when(
                (high >= self.critical_high_events)
                | (flags >= self.critical_compliance_flags),
                "critical",
            )
            .when(high >= self.elevated_high_events, "elevated")
            .when(medium >= self.moderate_medium_events, "moderate")
            .otherwise("low")
        )

    def risk_score(
        self, high: Column, medium: Column, low: Column, flags: Column
    ) -> Column:
        """Return total points, capped at ``max_score``. A compliance flag adds both flag and severity points."""
        severity_points = (
            high * self.high_points
            + medium * self.medium_points
            + low * self.low_points
        )
        return least(
            severity_points + flags * self.compliance_points, lit(self.max_score)
        ).cast("bigint")


DEFAULT_RULES = Rules()


def grade_rank(grade: Column | str, grades: tuple[str, ...]) -> Column:
    """Return the rank of a segment or tier in ``grades``, where 1 is the highest."""
    return array_position(
        lit(list(grades)), col(grade) if isinstance(grade, str) else grade
    )
