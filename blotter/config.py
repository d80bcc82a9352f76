"""Tunable constants of the risk model, with the published defaults.

All values are plain data in frozen dataclasses so a caller can swap a weight
or a band without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text layout of occurrence and update times in the raw reports.
SOURCE_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
# The same layout as a whole-text pattern: two-digit month, day, hour,
# minute and second, four-digit year, AM or PM in any letter case.
SOURCE_TIME_REGEX = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]$"


@dataclass(frozen=True)
class TimeBands:
    """Risk by hour of day: (first hour, last hour, value); other hours get ``default``."""

    bands: tuple[tuple[int, int, float], ...] = (
        (22, 23, 1.0),  # late night
        (0, 4, 1.0),  # small hours
        (18, 21, 0.6),  # evening
    )
    default: float = 0.2


@dataclass(frozen=True)
class Severity:
    """Offense severity by exact category text; anything else gets ``default``."""

    # Severity of each primary offense type; the text must match exactly.
    table: tuple[tuple[str, float], ...] = (
        ("HOMICIDE", 1.0),
        ("ROBBERY", 1.0),
        ("ASSAULT", 0.7),
        ("BATTERY", 0.7),
        ("THEFT", 0.5),
        ("BURGLARY", 0.5),
    )
    default: float = 0.3


@dataclass(frozen=True)
class RiskWeights:
    """Composite risk = density * w_density + time * w_time + severity * w_severity."""

    density: float = 0.5
    time: float = 0.3
    severity: float = 0.2
    # A score strictly above the cut is labelled high risk.
    high_risk_cut: float = 0.6


@dataclass(frozen=True)
class DistrictRiskWeights:
    """District risk = count * w_count + (1 - arrest rate) * scale * w_arrest
    + domestic rate * scale * w_domestic. Not normalised."""

    count: float = 0.6
    non_arrest: float = 0.2
    domestic: float = 0.2
    rate_scale: float = 100.0


# Model inputs, in the order the feature vector holds them.
FEATURE_COLUMNS = (
    "hour",
    "day_of_week",
    "month",
    "district",
    "area",
    "density_norm",
    "time_risk",
    "severity",
)


@dataclass(frozen=True)
class ForestParams:
    """Random forest settings of the risk model."""

    num_trees: int = 50
    max_depth: int = 12
    seed: int = 42
    label: str = "high_risk"
    features: tuple[str, ...] = field(default=FEATURE_COLUMNS)
    # Memory for split statistics per pass over the data: more nodes are
    # grown per pass, so a deep forest needs fewer passes.
    max_memory_mb: int = 1024
    # Keep each row's node ids between passes instead of re-walking the trees.
    cache_node_ids: bool = True


# Grid cell edge, in degrees, for density maps (about 8 screen pixels at zoom 10).
GRID_CELL_DEG = 0.005
# A report counts as late when it arrives more than this many days after it occurred.
LATE_AFTER_DAYS = 30
