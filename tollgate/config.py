"""Parameters of the toll audit, gathered in one frozen object.

All thresholds, dates and sampling settings of the audit live here so that a
job can be re-run with other values without editing any query.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ImputeSource:
    """One source month of imputation: its filing year, keep probability and shift."""

    year: int
    probability: float
    shift_years: int


@dataclass(frozen=True)
class AuditConfig:
    fleets: tuple[str, ...] = ("yellow", "green")
    # The toll took effect at this wall-clock instant.
    toll_start: str = "2025-01-05 00:00:00"
    toll_year: int = 2025
    baseline_year: int = 2024
    # First-quarter comparison months.
    quarter_months: tuple[int, ...] = (1, 2, 3)

    # Ghost rules, tested in this order.
    ghost_max_speed_mph: float = 65.0
    ghost_min_minutes_floor: float = 0.1
    teleporter_max_minutes: int = 1
    teleporter_min_fare: float = 20.0

    # Plausible trips for the speed analyses (all bounds strict).
    plausible_min_minutes: int = 1
    plausible_min_miles: float = 0.1
    plausible_max_speed_mph: float = 100.0

    leakage_min_trips: int = 100
    leakage_top_k: int = 20
    leakage_summary_k: int = 5
    vendor_top_k: int = 5
    border_min_baseline: int = 100
    border_top_k: int = 15
    regression_min_days: int = 10
    crowding_out_r: float = -0.3
    inelastic_abs_r: float = 0.3

    # Imputation of the undelivered month.
    impute_year: int = 2025
    impute_month: int = 12
    impute_sources: tuple[ImputeSource, ...] = field(
        default_factory=lambda: (ImputeSource(2023, 0.3, 2), ImputeSource(2024, 0.7, 1))
    )
    impute_seed: int = 20250105

    # Expected delivery window, both ends included, and the size below which
    # a delivered file is a broken download.
    coverage_first: tuple[int, int] = (2023, 12)
    coverage_last: tuple[int, int] = (2025, 12)
    min_file_bytes: int = 1024

    # Row-count bound below which a lookup may be turned into a literal set.
    max_literal_lookup_rows: int = 10_000


DEFAULT_CONFIG = AuditConfig()
