"""Business constants shared by the reports.

Every value here is a default; the report functions take it as a parameter.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType

# Provider commission deducted from gross to get net revenue, by trimmed,
# upper-cased payment option. Unknown options pay no commission.
COMMISSIONS = MappingProxyType(
    {
        "APP_STORE": 0.30,
        "PLAY_STORE": 0.15,
        "MOBILE_PAYMENT": 0.15,
        "IYZICO": 0.03,
        "CRAFTGATE": 0.0,
    }
)

# The per-option report charges the card gateway 2.9% instead of 3%.
COMMISSIONS_BY_OPTION_REPORT = MappingProxyType({**COMMISSIONS, "IYZICO": 0.029})

# Subscription lifecycle statuses.
LIFECYCLE_STATUSES = ("ACTIVE", "CANCELED", "IN_GRACE", "ON_HOLD", "EXPIRED")


@dataclass(frozen=True)
class Settings:
    base_currency: str = "TRY"
    # A payment is "real" when its amount in minor units exceeds this.
    real_payment_min_minor: int = 101
    prepaid_option: str = "PREPAID"
    # Local wall clock of the business, as a fixed offset from UTC.
    local_offset_hours: int = 3
    commissions: MappingProxyType = field(default_factory=lambda: COMMISSIONS)
    # Open type-2 history rows end here.
    open_end: str = "9999-12-31 23:59:59"


DEFAULT = Settings()
