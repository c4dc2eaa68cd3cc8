"""Declarative audit sampling policies."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import NamedTuple

REGULAR, MEDICAL = "regular", "medical"

# Candidate pools, in sampling order. Each has a stage with the same name.
POOLS = ("fast_track", "refusal", "second_approval", "approval", "medical_opinion")
TOP_UP = "top_up"
STAGES = (*POOLS, TOP_UP)

# Pools eligible for a regular employee's top-up. Medical employees are topped up from all pools.
REGULAR_POOLS = ("fast_track", "refusal", "second_approval", "approval")

# Sentinel quota: fill all slots remaining after earlier stages.
FILL = None

# Cases audited per employee and month, and the maximum payout that needs no second approver.
CAP = 5
PAYOUT_LIMIT = 10_000


class Quota(NamedTuple):
    """The maximum number of cases a stage samples for each role: an integer or ``FILL``."""

    regular: int | None
    medical: int | None


@dataclass(frozen=True)
class Policy:
    """The sampling rules that an audit applies to each employee and month.

    Attributes:
        quotas: The quota for each stage. A stage never exceeds the remaining slots.
        cap: The total number of case slots.
        payout_limit: The maximum payout that needs no second approver.
        favourable_opinions_only: Exclude medical opinions that advise refusal.
        copies_compete: Treat each duplicate source row as a separate candidate.
        top_up_repeats: Allow the top-up to select cases already sampled by earlier stages.
        legacy_counters: Report top-ups as historical audit summaries do.
    """

    quotas: Mapping[str, Quota]
    cap: int = CAP
    payout_limit: int | Decimal = PAYOUT_LIMIT
    favourable_opinions_only: bool = False
    copies_compete: bool = False
    top_up_repeats: bool = False
    legacy_counters: bool = False

    def __post_init__(self):
        if self.quotas.keys() != set(STAGES):
            raise ValueError(
                f"quotas are needed for exactly these stages: {', '.join(STAGES)}"
            )
        if any(
            n is not FILL and n < 0 for quota in self.quotas.values() for n in quota
        ):
            raise ValueError("a quota cannot be negative")
        if self.cap < 1:
            raise ValueError("the cap must be at least 1")

    def with_quotas(self, **quotas: tuple[int | None, int | None]) -> "Policy":
        """Return a copy with the (regular, medical) quotas of the given stages overridden."""
        overrides = {stage: Quota(*quota) for stage, quota in quotas.items()}
        return replace(self, quotas={**self.quotas, **overrides})


# Quotas for the monthly audit.
STANDARD = Policy(
    {
        "fast_track": Quota(regular=2, medical=2),
        "refusal": Quota(regular=2, medical=1),
        "second_approval": Quota(regular=1, medical=0),
        "approval": Quota(regular=FILL, medical=0),
        "medical_opinion": Quota(regular=0, medical=2),
        TOP_UP: Quota(regular=FILL, medical=FILL),
    }
)

# Reproduces how historical audits were sampled, including bugs, so that results are comparable.
LEGACY = replace(
    STANDARD.with_quotas(top_up=(0, FILL)),
    copies_compete=True,
    top_up_repeats=True,
    legacy_counters=True,
)
