"""Factories for small test datasets. All people, keys and claims are fictional."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

PERIOD = 201909


def payment(
    payment_id, registrar, approver=..., payout=100, day="2019-09-10", **columns
) -> dict:
    """Build a paid payment row, by default for a small amount approved by its registrar."""
    return {
        **_make_case(day),
        "payment_id": payment_id,
        "payment_status": "PAID",
        "component_status": "PAIDOUT",
        "requested_amount": Decimal("123.45"),
        "payout_amount": None if payout is None else Decimal(str(payout)),
        "payment_registered_by": registrar,
        "payment_approved_by": registrar if approver is ... else approver,
        **columns,
    }


def component(
    component_id, registrar, status="REFUSED", day="2019-09-10", **columns
) -> dict:
    """Build a dashboard row, by default for a refused component."""
    return {
        **_make_case(day),
        "component_id": component_id,
        "component_status": status,
        "component_registered_by": registrar,
        **columns,
    }


def opinion(opinion_id, component_id, author, day="2019-09-10", verdict="true") -> dict:
    """Build a medical opinion row, by default with a favourable verdict."""
    return {
        "opinion_id": opinion_id,
        "component_id": component_id,
        "opinion_user_code": author,
        "medical_opinion_date": day and date.fromisoformat(day),
        "medical_decision": verdict,
    }


def _make_case(day: str | None) -> dict:
    decision_date = day and date.fromisoformat(day)
    period = decision_date and decision_date.year * 100 + decision_date.month
    return {
        "decision_date": decision_date,
        "period": period,
        "claim_type": "A",
        "claim_no": "C1",
    }


def make_roster_tables(regular=(), medical=()) -> dict:
    """Build the ``staff`` and ``roster_keys`` tables for the given employee keys."""
    keys = [*regular, *medical]
    return {
        "staff": [{"employee": key} for key in keys],
        "roster_keys": [
            {"employee": key, "is_medical": key in medical} for key in keys
        ],
    }


def make_linked_dashboard_tables(dashboard: list[dict], orphans=()) -> dict:
    """Return the dashboard with matching component, contract and claim tables.

    Components listed in ``orphans`` reference a contract whose claim does not exist.
    """
    registrars = {
        row["component_id"]: row["component_registered_by"] for row in dashboard
    }
    return {
        "dashboard": dashboard,
        "components": [
            {
                "component_id": component_id,
                "customer_contract_id": 2 if component_id in orphans else 1,
                "registration_user_code": registrar,
            }
            for component_id, registrar in registrars.items()
        ],
        "customer_contracts": [
            {"customer_contract_id": 1, "claim_id": 1},
            {"customer_contract_id": 2, "claim_id": 999},
        ],
        "claims": [{"claim_id": 1}],
    }


def make_small_team_tables() -> dict:
    """Build tables for six audited employees, each covering one rule of the quota cascade."""
    roster_tables = make_roster_tables(["E1", "E2", "E3", "E4"], medical=["M1", "M2"])
    roster_tables["staff"].append({"employee": "X9"})
    roster_tables["roster_keys"].append({"employee": "E7", "is_medical": False})
    payments = [
        payment(1, "E1", payout=10000, day="2019-09-01"),
        payment(2, "E1"),
        payment(3, "E1", day="2019-09-30", claim_type="B"),
        payment(4, "E1", "E2", "10000.01"),
        payment(5, "E1", "E2", 20000, claim_type="B"),
        payment(6, "E1", "E2", 30000, claim_type="B"),
        payment(7, "M1", "E2", 40000, claim_type=None),
        payment(8, "E2"),
        payment(9, "E3"),
        payment(10, "E3"),
        payment(11, "e3 ", "E3", payment_status="paid"),
        payment(12, "E3", claim_type="B"),
        payment(13, "M1"),
        payment(14, "M1", claim_type="B"),
        payment(15, "E4", payout="10000.01"),
        payment(16, "E4", "E3", 10000),
        payment(17, "E4", None, 20000),
        payment(18, "E4", day="2019-08-31"),
        payment(19, "E4", day="2019-10-01"),
        payment(20, "E4", payment_status="PENDING"),
        payment(21, "E4", component_status="OPEN"),
        payment(22, "X9"),
        payment(23, "E7"),
    ]
    dashboard = [
        component(1, "E1"),
        component(2, "E1"),
        component(3, "E1", claim_type="B"),
        component(4, "E2"),
        component(5, "M1"),
        component(6, "M1", claim_type="B"),
        component(7, "E1", "OPEN", None),
        component(8, "E1", "OPEN", None, claim_type="B"),
        component(9, "M2", "OPEN", None),
        component(10, "E1", "OPEN", None),
    ]
    opinions = [
        opinion(1, 7, "M1"),
        opinion(2, 8, "M1", verdict="FALSE "),
        opinion(3, 7, "M2"),
        opinion(4, 9, "M2"),
        opinion(5, 10, "M2"),
        opinion(6, 8, "M2", "2019-10-01"),
        opinion(7, 8, "E3", verdict=None),
    ]
    linked_tables = make_linked_dashboard_tables(dashboard, orphans=[10])
    return {
        **roster_tables,
        **linked_tables,
        "payments": payments,
        "medical_decisions": opinions,
    }


class _MessyValueGenerator:
    """Generates random values, including nulls, blanks, case/whitespace variants and edge cases."""

    PEOPLE = (
        "ANNA",
        "BOB",
        "LUK",
        "ŁUK",
        "ROBOT",
        "ROBOT",
        "ROBOT",
        *(f"U{n}" for n in range(14)),
    )
    DAYS = (
        "2018-12-31",
        "2019-06-15",
        "2019-07-01",
        "2019-08-31",
        "2019-09-01",
        "2019-09-30",
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return None if self.random.random() < 0.06 else self.random.choice(values)

    def text(self, *values):
        value = self.pick(*values)
        variants = value and [value] * 16 + [
            value.lower(),
            f"{value}  ",
            f" {value}",
            "",
        ]
        return value and self.random.choice(variants)

    def person(self):
        return self.text(*self.PEOPLE)

    def day(self):
        day = self.pick(*self.DAYS, "2019-09-15", "2020-02-29", "2020-03-31")
        return day and date.fromisoformat(day)

    def time(self):
        day = self.day()
        microseconds = self.random.choice([0, 1, 86_399_999_999])
        return day and datetime(day.year, day.month, day.day) + timedelta(
            microseconds=microseconds
        )

    def amount(self):
        amount = self.pick(
            "-5", "0", "99.99", "6000", "9999.99", "10000", "10000.01", "5e4", "6e4"
        )
        return amount and Decimal(amount).quantize(Decimal("0.01"))

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = [
            row for row in rows for _ in range(self.random.choice([1] * 12 + [2, 2, 8]))
        ]
        self.random.shuffle(rows)
        return rows

    def case(self) -> dict:
        return {
            "period": self.pick(201909, 201908),
            "decision_date": self.day(),
            "business_line": self.text("LIFE", "HEALTH"),
            "claim_no": self.text(*(f"CLM/{n}" for n in range(25))),
            "contract_no": self.text("POL-000000000001", "POL-2", "P"),
            "contract_type": self.text("TERM", "UNIT"),
            "agreement_type": self.text(
                "MAIN", "MAIN", "X" * 100, 'LONG, "QUOTED" ' * 9
            ),
            "claim_type": self.text(
                "ZGON", "ZGON", "ZGON", "ZŁAMANIE", "ZLAMANIE", "OPERACJA"
            ),
            "claim_status": self.text("CLOSED"),
            "component_status": self.text(
                "PAIDOUT", "PAIDOUT", "PAIDOUT", "REFUSED", "OPEN"
            ),
            "component_registered_by": self.person(),
            "decided_by": self.person(),
            "loaded_at": self.time(),
        }


def make_messy_tables(seed: int = 0, exceed_cap: bool = False) -> dict:
    """Build all input tables with nulls, duplicates, text variants and dangling foreign keys.

    If ``exceed_cap`` is set, the stored audit history already exceeds the sample size cap.
    """
    gen = _MessyValueGenerator(seed)
    return {
        "staff": gen.repeated(
            [
                {"employee": gen.person(), "display_name": "N", "team": "T"}
                for _ in range(45)
            ]
        ),
        "roster_keys": [
            {"employee": gen.person() or "", "is_medical": gen.random.random() < 0.2}
            for _ in range(45)
        ],
        **_make_messy_case_tables(gen),
        **_make_messy_history_tables(gen, exceed_cap),
        "workload_feeds": gen.repeated([_make_messy_reading(gen) for _ in range(300)]),
        "run_events": gen.repeated([_make_messy_event(gen) for _ in range(200)]),
        "audit_findings": [
            {
                "id": n,
                "verdict": gen.text("CORRECT", "CORRECT", "MISHANDLED", "INCONCLUSIVE"),
            }
            for n in range(30, 650)
        ],
        "audit_case_links": [
            {"id": n}
            | {
                f"{kind}_id": gen.pick(*range(250))
                for kind in ("payment", "component", "opinion")
            }
            for n in range(570)
        ],
    }


def _make_messy_case_tables(gen: _MessyValueGenerator) -> dict:
    def make_payment(payment_id: int) -> dict:
        registrar = gen.person()
        return gen.case() | {
            "payment_id": payment_id,
            "payment_status": gen.text("PAID", "PAID", "PAID", "PENDING"),
            "requested_amount": gen.amount(),
            "payout_amount": gen.amount(),
            "payment_registered_by": registrar,
            "payment_approved_by": gen.random.choice(
                [gen.text(registrar), gen.person()]
            ),
        }

    return {
        "claims": [{"claim_id": n, "reported_date": gen.day()} for n in range(18)],
        "customer_contracts": [
            {"customer_contract_id": n, "claim_id": gen.pick(*range(20))}
            for n in range(38)
        ],
        "components": [
            {
                "component_id": n,
                "customer_contract_id": gen.pick(*range(40)),
                "registration_user_code": gen.person(),
            }
            for n in range(480)
        ],
        "dashboard": gen.repeated(
            [gen.case() | {"component_id": n} for n in range(20, 500)]
        ),
        "payments": gen.repeated([make_payment(n) for n in range(1500)]),
        "medical_decisions": [
            {
                "opinion_id": n,
                "component_id": gen.pick(*range(510)),
                "opinion_user_code": gen.person(),
                "medical_opinion_date": gen.day(),
                "medical_decision": gen.text("TRUE", "FALSE"),
                "loaded_at": gen.time(),
            }
            for n in range(250)
        ],
    }


def _make_messy_history_tables(gen: _MessyValueGenerator, exceed_cap: bool) -> dict:
    labels = (
        "Fast Track",
        "Odmowa",
        "Akceptacja na drugą rękę",
        "Akceptacja Payment Requesta",
    )
    amounts = (
        "12.5",
        " 12,50 ",
        "-0.01",
        "1 250.00",
        "1e3",
        "n/a",
        "7\n",
        "9" * 16,
        "9" * 17,
        "",
    )
    rows_by_audit: dict[tuple, list[dict]] = {}
    for row_id in range(1, 200):
        row = gen.case() | {
            "id": row_id * 3,
            "period": gen.pick(201906, 201907, 201908, 201908, 201913),
            "employee": gen.person(),
            "requested_amount": gen.pick(*amounts),
            "category": gen.text(*labels, "Opinia medyczna", "Other"),
        }
        rows_by_audit.setdefault(
            (row["period"], normalize_text(row["employee"])), []
        ).append(row)
    stages = (
        "fast_track",
        "refusal",
        "second_approval",
        "approval",
        "medical_opinion",
        "top_up",
    )
    return {
        "audit_history": [
            row
            for rows in rows_by_audit.values()
            for row in (rows if exceed_cap else rows[:5])
        ],
        "summary_history": [
            {
                "id": row_id,
                "period": gen.random.choice([201906, 201907, 201908]),
                "employee": gen.person() or "",
                "loaded_at": gen.time(),
                **{stage: gen.pick(0, 0, 0, 0, 1, 1, 2, 2**31 - 1) for stage in stages},
            }
            for row_id in range(1, 120)
        ],
    }


def _make_messy_reading(gen: _MessyValueGenerator) -> dict:
    names = (
        "ANN",
        "ŁOŚ",
        "J.K]",
        "A`B",
        "ASPECT",
        "PERIOD",
        "LOAD",
        "X" * 128,
        "X" * 129,
        "1, 2",
    )
    aspects = ("NEW", "CLOSED", "OVERDUE", "OTHER")
    feeds = (
        "open",
        "pending",
        "registered_components",
        "payment_requests",
        "Payment_requests",
    )
    return {
        "feed": gen.random.choice(feeds),
        "employee": gen.text(*names),
        "person": gen.text(*names),
        "aspect": gen.text(*aspects),
        "request_status": gen.text("PAID", *aspects),
        "volume": gen.pick(-3, 0, 7, 2**40),
        "component_volume": gen.pick(-1, 11),
        "request_volume": gen.pick(5, 2**31 - 1),
        "category": gen.text("MAIL", "CLAIMS"),
        "loaded_at": gen.time(),
    }


def _make_messy_event(gen: _MessyValueGenerator) -> dict:
    kinds = (
        "start",
        "start",
        "middle",
        "committed",
        "committed",
        "rejected",
        "error",
        "START",
    )
    return {
        "run_id": gen.random.choice([-1, 2**40, *range(60)]),
        "job_name": gen.text("LOAD", "AUDIT"),
        "event_kind": gen.random.choice(kinds),
        "event_at": gen.time() or datetime(2019, 1, 31),
        "error_number": gen.pick(1, 1, 2),
        "error_severity": gen.pick(16),
        "error_procedure": gen.text("P"),
        "error_message": gen.text("TWO\nLINES", "ŻAL"),
    }


def normalize_text(text: str | None) -> str | None:
    """Strip trailing spaces and uppercase, matching the library's Spark text normalization."""
    return None if text is None else text.rstrip(" ").upper()
