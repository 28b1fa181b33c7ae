"""Small edge-case input tables with nulls, duplicates, hot keys and boundary values for each rule.

All names, ids and addresses are synthetic, and some strings are deliberately malformed.
"""

import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from tests.support import at

PERSON_IDS = [
    -1_234,
    7,
    7_654_321,
    99_999_999,
    100_000_000,
    *range(12_000_001, 12_000_056),
]
CARD_IDS = range(7_000_000_000_000, 7_000_000_000_030)

_NAMES = [
    "Ana",
    " ana ",
    "ANA",
    "Peña",
    "o'dalvo-sur",
    'di "lo"; ya',
    "dos\nlíneas\r\n",
    "",
    "\\",
]
_SURNAMES = [*_NAMES, *(f"Apellido{number}" for number in range(25))]
_TIMES = [
    *("17:15", "17:16", "9:00", "09:00", " 19:00"),
    *("18.30", "24:00", "23:59", "18:00\n", "", " "),
]
_BANK_DATES = [
    *("07-10-2025", " 7-1-2025 ", "29-02-2024", "1-1-0001", "10-10-1582", "31-12-9999"),
    *(
        "29-02-2025",
        "31-04-2025",
        "2025-03-04",
        "7-10-25",
        "7/10/2025",
        "0-1-2025",
        "1-1-0000",
    ),
    *("07-10-2025\n", "\t07-10-2025", "٠٧-١٠-٢٠٢٥", "", "  "),
]
_BIRTH_DATES = [
    "1996-10-07 23:00",
    "1996-10-07",
    "1996-10-08",
    "2024-02-29",
    "2027-10-07",
    "2026-10-08",
]
_COSTS = [-7, 0, 1, 14_999, 15_000, 15_010, 25_000, 25_001, 30_003, 99_999_999]
_AMOUNTS = [
    -90_000,
    0,
    100_000,
    199_999,
    200_000,
    200_010,
    300_000,
    300_001,
    500_000,
    500_001,
]

# Cutoff timestamps of the business rules. The last is a midnight skipped by Chilean DST.
_BOUNDARY_DATES = [
    *(
        "2024-01-01",
        "2025-01-01",
        "2025-02-01",
        "2025-10-07",
        "2026-01-01",
        "2026-07-01",
    ),
    *("2026-07-09", "2026-10-01", "2026-10-07 15:00", "2025-09-07"),
]
_SECONDS_PER_DAY = 86_400
_OFFSETS = [
    0,
    0,
    0,
    0.5,
    1,
    -1,
    120,
    121,
    600,
    -600,
    601,
    _SECONDS_PER_DAY / 2,
    _SECONDS_PER_DAY,
    30 * _SECONDS_PER_DAY,
    -30 * _SECONDS_PER_DAY,
]

_ADDRESSES = [
    "av. o'dalvo-sur",
    "A" * 200,
    "Ángulo",
    " Av",
    "C" * 201,
    "calle",
    "Paseo",
    "",
    None,
]
_CODE_LISTS = {
    "job_position": [
        "Jefe",
        "Médico ATENCIÓN",
        "atencion",
        "atención",
        "Preatención",
        None,
    ],
    "unit": ["área médico-quirúrgica o'dalvo", " SALA  de_día 3B ", "", None],
    "specialty": ["Cirugía", "CIRUGÍA", "Cirugía", "Cirugía ", "", None],
    "occupation": ["Ingeniero civil", " ingeniero", "Ingeniera", "Técnico", "", None],
    "branch": _ADDRESSES,
}
_PLANS = [
    ("Uno", "F"),
    ("", "I"),
    (None, "I"),
    ("Dos", "P"),
    ("Tres", "i"),
    ("Cuatro", ""),
]
_SYSTEMS = [
    ("Fondo", "F"),
    ("Privado", "I"),
    ("Privado", "I"),
    ("", "P"),
    ("Otro", "P"),
    ("-", ""),
]


class _RandomDataGenerator(random.Random):
    def rows(self, count: int, **columns: Sequence | Callable) -> list[dict]:
        """Generate rows with occasional nulls, skewing each column towards its first value."""
        return [
            {name: self._value(source) for name, source in columns.items()}
            for _ in range(count)
        ]

    def keyed(
        self, key: str, ids: Sequence[int], **columns: Sequence | Callable
    ) -> list[dict]:
        return [
            {key: id_, **row} for id_, row in zip(ids, self.rows(len(ids), **columns))
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 25
        return self.sample(with_duplicates, len(with_duplicates))

    def time(self) -> datetime:
        return at(self.choice(_BOUNDARY_DATES)) + timedelta(
            seconds=self.choice(_OFFSETS)
        )

    def lease_time(self) -> datetime:
        days_back = self.choice(
            [-400, 0, 0, 1, 182, 365, 1_825, 3_650, 10_000, 100_000]
        )
        return self.time() - timedelta(days=days_back)

    def _value(self, source: Sequence | Callable):
        if self.random() < 0.06:
            return None
        if callable(source):
            return source()
        return source[0] if self.random() < 0.3 else self.choice(source)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return {
        "code_list": _build_code_list(),
        **_generate_rental_tables(rng),
        **_generate_clinic_tables(rng),
        **_generate_card_tables(rng),
    }


def _build_code_list() -> list[dict]:
    code_lists = {
        name: [(text, None) for text in texts] for name, texts in _CODE_LISTS.items()
    }
    return [
        {
            "list_name": name,
            "code_id": 100 * position,
            "description": text,
            "system_code": system,
        }
        for name, entries in {
            **code_lists,
            "health_plan": _PLANS,
            "health_system": _SYSTEMS,
        }.items()
        for position, (text, system) in enumerate(entries, start=1)
    ]


def _code_ids(num_codes: int) -> list[int]:
    """Return a code list's ids plus an unknown id, led by the second id to make it the hot key."""
    return [200, *range(100, 100 * num_codes + 101, 100)]


def _generate_people(
    rng: _RandomDataGenerator, key: str, **columns: Sequence | Callable
) -> list[dict]:
    names = {
        "given_name": _NAMES,
        "surname": _SURNAMES,
        "second_surname": _SURNAMES[::-1],
    }
    return rng.keyed(
        key, PERSON_IDS[:-3], check_digit=["K", "k", "0", ""], **names, **columns
    )


def _generate_rental_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    properties = rng.keyed(
        "property_id",
        range(300),
        rent=[
            1_000_000,
            -5,
            0,
            400_000,
            449_999,
            500_000,
            599_999,
            600_000,
            800_000,
            10**9,
        ],
        common_fee=[5, -15, 0, 4_321, 909_090_909, 999_999_999],
        address=["av. ñuñoa 3, Depto 4", " calle ", ""],
        district_id=[82, 87, 90],
        bedrooms=[2, 0],
        type_code=["A", "A", "E", "b", "A ", ""],
    )
    leases = rng.rows(
        700,
        property_id=[*range(40), 999],
        tenant_id=PERSON_IDS[:4],
        started_at=rng.lease_time,
        ended_at=rng.lease_time,
    )
    return {"rental_property": properties, "lease": rng.with_copies(leases)}


def _generate_clinic_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    salaries = [50, -10, *_COSTS]
    vouchers = rng.rows(
        600,
        voucher_id=[*range(-3, 250), *range(2**40, 2**41, 2**36 + 2**24)],
        doctor_id=PERSON_IDS,
        patient_id=PERSON_IDS,
        cost=_COSTS,
        issued_at=rng.time,
        visit_time=_TIMES,
        recorded_at=rng.time,
    )
    payments = rng.rows(
        300,
        voucher_id=range(-3, 270),
        amount=_COSTS,
        paid_at=rng.time,
        bank_date=_BANK_DATES,
    )
    doctor_specialties = {
        (rng.choice(PERSON_IDS), rng.choice(_code_ids(6))) for _ in range(100)
    }
    return {
        "doctor": _generate_people(
            rng,
            "doctor_id",
            unit_id=_code_ids(4),
            position_id=_code_ids(6),
            base_salary=salaries,
        ),
        "doctor_specialty": [
            {"doctor_id": id_, "specialty_id": code} for id_, code in doctor_specialties
        ],
        "patient": _generate_people(
            rng, "patient_id", born_at=list(map(at, _BIRTH_DATES)), plan_id=_code_ids(6)
        ),
        "voucher": rng.with_copies(vouchers),
        "payment": rng.with_copies(payments),
    }


def _generate_card_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    transactions = rng.rows(
        900,
        card_id=CARD_IDS,
        installment_count=[1, 0, 2, 3, 999, -999],
        amount=_AMOUNTS[::-1],
        transacted_at=rng.time,
        branch_id=_code_ids(9),
        transaction_id=range(400),
    )
    # The first two branches have no rows that the analysis table rejects; the sixth has some.
    base_rows = [
        row
        for row in transactions
        if row["card_id"] or row["branch_id"] not in (100, 200)
    ]
    large_transaction = {"card_id": CARD_IDS[1], "amount": 200_000, "branch_id": 600}
    invalid_fields = [
        {"card_id": 10**15},
        {"installment_count": -1_000},
        {"amount": 10**12},
    ]
    installments = rng.rows(
        900,
        card_id=CARD_IDS,
        installment_no=[1, 2, 3],
        amount=_AMOUNTS[::-1],
        due_at=rng.time,
        transaction_id=range(420),
    )
    limits = [500_001, 0, -300_000, 1_000_000]
    return {
        "debtor": _generate_people(
            rng, "debtor_id", occupation_id=[400, *_code_ids(6)]
        ),
        "card": rng.keyed(
            "card_id",
            CARD_IDS[:-2],
            debtor_id=[*PERSON_IDS[:9], 1],
            credit_limit=limits,
        ),
        "card_transaction": rng.with_copies(
            base_rows + [large_transaction | override for override in invalid_fields]
        ),
        "installment": rng.with_copies(installments),
    }
