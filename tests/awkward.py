"""Generate a small synthetic marketplace dataset that is dense in edge cases.

Values are sampled from short lists, so ties, nulls, zero divisors, boundary values and duplicates
are frequent. Keys are skewed: one seller, one sale and one account are hot keys, each accounting
for about a third of the values in their table.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import arrow_table, payment, raw_sale, sale, seller, update
from tillbook.sources import schemas

NAMES = [
    "Elm & Co.",
    "Elm & CO. 100%",
    'Fir "Ltd", 2',
    " Oak\nYard ",
    "गवमस\\",
    "",
    None,
]
TIERS = ["Platinum", "Gold", "Gold", "Silver", "Bronze", "gold", "Silver ", "", None]
METHODS = ["NEFT", "IMPS", "UPI", "UPI", "upi", None]
STATUSES = ["Processed"] * 4 + [
    "Discrepancy",
    "Discrepancy",
    "Pending",
    "On Hold",
    "processed",
]
VALUES = ["0", "7.50", "12.50", "100", "100", "100", "999.99", "-40", "50000", "260000"]
PAYOUTS = ["0", "-25", "-300", "45", "90", "90", "90", "135", "50000", "230000.10"]
ERRORS = ["0", "0", "0", None, "50", "-50.01", "400", "-400", "400.01", "-500"]
SELLER_IDS = [f"SLR{n:05d}" for n in range(1, 15)] + [
    "SLR100000",
    "slr00002",
    "SLRé",
    "SLR😀",
    "",
]


class RandomValueGenerator(random.Random):
    def hot(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def seller_id(self):
        return self.hot([*SELLER_IDS, "SLR99999", None])

    def day(self, start: date, step_days: int, num_steps: int) -> date:
        return start + timedelta(
            days=step_days * self.randrange(num_steps) + self.choice([0, 0, 1])
        )

    def moment(self, day: date) -> datetime:
        offsets = [
            timedelta(0),
            timedelta(microseconds=1),
            timedelta(hours=6),
            timedelta(hours=23),
        ]
        return datetime.combine(day, datetime.min.time()) + self.choice(offsets)

    def profile(self):
        return {
            "seller_name": self.choice(NAMES),
            "category": self.choice(["Books", "books", "Toys", "", None]),
            "tier": self.choice(TIERS),
            "region": self.choice(["North", "East", None]),
            "onboarding_date": self.choice(
                ["2021-03-31", "2021-04-01", "2024-12-30", None]
            ),
        }

    def amounts(self):
        return {
            "shipping_fee": self.choice([0, 40, None]),
            "refund_amount": self.choice([0, 0, None, 8, 120, 30000]),
            "discrepancy_amount": self.choice(ERRORS),
            "payment_method": self.choice(METHODS),
        }


def _generate_ledger(rng: RandomValueGenerator):
    for i in range(400):
        day = rng.day(date(2023, 12, 29), 23, 18)
        month_override = {"month": "2025-03"} if rng.random() < 0.03 else {}
        yield sale(
            f"TXN{i}",
            rng.seller_id(),
            day,
            gmv=rng.choice(VALUES),
            commission_rate=rng.choice(["0.08", "0.10", "0.15", "0.1275"]),
            net_payout=rng.choice(PAYOUTS),
            status=rng.choice(STATUSES),
            **rng.amounts(),
            **month_override,
        )


def _generate_raw_sales(rng: RandomValueGenerator):
    for i in range(370, 480):
        for revision in rng.sample(range(1, 4), rng.choice([1, 1, 2, 3])):
            row = raw_sale(
                f"TXN{i}",
                rng.seller_id(),
                None if rng.random() < 0.1 else rng.day(date(2024, 12, 25), 7, 8),
                gmv=rng.choice([*VALUES, None]),
                is_flagged=rng.choice([True, False, None]),
                is_pending=rng.choice([True, False, None]),
                revision=revision,
                sent_at=rng.moment(rng.day(date(2025, 1, 8), 7, 6)),
                **rng.amounts(),
            )
            yield from [row] * (60 if i == 380 else rng.choice([1, 1, 1, 2]))


def _generate_payments(rng: RandomValueGenerator, ledger):
    for payment_id in range(500):
        ledger_row = rng.hot(ledger)
        payout = Decimal(ledger_row["net_payout"])
        delay = timedelta(days=rng.choice([-1, 0, 2, 4, 13, 14, 30, 31]))
        txn_id = ledger_row["transaction_id"]
        row = payment(
            payment_id,
            rng.choice([txn_id, txn_id, txn_id, None, None, "TXN9999"]),
            rng.choice([payout, payout, payout, payout / 2, -payout, payout + 45]),
            rng.moment(ledger_row["transaction_date"] + delay),
            seller_id=(
                ledger_row["seller_id"] if rng.random() < 0.9 else rng.seller_id()
            ),
            account_ref=(
                rng.hot([f"AC{n}" for n in range(12)]) if rng.random() < 0.05 else None
            ),
            outcome=rng.choice(["Paid"] * 5 + ["Failed", "paid"]),
            retry_of=rng.choice(
                [None, None, payment_id - 1, payment_id, 0, rng.randrange(520)]
            ),
            narration=rng.choice(
                [None, None, "PAYOUT", f"txn {txn_id.lower()}/x", "TXN9999 TXN1"]
            ),
        )
        yield from [row] * rng.choice([1, 1, 1, 3])


def _generate_seller_updates(rng: RandomValueGenerator):
    for update_id in range(90):
        row = update(
            update_id,
            rng.hot([*SELLER_IDS, "SLR99999", "SLR88888"]),
            rng.moment(rng.day(date(2025, 1, 1), 7, 5)),
            rng.choice(["upsert", "upsert", "upsert", "delete", "Delete"]),
            **rng.profile(),
        )
        yield from [row] * rng.choice([1, 1, 2])


def write_edge_case_dataset(output_dir: Path, seed: int) -> None:
    rng = RandomValueGenerator(seed)
    ledger = list(_generate_ledger(rng))
    rate_cards = [
        ("flat", tier, "0.11") for tier in ("Platinum", "Gold", "Silver", "Bronze")
    ]
    rate_cards += [("steep", "Gold", "0.9999"), ("unused", "Diamond", "0.01")]
    rows_by_table = {
        "sellers": [
            seller(seller_id, **rng.profile()) for seller_id in [*SELLER_IDS, "IDLE"]
        ],
        "payout_ledger": ledger,
        "raw_transactions": list(_generate_raw_sales(rng)),
        "bank_payments": list(_generate_payments(rng, ledger)),
        "seller_updates": list(_generate_seller_updates(rng)),
        "rate_cards": [
            dict(zip(schemas.RATE_CARDS.names, card)) for card in rate_cards
        ],
    }
    for table, schema in schemas.SCHEMAS_BY_TABLE.items():
        rows = rows_by_table.get(table, [])
        rng.shuffle(rows)
        pq.write_table(arrow_table(schema, rows), output_dir / f"{table}.parquet")
