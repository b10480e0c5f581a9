"""Small synthetic tables with frequent ties, nulls, duplicate keys and extreme values."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import key
from tillhouse.tables import (
    BATCH_LOG,
    DIM_STORES,
    FACT_SALES,
    INBOX_FILES,
    RAW_SALES,
    RAW_STORES,
    SALES_FIELDS,
    STORE_FIELDS,
)

SAMPLE_AMOUNTS = ["1", "1", "1", "2", "2.01", "0", "-1", "1500", "9999999999.99"]
SAMPLE_STORE_GROUPS = [None, "", "007", "7", "1E3", "north ", "g" * 51]
SAMPLE_STORE_NAMES = [None, "", "NA", " Kiosk ", "kiosk", "茶屋"]
SAMPLE_STORE_NAMES += ['The "Best", Ltd', "Two\nlines", "a\r\nb", "N\\S"]
SAMPLE_ROLES = [None, "", "Clerk", "clerk", "Clerk ", "Lead, nights"]
SAMPLE_FILE_NAMES = [
    "sales_20251001.csv",
    "sales_20251021.csv",
    "sales_20251021_v2.csv",
    "sales_20250230.csv",
    "sales_00010101.csv",
    "sales.csv",
    "logged_20250901.csv",
]
SAMPLE_HEADERS = [
    None,
    "",
    " \t\r",
    ",".join(SALES_FIELDS),
    "\ufeff" + ",".join(f'"{name}"' for name in SALES_FIELDS) + "\r",
    ",".join(STORE_FIELDS),
    'amount,"a ""b"", c",amount,, store_token',
]


def make_edge_case_tables(seed):
    rng = random.Random(seed)

    def random_store_token():
        return key(0xA0 + (0 if rng.random() < 0.33 else rng.randrange(14)))

    def random_timestamp():
        if rng.random() < 0.01:
            return rng.choice(
                [datetime(1, 1, 1), datetime(9990, 12, 31, 23, 59, 59, 999999)]
            )
        day_offset = rng.choice([0, 1, 2, 78, rng.randrange(110), rng.randrange(110)])
        time_offset = timedelta(
            seconds=60 * rng.randrange(12), microseconds=rng.randrange(2)
        )
        return datetime(2024, 12, 21, 2) + timedelta(days=day_offset) + time_offset

    def random_amount():
        return Decimal(rng.choice(SAMPLE_AMOUNTS))

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def perturb_token(token):
        return rng.choice(
            [token] * 20 + [token.upper(), f"{{{token}}}", token + "\n", None]
        )

    def make_delivery_metadata(arrival_no):
        delivered_at = datetime(2025, 10, 10) + timedelta(
            days=rng.choice([0, 10, 16, 17, 35])
        )
        return {
            "arrival_no": arrival_no,
            "file_name": rng.choice(SAMPLE_FILE_NAMES),
            "delivered_at": delivered_at,
        }

    def sample_arrival_numbers(count):
        return [-(2**63), 2**63 - 1, *rng.sample(range(2**62, 2**62 + 10**6), count)]

    facts_by_key = {}
    for _ in range(1500):
        transaction_time = random_timestamp()
        transaction_no = rng.randrange(rng.choice([8, 4000]))
        batch_lag = timedelta(days=rng.choice([0, 0, 0, 1, 7, 8, 90]))
        row = {
            "transaction_id": key(transaction_no),
            "store_token": random_store_token(),
            "receipt_token": maybe_null(rng.choice(["R1", "R1", "r1"])),
            "transaction_time": maybe_null(transaction_time),
            "amount": maybe_null(random_amount()),
            "user_role": rng.choice(SAMPLE_ROLES),
            "batch_date": maybe_null(
                rng.choice(
                    [transaction_time.date() + batch_lag] * 9 + [date(2025, 1, 5)]
                )
            ),
            "loaded_at": maybe_null(datetime(2025, 9, 1)),
        }
        facts_by_key[row["store_token"], row["transaction_id"]] = row

    raw_sales = []
    for arrival_no in sample_arrival_numbers(900):
        store_token, transaction_id = rng.choice(
            [
                rng.choice(list(facts_by_key)),
                (random_store_token(), key(rng.randrange(30))),
            ]
        )
        row = make_delivery_metadata(arrival_no) | {
            "store_token": store_token,
            "transaction_id": transaction_id,
            "receipt_token": rng.choice([None, "", "R1", "R2", "r" * 50 + "  "]),
            "transaction_time": rng.choice(
                [random_timestamp().isoformat(), "12/21/2024 2:00"]
            ),
            "amount": rng.choice([f"${random_amount()}"] * 5 + ["1", "1", "1,0", None]),
            "user_role": rng.choice(SAMPLE_ROLES),
        }
        if row["file_name"] in SAMPLE_FILE_NAMES[::2]:
            row |= {
                "store_token": perturb_token(store_token),
                "transaction_id": perturb_token(transaction_id),
            }
            if rng.random() < 0.05:
                row[rng.choice(["receipt_token", "transaction_time", "user_role"])] = (
                    "é" * 51
                )
        raw_sales.append(row)
    blank_row = {
        "arrival_no": 5,
        "file_name": "sales.csv",
        "delivered_at": datetime(2025, 11, 1),
    }

    return {
        FACT_SALES: list(facts_by_key.values()),
        RAW_SALES: [*raw_sales, blank_row],
        DIM_STORES: [
            {
                "store_token": key(0xA0 + i),
                "store_group": rng.choice(SAMPLE_STORE_GROUPS[:3]),
                "store_name": SAMPLE_STORE_NAMES[i % len(SAMPLE_STORE_NAMES)],
                "updated_at": maybe_null(datetime(2025, 9, 1)),
            }
            for i in [*range(10), 50]
        ],
        RAW_STORES: [
            make_delivery_metadata(arrival_no)
            | {
                "store_group": rng.choice(SAMPLE_STORE_GROUPS),
                "store_token": perturb_token(
                    key(0xA0 + rng.choice([0, 0, 0, 1, 2, 10, 11, 60]))
                ),
                "store_name": rng.choice(
                    [*SAMPLE_STORE_NAMES, None, None, "kiosk", "kiosk", "n" * 256]
                ),
            }
            for arrival_no in sample_arrival_numbers(300)
        ],
        BATCH_LOG: [
            {
                "file_name": f"logged_{20250901 + i}.csv",
                "batch_date": maybe_null(
                    date(2024, 12, 21) + timedelta(days=rng.randrange(70))
                ),
                "file_type": maybe_null("sales"),
                "processed_at": maybe_null(datetime(2025, 9, 1)),
                "total_rows": maybe_null(9),
                "valid_rows": maybe_null(rng.choice([8, 9])),
                "invalid_rows": maybe_null(1),
            }
            for i in range(120)
        ],
        INBOX_FILES: [
            {
                "file_name": pattern.format(i),
                "modified_at": datetime(2025, 10, 1),
                "header_line": header,
            }
            for i, header in enumerate(SAMPLE_HEADERS * 2)
            for pattern in (
                "sales_{}.csv",
                "sales_stores_{}.csv",
                "old/sales_{}.csv",
                "x{}.csv",
            )
        ],
    }
