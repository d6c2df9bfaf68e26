"""Synthetic edge-case test data: a small ledger and a delivery of raw files.

Timestamps lie on or just off a six-hour grid, so ties and intervals of exactly 24, 72 or 720 hours
are common. Ids are not in time order. One account is a hub and one transfer has many duplicates.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from ledgerlens.model import PATTERN_IDS
from tests.support import make_transfer

HUB_ACCOUNT = "7000C1EA0"
CUSTOMERS = ["8000EBD30", "8016BBF90", "800128AC0", "80012FE00"]
ACCOUNTS = [*CUSTOMERS, "", " A", "a", "A", "é", "é", "￮", "😀", "1e3", "1000"]
ACCOUNTS += [f"N{number}" for number in range(22)]
BANKS = ["001", "1", "002", "010", "", "020", "030", "404"]
CURRENCIES = ["US Dollar"] * 6 + ["Euro"] * 3 + ["Yen", "euro", ""]
PAYMENT_FORMS = ["ACH", "Cash", "Wire", "Cheque", "", " Wire", "振込"]
AMOUNTS = [
    "800",
    "1000",
    "1000",
    "799.99",
    "1000.01",
    "3200",
    "4000",
    "5000",
    "9000",
    "9999.99",
]
EDGE_CASE_AMOUNTS = ["0", "-1000", "10000", "0.01", "123456789012.34"]
LABELS = [10] * 40 + [*PATTERN_IDS.values(), None, None, 0, 19, 99]
TIME_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 0, 0, 0, 60, -0.000001, 90)
]

HEADER = "time,from bank,from,to bank,to,received,in,sent,in,form,flag"

# Deliberately corrupted field values, keyed by field index in the CSV line.
CORRUPTIONS = {
    0: [
        "2022/9/1 0:5",
        " 2022/09/04 \t00:30 ",
        "2022/02/30 00:00",
        "0000/01/01 00:00",
        "x",
        "",
    ],
    1: ["new bank", '"001"', ""],
    2: ["NEW1", '"NEW,2"', "NULL"],
    5: ["2.675", "1e3", "-.125", "nan", "1e18", "", "12.5d"],
    7: ["+7.", " 0.005 ", "inf", '"1,000.00"', "1_000"],
    9: ['"Wire, urgent"', '"Cheque ""crossed"""', "Giro\\post", '""'],
    10: ["-0", " +12 ", "1.0", "yes", "", "0,extra,fields"],
}


def to_csv_line(row: dict, flag: int = 0) -> str:
    """Format a transfer as a CSV line of an input file."""
    columns = [
        "source_bank",
        "source_account",
        "dest_bank",
        "dest_account",
        "amount_received",
    ]
    columns += ["currency_received", "amount_sent", "currency_sent", "form_of_payment"]
    timestamp = f"{row['txn_time']:%Y/%m/%d %H:%M}"
    return ",".join([timestamp, *(str(row[column]) for column in columns), str(flag)])


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    base_transfers = [_random_transfer(rng) for _ in range(620)]
    transfers = [_inject_nulls(row, rng) for row in base_transfers]
    transfers += [
        make_transfer(0, 6, "N1", "N2", "4000", currency_received="Euro", pattern_id=18)
    ] * 30
    transfers += rng.sample(transfers, 20)
    transfers += [
        make_transfer(0, 300, *rng.sample(ACCOUNTS[4:13], 2)) for _ in range(45)
    ]
    for extreme_time in (
        datetime.min,
        datetime(1969, 12, 31, 23, 55),
        datetime(9999, 12, 31, 23, 50),
    ):
        account_pairs = [(name, "N3") for name in CUSTOMERS] + [
            ("N3", name) for name in CUSTOMERS
        ]
        times = [
            extreme_time + timedelta(minutes=minute)
            for minute in (0, 1, 2, 3, 3, 4, 5, 6)
        ]
        transfers += [
            make_transfer(0, 0, *pair, txn_time=time)
            for pair, time in zip(account_pairs, times)
        ]
    transfers += [
        make_transfer(0, 7, "RICH", "RICH", "999999999999999000", pattern_id=11)
    ] * 2
    for dormant_account, gap_hours in (("S1", 720), ("S2", 719.99), ("S3", 2000)):
        transfers += [
            make_transfer(0, hour, dormant_account, "N5")
            for hour in (-gap_hours, 0, 0, 24, 24.01)
        ]
    for sender, first_week, spike_amount in (
        ("V1", 8, "1000.01"),
        ("V2", 8, "1000"),
        ("V3", 9, "5000"),
    ):
        transfers += [
            make_transfer(0, -168 * week, sender, "N7")
            for week in (first_week, 3, 2, 1)
        ]
        transfers += [make_transfer(0, 0, sender, "N7", spike_amount)]
    transfers += [
        make_transfer(0, 500 + hop, f"C{hop}", f"C{hop + 1}") for hop in range(5)
    ]
    transfers += [
        make_transfer(0, 499, "N6", "C0", pattern_id=15),
        make_transfer(0, 1, "FAR1", "FAR2"),
    ]
    ids = rng.sample([*range(-20, 900), *range(2**40, 2**40 + 200)], len(transfers))
    transfers = [
        {**row, "transaction_id": txn_id} for row, txn_id in zip(transfers, ids)
    ]

    raw_transfers = [_random_transfer(rng) for _ in range(70)] + base_transfers[:15]
    account_types = [
        "Individual",
        "Individual",
        "Corporate",
        "Corporate",
        "Government",
        "corporate",
        None,
    ]
    return {
        "transfers": transfers,
        "banks": [
            ("001", "Chase", "USA"),
            ("1", "Chase", "Japan"),
            ("002", None, "UK"),
            ("010", "Citi", None),
            ("", "", ""),
            ("020", "Crédit", "uk"),
            ("030", "HSBC", "USA"),
            ("999", "Idle", "France"),
        ],
        "bank_accounts": [
            (account, rng.choice(account_types), rng.choice([*BANKS, None]))
            for account in [
                HUB_ACCOUNT,
                *ACCOUNTS[:-3],
                "S1",
                "S2",
                "C5",
                "FAR1",
                "IDLE",
            ]
        ],
        "laundering_patterns": [
            *(
                (pattern_id, name)
                for name, pattern_id in PATTERN_IDS.items()
                if pattern_id < 15
            ),
            (16, "FAN-IN"),
            (17, None),
            (18, "CYCLE"),
        ],
        "transfer_patterns": sorted(
            {(rng.choice([*ids[:40], 5000]), rng.randint(10, 19)) for _ in range(70)}
        ),
        "transfer_lines": _generate_transfer_lines(raw_transfers, rng),
        "pattern_lines": _generate_pattern_lines(raw_transfers, rng),
    }


def generate_clustered_transfers(num_clusters: int = 100, seed: int = 2) -> list[dict]:
    """Generate small, disjoint clusters of accounts. In some, only ids break timestamp ties."""
    rng = random.Random(seed)
    hour_grids = [
        [0],
        [0, 72],
        [0, 24, 48, 72, 96],
        range(0, 160, 12),
        [0, 1, 720, 721, 744, 745],
    ]
    rows = []
    for cluster_id in range(num_clusters):
        num_accounts = rng.choice([3, 4, 6, 8, 14])
        hour_grid = rng.choice(hour_grids)
        is_ring = rng.random() < 0.4
        start_hour = rng.randrange(200)
        for _ in range(rng.randrange(4, 70)):
            source = rng.randrange(num_accounts)
            dest = (
                (source + 1) % num_accounts if is_ring else rng.randrange(num_accounts)
            )
            account_pair = f"{source} of {cluster_id}", f"{dest} of {cluster_id}"
            row = make_transfer(
                0,
                start_hour + rng.choice(hour_grid),
                *account_pair,
                rng.choice(AMOUNTS),
            )
            row["txn_time"] += rng.choice(TIME_OFFSETS)
            rows.append({**row, "pattern_id": rng.choice(LABELS)})
    rng.shuffle(rows)
    return [
        {**row, "transaction_id": 97 * index}
        for index, row in enumerate(rows, start=-900)
    ]


def _random_transfer(rng: random.Random) -> dict:
    def pick_account() -> str:
        return HUB_ACCOUNT if rng.random() < 0.25 else rng.choice(ACCOUNTS)

    time_slot = (
        rng.randrange(-14, 26) if rng.random() < 0.9 else 40 * rng.randrange(-6, 4)
    )
    source = pick_account()
    currency = rng.choice(CURRENCIES)
    amount = rng.choice(AMOUNTS if rng.random() < 0.9 else EDGE_CASE_AMOUNTS)
    row = make_transfer(
        0,
        6 * time_slot,
        source,
        source if rng.random() < 0.15 else pick_account(),
        amount,
    )
    row["txn_time"] += rng.choice(TIME_OFFSETS)
    row.update(source_bank=rng.choice(BANKS), dest_bank=rng.choice(BANKS))
    row.update(form_of_payment=rng.choice(PAYMENT_FORMS), pattern_id=rng.choice(LABELS))
    row.update(currency_sent=currency, currency_received=currency)
    if rng.random() < 0.3:
        rate = Decimal(rng.choice([90, 90, 91, 93, 85, 200, 1])) / 100
        amount_received = (row["amount_sent"] * rate).quantize(Decimal("0.01"))
        row.update(
            amount_received=amount_received, currency_received=rng.choice(CURRENCIES)
        )
    return row


def _inject_nulls(row: dict, rng: random.Random) -> dict:
    return {
        column: None if rng.random() < 0.02 else value for column, value in row.items()
    }


def _number_and_shuffle_lines(
    files: dict[str, list[str]], rng: random.Random
) -> list[tuple]:
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return rng.sample(rows, len(rows))


def _generate_transfer_lines(transfers: list[dict], rng: random.Random) -> list[tuple]:
    lines = [to_csv_line(row, flag=int(rng.random() < 0.3)) for row in transfers]
    for field_index, values in CORRUPTIONS.items():
        for value in values:
            fields = to_csv_line(rng.choice(transfers)).split(",")
            lines.append(
                ",".join([*fields[:field_index], value, *fields[field_index + 1 :]])
            )
    lines += [
        "",
        HEADER,
        "a,b,c",
        lines[0].rsplit(",", 1)[0],
        '"a,b,c,d,e,f",g,h,i,j,k',
    ]
    lines += [lines[1]] * 15
    rng.shuffle(lines)
    files = {
        "b.csv": [HEADER, *lines[:70]],
        "B 10%+.csv": lines[70:110],
        "é/a=1.csv": [HEADER, *lines[110:]],
        "header only.csv": [HEADER],
    }
    return _number_and_shuffle_lines(files, rng)


def _generate_pattern_lines(transfers: list[dict], rng: random.Random) -> list[tuple]:
    def make_block(name: str, is_closed: bool = True) -> list[str]:
        block_transfers = [
            *rng.sample(transfers[:20], 3),
            transfers[1],
            _random_transfer(rng),
        ]
        body = [to_csv_line(row, flag=1) for row in block_transfers] + [
            "",
            "not,a,transfer",
        ]
        footer = [
            f"END LAUNDERING ATTEMPT - {name}",
            to_csv_line(transfers[30]),
        ] * is_closed
        return [
            f"BEGIN LAUNDERING ATTEMPT - {name}",
            *rng.sample(body, len(body)),
            *footer,
        ]

    first_file = (
        make_block("CYCLE: remark")
        + make_block("FAN-IN", False)
        + make_block("stack")
        + make_block("STACK", False)
    )
    second_file = [
        to_csv_line(transfers[31]),
        "BEGIN LAUNDERING ATTEMPT - RANDOM",
        *make_block("STACKED"),
    ]
    second_file += (
        make_block("GATHER-SCATTER (checked)", False) + [to_csv_line(transfers[2])] * 14
    )
    return _number_and_shuffle_lines({"p1.txt": first_file, "p2.txt": second_file}, rng)
