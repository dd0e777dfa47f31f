"""Generate a small, random shop dataset with the edge cases that the table constraints allow.

Each large table is skewed, with one hot key holding about a third of its rows. The data includes orphaned rows, ties,
ids beyond 32 bits, inconsistent states, malformed requests, duplicate log rows, and rows that arrive weeks late.
"""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.support.rows import ZERO_ADDRESS, PASSWORD, at, order_body, wallet

_WORDS = [
    "Lamp",
    "lamp",
    "Oak",
    "Book",
    "Hook",
    "Kettle",
    "Kettles",
    "Desk",
    "50%",
    "a_b",
    "in\\out",
    '12"',
    "é",
    "🌿",
]
_CATEGORIES = ["Home", "HOME", "Home", "Lighting", "Bedding", "Aisle 2", "Aisle 10"]
_CATEGORIES += ["Ｚ", "🎁", "100%", "new_in", "Idle "]
_TERMS = [None, "", " ", "%", "_", "LAMP", "o_k", "k%e"]
_TERMS += ["50\\%", "a\\_b", "in\\", "in\\\\out", "\\desk", "🌿", ".*", "É"]
_TYPOS = ["lampp", "ketle", "kettlesss", "boook", "dsek", "zzzzz", "ettl", "hok"]
_STATES = [("CREATED", "Created")] * 9 + [
    ("CREATED", "Paid"),
    ("PENDING", "InDelivery"),
] * 2
_STATES += [("COMPLETE", "Delivered")] * 6
_INCONSISTENT_STATES = [
    ("PENDING", "Created"),
    ("PENDING", "Paid"),
    ("CREATED", "InDelivery"),
    ("complete", "Lost"),
]
_BAD_NUMBERS = [-1, None, True, "1", 1.0, 2.5, [1], 2**31, 2**63, 10**25]
_BAD_ADDRESSES = [
    "",
    None,
    7,
    "wallet",
    f"{wallet(1)}\n",
    f" {wallet(1)}",
    wallet(1)[:-1],
]
_BAD_BODIES = [
    None,
    "",
    "null",
    "{}",
    "[1]",
    '{"id": ',
    "{'id': 1}",
    '{"Id": 1, "requests": {}}',
    '{"requests": [7]}',
]
_PRICES = ["1.005", ".75", "+2", " 3.10 ", "1e2", "4.", "999999.99"]
_BAD_LINES = [
    "",
    "a,b",
    "a,b,1,2",
    ",b,1",
    "a||c,b,1",
    "a,,1",
    "a,b,",
    "a,b,nan",
    "a,b,0.004",
    '"a,b,1',
    "a,b,1e16",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)

    def pick_skewed(values: list) -> object:
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def maybe_inject(
        edge_cases: list, default: object, probability: float = 0.1
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else default

    def maybe_upper(text: str) -> str:
        return maybe_inject([text.upper()], text, 0.15)

    def build_log(payloads: list[tuple], intervals: list[timedelta]) -> list[tuple]:
        """Assign sequence numbers and timestamps, delay and duplicate some rows, and sort by arrival time."""
        rows, seq, event_time = [], 2**33, at()
        for payload in payloads:
            seq = seq + rng.choice([1, 2, 10**6])
            event_time = event_time + rng.choice(intervals)
            delay = maybe_inject(
                [timedelta(minutes=10), timedelta(days=2), timedelta(days=45)],
                timedelta(seconds=1.5),
                0.2,
            )
            rows += [(seq, event_time, event_time + delay, *payload)] * maybe_inject(
                [2, 3], 1
            )
        return sorted(rows, key=lambda row: row[2])

    product_ids = [*range(1, 39), 2**40, 2**40 + 1]
    names = {key: f"{' '.join(rng.sample(_WORDS, 2))} no{key}" for key in product_ids}
    names[3] = names[2].upper()
    names[4] = "Long " + "x" * 300
    products = [
        (key, names[key], Decimal(rng.randint(1, 9000)) / 100)
        for key in product_ids[:-1]
        if key != 7
    ]
    categories = list(enumerate(_CATEGORIES, 1))
    links = [
        (2 * key, rng.choice(product_ids), pick_skewed([*range(1, 12), 99]))
        for key in range(1, 90)
    ]

    emails = [f"{'é' if key % 7 == 0 else 'e'}{key}@shop.test" for key in range(30)]
    order_ids = [*range(1, 150), 2**35]
    orders, items, escrows, customers = [], [], [], {}
    for key in order_ids:
        status, state = (
            _STATES[0]
            if key == 1
            else maybe_inject(_INCONSISTENT_STATES, rng.choice(_STATES))
        )
        basket = {
            pick_skewed(product_ids[:30] + product_ids[-2:])
            for _ in range(maybe_inject([0, 60], rng.randint(1, 6)))
        }
        lines = [
            (
                key,
                product_id,
                Decimal(rng.choice(["2.50", "2.50", "3.99"])),
                rng.randint(0, 4),
            )
            for product_id in basket
        ]
        total = sum(price * quantity for *_, price, quantity in lines) + maybe_inject(
            [Decimal("0.10"), Decimal("0.11")], 0
        )
        created_at = maybe_inject(
            [at(hours=rng.randint(0, 30))],
            at(days=rng.randint(-150, 0), seconds=-0.5),
            0.4,
        )
        email = pick_skewed(emails)
        customers[key] = wallet(maybe_inject(list(range(30)), emails.index(email)))
        default_courier = (
            wallet(pick_skewed([50, 51, 52]))
            if state in ("InDelivery", "Delivered")
            else ZERO_ADDRESS
        )
        amount = maybe_inject([7, 10**29], int(total * 620_000_000_000_000))
        items += lines
        orders += maybe_inject(
            [[]],
            [(key, created_at, Decimal(total), status, maybe_upper(email))],
            0.03 * (key > 1),
        )
        escrow_row = (
            key,
            state,
            maybe_upper(customers[key]),
            maybe_inject([ZERO_ADDRESS, wallet(53)], default_courier, 0.1 * (key > 1)),
            amount,
        )
        escrows += maybe_inject([[]], [escrow_row], 0.03 * (key > 1))

    accounts = [
        (3 * key + 1, maybe_upper(email), "Ann", "Lee", maybe_inject([9], 2))
        for key, email in enumerate(emails[:20])
    ]
    accounts.append((100, accounts[1][1].swapcase(), "Twin", "x" * 257, 3))

    def make_order_command() -> tuple:
        key = pick_skewed(order_ids[:60])
        action = maybe_inject(
            ["refund"], rng.choice(["pay", "pick_up", "deliver"]), 0.02
        )
        fields = {"app": {"id": 5}, "id": maybe_inject(_BAD_NUMBERS, key, 0.05)}
        if action == "pick_up":
            courier = maybe_inject(
                [ZERO_ADDRESS, wallet(50).upper(), wallet(51)[2:]],
                wallet(pick_skewed([50, 51, 52])),
            )
            fields["address"] = maybe_inject(_BAD_ADDRESSES, courier)
        roles = maybe_inject(
            [None, [], [None], ["Customer"]],
            [None, "courier" if action == "pick_up" else "customer"],
            0.05,
        )
        actor = (
            None
            if action == "pick_up"
            else maybe_inject(
                [None, wallet(3), wallet(77)], maybe_upper(customers[key]), 0.3
            )
        )
        body = maybe_inject(_BAD_BODIES, json.dumps(fields), 0.05)
        return (
            action,
            roles,
            body,
            actor,
            maybe_inject([0, 10**16, 10**24], None, 0.3),
            maybe_inject([5], None, 0.5),
        )

    def make_order_requests() -> list[tuple]:
        entries = [
            (
                maybe_inject(_BAD_NUMBERS, pick_skewed(product_ids), 0.04),
                maybe_inject(_BAD_NUMBERS, rng.randint(0, 3), 0.04),
            )
            for _ in range(rng.randint(0, 5))
        ]
        body = maybe_inject(
            _BAD_BODIES,
            order_body(
                *entries, address=maybe_inject(_BAD_ADDRESSES, maybe_upper(wallet(2)))
            ),
        )
        email = pick_skewed(emails)
        return [
            (maybe_upper(email), body) for _ in range(maybe_inject([2, 6], 1, 0.15))
        ]

    def make_account_request() -> tuple:
        email = maybe_inject(
            [None, "", " ", "a@b.c", "@b.cd", "a@b.cd@e"],
            maybe_upper(pick_skewed(emails)),
            0.15,
        )
        action = maybe_inject(
            ["rename"],
            rng.choice(["register_customer", "register_courier", "delete"]),
            0.03,
        )
        # These passwords are dummy test values.
        password = maybe_inject(
            [None, "", "Short1a", "nocapitals1", "Aa1🌿🌿🌿🌿", "Žžžžžžž٣", "Aa1" * 86],
            PASSWORD,
            0.2,
        )
        return (
            action,
            email,
            maybe_inject([None, "", " "], "Bo", 0.05),
            maybe_inject([None, ""], "Yu", 0.05),
            password,
        )

    def make_upload() -> tuple:
        def make_csv_line() -> str:
            category_field = "|".join(
                maybe_upper(rng.choice([*_CATEGORIES, "Novel", "Rare"]))
                for _ in range(rng.randint(1, 3))
            )
            name = maybe_upper(
                maybe_inject([names[1]], f'New, "thing" {rng.randint(0, 90)}', 0.02)
            ).replace('"', '""')
            return maybe_inject(
                _BAD_LINES, f'{category_field},"{name}",{rng.choice(_PRICES)}', 0.08
            )

        line_ending = rng.choice(["\n", "\r\n", "\r"])
        text = line_ending.join(
            make_csv_line() for _ in range(rng.randint(1, 4))
        ) + rng.choice(["", line_ending])
        return (maybe_inject([None, "", "\n"], text),)

    def make_search_request() -> tuple:
        return (
            maybe_upper(pick_skewed(emails)),
            rng.choice(_TERMS + _TYPOS),
            maybe_inject(["home", "ING", "0\\%", "e_i"], None, 0.5),
        )

    request_intervals = [
        timedelta(seconds=seconds) for seconds in (0, 0, 1, 60, 60.001, 300, 1800)
    ]
    return {
        "products": products,
        "categories": categories,
        "product_categories": links,
        "shop_orders": orders,
        "order_items": items,
        "escrows": escrows,
        "accounts": accounts,
        "catalog_uploads": build_log(
            [make_upload() for _ in range(60)], request_intervals
        ),
        "order_requests": build_log(
            [request for _ in range(120) for request in make_order_requests()],
            request_intervals,
        ),
        "order_commands": build_log(
            [make_order_command() for _ in range(900)],
            request_intervals[:4] * 12 + [timedelta(days=2)] * 3,
        ),
        "account_requests": build_log(
            [make_account_request() for _ in range(150)], request_intervals
        ),
        "search_requests": build_log(
            [make_search_request() for _ in range(300)], request_intervals
        ),
    }
