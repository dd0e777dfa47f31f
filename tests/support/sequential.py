"""A pure-Python reference model that processes requests sequentially, used to verify the distributed jobs."""

from __future__ import annotations

import csv
import json
import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from decimal import ROUND_HALF_UP, Context, Decimal
from types import SimpleNamespace

from cartloom.schemas import SCHEMAS, STORED_TABLES
from tests.support.rows import ZERO_ADDRESS

_EXACT_CONTEXT = Context(prec=20_000, rounding=ROUND_HALF_UP)


def parse_csv_records(content: str | None) -> list[list[str]]:
    lines = re.findall(r"([^\r\n]*)(?:\r\n|\r|\n)|([^\r\n]+)", content or "")
    return [
        next(csv.reader([terminated or unterminated]), [])
        for terminated, unterminated in lines
    ]


def parse_price(text: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return None
    price = _EXACT_CONTEXT.quantize(
        max(Decimal(0), min(Decimal(text), Decimal(10**17))), Decimal("0.01")
    )
    return price if 0 < price < 10**16 else None


def parse_json_object(body: str | None) -> dict:
    try:
        document = json.loads(body or "", parse_constant=int)
    except ValueError:
        return {}
    return document if isinstance(document, dict) else {}


def matches_term(text: str, term: str) -> bool:
    tokens = re.findall(r"\\.|.", f"%{term}%", re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return re.fullmatch(regex, text, re.DOTALL) is not None


def _is_unsigned_int(value: object, bits: int = 63) -> bool:
    return type(value) is int and 0 <= value < 2**bits


def _parse_wallet(value: object) -> str | None:
    match = isinstance(value, str) and re.fullmatch(
        r"(?:0x)?([0-9a-f]{40})", value.lower()
    )
    return f"0x{match[1]}" if match else None


class SequentialShop:
    """In-memory shop initialized from ``tables``. Each per-log ``run_*`` method replays it and returns the verdicts."""

    def __init__(self, tables: Mapping[str, Sequence[tuple]]) -> None:
        self._tables = {
            name: [
                SimpleNamespace(**dict(zip(schema.names, row, strict=True)))
                for row in tables.get(name, [])
            ]
            for name, schema in SCHEMAS.items()
        }
        self.imported: list[tuple] = []
        self.rejected_uploads: dict[int, list[list[str]]] = {}
        self.created_seqs: dict[int, int] = {}

    def rows(self, table_name: str) -> list[tuple]:
        return [tuple(vars(row).values()) for row in self._tables[table_name]]

    def stored(self) -> dict[str, list[tuple]]:
        return {name: self.rows(name) for name in STORED_TABLES}

    def _in_turn(self, log_name: str) -> list[SimpleNamespace]:
        rows_by_key = {
            getattr(row, SCHEMAS[log_name].names[0]): row
            for row in self._tables[log_name]
        }
        return [rows_by_key[key] for key in sorted(rows_by_key)]

    def _last_id(self, *table_names: str) -> int:
        return max(
            (
                getattr(row, SCHEMAS[name].names[0])
                for name in table_names
                for row in self._tables[name]
            ),
            default=0,
        )

    def _insert(self, table_name: str, *values: object) -> SimpleNamespace:
        self._tables[table_name].append(
            SimpleNamespace(**dict(zip(SCHEMAS[table_name].names, values, strict=True)))
        )
        return self._tables[table_name][-1]

    def line_errors(self) -> list[tuple]:
        existing_names = {row.name.lower() for row in self._tables["products"]}
        return [
            (upload.upload_id, line_no, error)
            for upload in self._in_turn("catalog_uploads")
            for line_no, error in self._line_faults(
                parse_csv_records(upload.content), existing_names
            )
        ]

    @staticmethod
    def _line_faults(
        records: list[list[str]], existing_names: set[str]
    ) -> Iterator[tuple[int, str]]:
        seen_names = set()
        for line_no, fields in enumerate(records):
            category_field, name, price = fields if len(fields) == 3 else ("", "", "")
            if "" in (name, *category_field.split("|")):
                yield line_no, f"Incorrect number of values on line {line_no}."
            elif parse_price(price) is None:
                yield line_no, f"Incorrect {'price' if price else 'quantity'} on line {line_no}."
            elif name.lower() in existing_names or name.lower() in seen_names:
                yield line_no, f"Product {name} already exists."
            seen_names.add(name.lower())

    def run_uploads(self) -> list[tuple]:
        existing_names = {row.name.lower() for row in self._tables["products"]}
        categories_by_name = {
            row.name.lower(): row
            for row in sorted(
                self._tables["categories"], key=lambda row: -row.category_id
            )
        }
        product_id = self._last_id("products")
        link_id = self._last_id("product_categories")
        verdicts = []
        for upload in self._in_turn("catalog_uploads"):
            records = parse_csv_records(upload.content)
            missing_file_error = (
                "Field file is missing." if upload.content is None else None
            )
            _, error = next(
                self._line_faults(records, existing_names), (None, missing_file_error)
            )
            verdicts.append((upload.upload_id, len(records), error))
            if error:
                self.rejected_uploads[upload.upload_id] = records
                continue
            for line_no, (category_field, name, price) in enumerate(records):
                product_id += 1
                existing_names.add(name.lower())
                self._insert("products", product_id, name, parse_price(price))
                for category in category_field.split("|"):
                    if category.lower() not in categories_by_name:
                        categories_by_name[category.lower()] = self._insert(
                            "categories", self._last_id("categories") + 1, category
                        )
                    link_id += 1
                    self._insert(
                        "product_categories",
                        link_id,
                        product_id,
                        categories_by_name[category.lower()].category_id,
                    )
                canonical_names = sorted(
                    categories_by_name[category.lower()].name
                    for category in category_field.split("|")
                )
                self.imported.append(
                    (
                        product_id,
                        upload.upload_id,
                        line_no,
                        name,
                        parse_price(price),
                        canonical_names,
                    )
                )
        return verdicts

    @staticmethod
    def _order_faults(body: dict, prices: Mapping[int, Decimal]) -> Iterator[str]:
        if not isinstance(body.get("requests"), list):
            yield "Field requests is missing."
        for position, entry in enumerate(body["requests"]):
            entry = entry if isinstance(entry, dict) else {}
            checks = {
                "Product id is missing": "id" in entry,
                "Product quantity is missing": "quantity" in entry,
                "Invalid product id": _is_unsigned_int(entry.get("id")),
                "Invalid product quantity": _is_unsigned_int(
                    entry.get("quantity"), bits=31
                ),
                "Invalid product": _is_unsigned_int(entry.get("id"))
                and entry["id"] in prices,
            }
            yield from (
                f"{message} for request number {position}."
                for message, passed in checks.items()
                if not passed
            )
        if not _parse_wallet(body.get("address")):
            yield (
                "Field address is missing."
                if body.get("address", "") == ""
                else "Invalid address."
            )

    def run_order_requests(self) -> list[tuple]:
        prices = {row.product_id: row.price for row in self._tables["products"]}
        order_id = self._last_id("shop_orders", "order_items", "escrows")
        verdicts = []
        for request in self._in_turn("order_requests"):
            body = parse_json_object(request.body)
            error = next(self._order_faults(body, prices), None)
            verdicts.append((request.seq, error))
            if error is None:
                order_id, total = order_id + 1, Decimal(0)
                for product_id in {entry["id"] for entry in body["requests"]}:
                    quantity = sum(
                        entry["quantity"]
                        for entry in body["requests"]
                        if entry["id"] == product_id
                    )
                    total += prices[product_id] * quantity
                    self._insert(
                        "order_items",
                        order_id,
                        product_id,
                        prices[product_id],
                        quantity,
                    )
                self._insert(
                    "shop_orders", order_id, request.ts, total, "CREATED", request.email
                )
                self._insert(
                    "escrows",
                    order_id,
                    "Created",
                    _parse_wallet(body["address"]),
                    ZERO_ADDRESS,
                    int(total * 100) * 62 * 10**11,
                )
        return verdicts

    @staticmethod
    def _command_checks(
        command: SimpleNamespace,
        body: dict,
        order: SimpleNamespace | None,
        escrow: SimpleNamespace | None,
    ) -> Iterator[tuple[object, str]]:
        """Yield (condition, error message) pairs in validation order. Each check assumes the earlier ones passed."""
        yield command.action in ("pay", "pick_up", "deliver"), "Unknown action."
        role = "courier" if command.action == "pick_up" else "customer"
        yield role in (command.caller_roles or []), "Missing Authorization Header"
        yield "id" in body, "Missing order id."
        yield order and escrow, "Invalid order id."
        if command.action == "pay":
            yield escrow.state == "Created", "Transfer already complete."
            cost = int(escrow.amount_wei) + int(command.fee_wei or 0)
            yield command.balance_wei is None or command.balance_wei >= cost, "Insufficient funds"
        elif command.action == "pick_up":
            yield order.status == "CREATED", "Invalid order id."
            yield body.get("address", "") != "", "Missing address."
            yield _parse_wallet(body["address"]), "Invalid address."
            yield escrow.state == "Paid", "Transfer not complete."
            yield escrow.courier_address == ZERO_ADDRESS, "Delivery not complete."
        else:
            yield order.status == "PENDING", "Invalid order id."
            yield str(
                command.actor_address
            ).lower() == escrow.customer_address.lower(), "Invalid customer account."
            yield escrow.state != "Created", "Transfer not complete."
            yield escrow.state == "InDelivery" and escrow.courier_address != ZERO_ADDRESS, "Delivery not complete."

    def run_commands(self) -> list[tuple]:
        orders, escrows = (
            {row.order_id: row for row in self._tables[name]}
            for name in ("shop_orders", "escrows")
        )
        verdicts = []
        for command in self._in_turn("order_commands"):
            body = parse_json_object(command.body)
            order_id = body["id"] if _is_unsigned_int(body.get("id")) else None
            order, escrow = orders.get(order_id), escrows.get(order_id)
            error = next(
                (
                    message
                    for passed, message in self._command_checks(
                        command, body, order, escrow
                    )
                    if not passed
                ),
                None,
            )
            verdicts.append((command.seq, order_id, error))
            if error is None and command.action == "pay":
                escrow.state = "Paid"
            elif error is None and command.action == "pick_up":
                order.status, escrow.state, escrow.courier_address = (
                    "PENDING",
                    "InDelivery",
                    _parse_wallet(body["address"]),
                )
            elif error is None:
                order.status, escrow.state = "COMPLETE", "Delivered"
        return verdicts

    @staticmethod
    def _sign_up_faults(request: SimpleNamespace, email_exists: bool) -> Iterator[str]:
        if request.action not in ("register_customer", "register_courier"):
            yield "Unknown action."
        for name in ("forename", "surname", "email", "password"):
            if not getattr(request, name):
                yield f"Field {name} is missing."
        local_part, domain, *_ = f"{request.email}@".split("@")
        if not local_part or "." not in domain[1:-2]:
            yield "Invalid email."
        if not (
            8 <= len(request.password) <= 256
            and {"Ll", "Lu", "Nd"} <= set(map(unicodedata.category, request.password))
        ):
            yield "Invalid password."
        if email_exists:
            yield "Email already exists."

    def run_account_requests(self) -> list[tuple]:
        user_id = self._last_id("accounts")
        verdicts = []
        accounts_by_email = {}
        for account in self._tables["accounts"]:
            accounts_by_email.setdefault(account.email.lower(), []).append(account)
        for request in self._in_turn("account_requests"):
            email = request.email and request.email.lower()
            if request.action == "delete":
                deleted_ids = [
                    account.user_id for account in accounts_by_email.pop(email, [])
                ]
                verdicts.append(
                    (
                        request.seq,
                        min(deleted_ids, default=None),
                        None if deleted_ids else "Unknown user.",
                    )
                )
            elif error := next(
                self._sign_up_faults(request, email in accounts_by_email), None
            ):
                verdicts.append((request.seq, None, error))
            else:
                user_id = user_id + 1
                role_id = 2 if request.action == "register_customer" else 3
                accounts_by_email[email] = [
                    self._insert(
                        "accounts",
                        user_id,
                        request.email,
                        request.forename,
                        request.surname,
                        role_id,
                    )
                ]
                self.created_seqs[user_id] = request.seq
                verdicts.append((request.seq, user_id, None))
        self._tables["accounts"] = [
            account for accounts in accounts_by_email.values() for account in accounts
        ]
        return verdicts

    def run_all(self) -> SequentialShop:
        for run in (
            self.run_account_requests,
            self.run_uploads,
            self.run_order_requests,
            self.run_commands,
        ):
            run()
        return self
