"""A minimal in-memory reference database that applies calls and feed lines one at a time."""

import re
from copy import deepcopy
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from maitre.procedures.catalog import PROCEDURES
from maitre.schemas import BUSINESS_KEYS
from tests.support.tables import Rows

MONEY_LIMIT = Decimal("99999999.99")


class RejectionError(Exception):
    """Raised to abort a call or feed line with an outcome other than OK."""


def reject_if(condition, outcome: str) -> None:
    if condition:
        raise RejectionError(outcome)


def is_less_than(left, right) -> bool:
    return left is not None and right is not None and left < right


class SequentialDatabase:
    def __init__(self, tables: dict[str, Rows]):
        self.tables = deepcopy(tables)
        self.changes: list[tuple] = []

    def find(self, table: str, key, outcome: str | None = None) -> dict | None:
        found = min(self.holders(table, key), key=lambda row: row["id"], default=None)
        reject_if(outcome and found is None, outcome)
        return found

    def holders(self, table: str, key) -> Rows:
        column = BUSINESS_KEYS[table]
        return [
            row for row in self.tables[table] if key is not None and row[column] == key
        ]

    def add(self, table: str, **values) -> dict:
        if table in BUSINESS_KEYS:
            values["id"] = max((row["id"] for row in self.tables[table]), default=0) + 1
        self.tables[table].append(values)
        return values

    def migrate(self) -> None:
        for client in self.tables["restaurant_client"]:
            if client["client_code"] is None:
                known_codes = {1: "IvanovII", 2: "PetrovAA"}
                client["client_code"] = known_codes.get(
                    client["id"], f"Client_{client['id']}"
                )
        for order in self.tables["restaurant_order"]:
            if order["order_number"] is None:
                order["order_number"] = f"ЗКЗ-{str(order['id']).rjust(9, '0')[:9]}-23"

    def replay(self, enforce_grants: bool = False) -> Rows:
        log = []
        for call in sorted(self.tables["call_log"], key=lambda call: call["cmd_seq"]):
            role = call["role_name"] if enforce_grants else "restaurant_admin"
            has_manager_grant = (
                role == "restaurant_manager" and call["op"] != "ingredient_delete"
            )
            try:
                reject_if(call["op"] not in PROCEDURES, "UNKNOWN_OP")
                reject_if(
                    role != "restaurant_admin" and not has_manager_grant,
                    "EXECUTE_DENIED",
                )
                values = getattr(self, f"_{call['op']}")({**call, "role_name": role})
                result = {"outcome": "OK", **(values or {})}
            except RejectionError as error:
                result = {"outcome": str(error)}
            log.append(
                {key: call[key] for key in ("cmd_seq", "op", "sent_at")} | result
            )
        return log

    def load(self, run_time: datetime) -> Rows:
        kinds = ["client", "waiter", "dining_table", "dish", "ingredient"]
        kinds += ["recipe_link", "open_order", "order_reset"]
        self._run_time = run_time
        self._stored_waiters = {row["full_name"] for row in self.tables["waiter"]}
        lines = sorted(self.tables["load_feed"], key=lambda line: line["line_id"])
        log = [
            {**line, "outcome": "IGNORED"}
            for line in lines
            if line["kind"] not in kinds
        ]
        for line in (line for kind in kinds for line in lines if line["kind"] == kind):
            try:
                getattr(self, f"_load_{line['kind']}")(line)
                log.append({**line, "outcome": "OK"})
            except RejectionError as error:
                log.append({**line, "outcome": str(error)})
        return log

    def _note(self, call: dict, change_type: str, table: str, row: dict) -> None:
        ids = (row["id"], None) if "id" in row else tuple(row.values())[:2]
        self.changes.append((call["cmd_seq"], table, ids[0], change_type, ids[1]))

    def _insert(self, call: dict, table: str, **values) -> dict:
        row = self.add(table, **values)
        self._note(call, "insert", table, row)
        return row

    def _restaurant_table_insert(self, call):
        reject_if(self.find("restaurant_table", call["table_number"]), "TABLE_EXISTS")
        self._insert(
            call,
            "restaurant_table",
            **_select_columns(call, "table_number", "seats_count"),
        )

    def _reservation_insert_auto(self, call):
        client = self.find("restaurant_client", call["client_code"], "CLIENT_NOT_FOUND")
        table = self.find("restaurant_table", call["table_number"], "TABLE_NOT_FOUND")
        reject_if(is_less_than(call["guests_count"], 1), "GUESTS_BELOW_ONE")
        reject_if(
            is_less_than(table["seats_count"], call["guests_count"]), "OVER_CAPACITY"
        )
        reject_if(
            is_less_than(call["planned_visit_at"], call["created_at"]),
            "VISIT_BEFORE_CREATION",
        )
        number = call["created_at"] and self._next_number(
            f"БР/{call['created_at']:%y}/"
        )
        reservation = self._insert(
            call,
            "reservation",
            reservation_number=number,
            client_id=client["id"],
            status="active",
            **_select_columns(call, "created_at", "planned_visit_at", "guests_count"),
        )
        self._insert(
            call,
            "reservation_tables",
            reservation_id=reservation["id"],
            table_id=table["id"],
        )
        return {"reservation_number": number}

    def _next_number(self, prefix: str) -> str:
        numbers = [
            row["reservation_number"] or "" for row in self.tables["reservation"]
        ]
        counters = [number[6:16] for number in numbers if number.startswith(prefix)]
        reject_if(
            not all(re.fullmatch("[0-9]+", text) for text in counters),
            "ERR_BAD_SEQUENCE",
        )
        counter = max(map(int, counters), default=0) + 1
        reject_if(counter >= 2**31, "ERR_BAD_SEQUENCE")
        return f"{prefix}{counter:010d}"

    def _ingredient_delete(self, call):
        ingredient = self.find(
            "ingredient", call["ingredient_name"], "INGREDIENT_NOT_FOUND"
        )
        referenced_ids = {
            link["ingredient_id"] for link in self.tables["menu_ingredient"]
        }
        reject_if(ingredient["id"] in referenced_ids, "INGREDIENT_IN_USE")
        self.tables["ingredient"].remove(ingredient)
        self._note(call, "delete", "ingredient", ingredient)

    def _menu_ingredient_insert(self, call):
        dish = self.find("menu", call["menu_name"], "DISH_NOT_FOUND")
        ingredient = self.find(
            "ingredient", call["ingredient_name"], "INGREDIENT_NOT_FOUND"
        )
        link = {"menu_id": dish["id"], "ingredient_id": ingredient["id"]}
        reject_if(link in self.tables["menu_ingredient"], "LINK_EXISTS")
        reject_if(call["role_name"] == "restaurant_manager", "INSERT_DENIED")
        self._insert(call, "menu_ingredient", **link)

    def _order_add_item_recalc(self, call):
        order = self.find("restaurant_order", call["order_number"], "ORDER_NOT_FOUND")
        dish = self.find("menu", call["menu_name"], "DISH_NOT_FOUND")
        reject_if(is_less_than(call["quantity"], 1), "QUANTITY_BELOW_ONE")
        new_item = {
            "order_id": order["id"],
            "menu_id": dish["id"],
            "quantity": call["quantity"],
        }
        new_item["item_price"] = dish["price"]
        items = [
            item
            for item in self.tables["order_items"]
            if item["order_id"] == order["id"]
        ]
        total = sum(
            (item["quantity"] or 0) * (item["item_price"] or 0)
            for item in [*items, new_item]
        )
        reject_if(abs(total) > MONEY_LIMIT, "ERR_TOTAL_OVERFLOW")
        self._insert(call, "order_items", **new_item)
        order["total_price"] = total
        self._note(call, "update", "restaurant_order", order)
        return {"total_price": total}

    def _reservation_cancel(self, call):
        first_match = self.find(
            "reservation", call["reservation_number"], "RESERVATION_NOT_FOUND"
        )
        reject_if(first_match["planned_visit_at"] is None, "RESERVATION_NOT_FOUND")
        deadline = first_match["planned_visit_at"] - timedelta(days=1)
        reject_if(is_less_than(deadline, call["cancelled_at"]), "CANCEL_TOO_LATE")
        for reservation in self.holders("reservation", call["reservation_number"]):
            reservation.update(status="cancelled", cancelled_at=call["cancelled_at"])
            self._note(call, "update", "reservation", reservation)

    def _reservation_item_insert(self, call):
        reservation = self.find(
            "reservation", call["reservation_number"], "RESERVATION_NOT_FOUND"
        )
        dish = self.find("menu", call["menu_name"], "DISH_NOT_FOUND")
        reject_if(is_less_than(call["quantity"], 1), "QUANTITY_BELOW_ONE")
        if visit := reservation["planned_visit_at"]:
            since_midnight = visit - visit.replace(
                hour=0, minute=0, second=0, microsecond=0
            )
            arrival_micros = since_midnight // timedelta(microseconds=1)
            reject_if(
                is_less_than(call["serve_time"], arrival_micros), "SERVE_BEFORE_VISIT"
            )
        ids = {"reservation_id": reservation["id"], "menu_id": dish["id"]}
        self._insert(
            call,
            "reservation_items",
            **ids,
            **_select_columns(call, "quantity", "serve_time"),
        )

    def _add_if_absent(self, table: str, key, **values) -> None:
        reject_if(key is None, "REJECTED")
        reject_if(self.find(table, key), "EXISTS")
        self.add(table, **{BUSINESS_KEYS[table]: key}, **values)

    def _load_client(self, line):
        details = _select_columns(line, "full_name", "passport", "card_number")
        self._add_if_absent(
            "restaurant_client", _check_key_length(line["client_code"], 20), **details
        )

    def _load_waiter(self, line):
        reject_if(line["waiter_name"] is None, "REJECTED")
        reject_if(line["waiter_name"] in self._stored_waiters, "EXISTS")
        self.add("waiter", full_name=line["waiter_name"])

    def _load_dining_table(self, line):
        seats = _parse_decimal(line["seats_count"], "[+-]?[0-9]+")
        reject_if(seats and not -(2**31) <= seats < 2**31, "REJECTED")
        self._add_if_absent("restaurant_table", line["table_number"], seats_count=seats)

    def _load_dish(self, line):
        price = _parse_decimal(line["price"], r"[+-]?[0-9]+(\.[0-9]+)?")
        reject_if(price and abs(price) > MONEY_LIMIT, "REJECTED")
        self._add_if_absent("menu", line["menu_name"], price=price)

    def _load_ingredient(self, line):
        self._add_if_absent(
            "ingredient", _check_key_length(line["ingredient_name"], 100)
        )

    def _load_recipe_link(self, line):
        link = {
            "menu_id": self.find("menu", line["menu_name"], "NO_MATCH")["id"],
            "ingredient_id": self.find(
                "ingredient", line["ingredient_name"], "NO_MATCH"
            )["id"],
        }
        reject_if(link in self.tables["menu_ingredient"], "EXISTS")
        self.add("menu_ingredient", **link)

    def _load_open_order(self, line):
        number = _check_key_length(line["order_number"], 20)
        reject_if(self.find("restaurant_order", number), "EXISTS")
        client = self.find("restaurant_client", line["client_code"], "NO_MATCH")
        waiter = self.find("waiter", line["waiter_name"], "NO_MATCH")
        reject_if(len(self.holders("waiter", line["waiter_name"])) > 1, "AMBIGUOUS")
        foreign_keys = {"client_id": client["id"], "waiter_id": waiter["id"]}
        defaults = {"order_time": self._run_time, "total_price": 0}
        self.add("restaurant_order", order_number=number, **foreign_keys, **defaults)

    def _load_order_reset(self, line):
        order = self.find("restaurant_order", line["order_number"], "NO_MATCH")
        order["total_price"] = 0
        items = self.tables["order_items"]
        items[:] = [item for item in items if item["order_id"] != order["id"]]


def _select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def _check_key_length(key: str | None, max_length: int) -> str:
    reject_if(key is None or len(key.rstrip(" ")) > max_length, "REJECTED")
    return key


def _parse_decimal(text: str | None, pattern: str) -> Decimal | None:
    if text is None:
        return None
    reject_if(not re.fullmatch(pattern, text.strip(" ")), "REJECTED")
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
