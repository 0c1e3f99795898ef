"""A small made-up tea shop whose figures the tests work out by hand."""

from __future__ import annotations

import datetime as dt


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def tea_shop() -> dict[str, list[tuple]]:
    """Four orders over five months: one late, one unpaid and still on its way, one paid in two
    parts; a category without translation and an item without freight."""
    return {
        "market_orders": [
            ("t-11", "b-1", "delivered", ts("2018-03-03 09:00"), None, None, ts("2018-03-06 21:00"), ts("2018-03-15 00:00")),
            ("t-12", "b-2", "delivered", ts("2018-03-20 08:00"), None, None, ts("2018-04-01 08:00"), ts("2018-03-30 00:00")),
            ("t-13", "b-3", "shipped", ts("2018-05-09 12:00"), None, None, None, ts("2018-05-25 00:00")),
            ("t-14", "b-4", "delivered", ts("2018-07-01 06:00"), None, None, ts("2018-07-03 06:00"), ts("2018-07-12 00:00")),
        ],
        "order_payments": [
            ("t-11", 1, "voucher", 1, 12.5),
            ("t-11", 2, "debit_card", 1, 30.0),
            ("t-12", 1, "boleto", 1, 75.25),
            ("t-14", 1, "debit_card", 1, 18.0),
        ],
        "order_items": [
            ("t-11", 1, "k-tea", "m-1", ts("2018-03-05 00:00"), 20.0, 5.5),
            ("t-11", 2, "k-cup", "m-1", ts("2018-03-05 00:00"), 10.0, 7.0),
            ("t-12", 1, "k-tea", "m-1", ts("2018-03-22 00:00"), 30.0, 4.25),
            ("t-12", 2, "k-tea", "m-1", ts("2018-03-22 00:00"), 30.0, 4.25),
            ("t-14", 1, "k-cup", "m-1", ts("2018-07-02 00:00"), 9.5, None),
        ],
        "products": [
            ("k-tea", "chas", None, None, None, None, None, None, None),
            ("k-cup", "xicaras", None, None, None, None, None, None, None),
        ],
        "category_translation": [("chas", "teas")],
        "customers": [
            ("b-1", "n-1", "40010", "salvador", "BA"),
            ("b-2", "n-2", "88010", "florianopolis", "SC"),
            ("b-3", "n-1", "40010", "salvador", "BA"),
            ("b-4", "n-3", "50010", "recife", "PE"),
        ],
        "order_reviews": [
            ("v-1", "t-11", 4, None, None, "2018-03-08", "2018-03-09"),
            ("v-2", "t-12", 1, None, None, "2018-04-02", "2018-04-05"),
            ("v-3", "t-14", 4, None, None, "2018-07-04", "2018-07-04"),
        ],
        "sellers": [("m-1", "40010", "salvador", "BA")],
        "geolocation": [("40010", -12.97, -38.51, "salvador", "BA")],
        "advice_replies": [],
    }
