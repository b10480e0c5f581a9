"""Helpers for a temporary test environment: inbox, history, warehouse and reports."""

import os

from tests.support import key, values


def make_sale_line(
    store, sale, amount="$1.00", time="2025-11-28 10:00:00", receipt="R", role="Clerk"
):
    return ",".join([key(store), key(sale), receipt, time, amount, role])


def make_store_line(store, name, group="G"):
    return ",".join([group, key(store), name])
