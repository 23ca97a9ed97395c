"""The repeat-purchase curve of five customers, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from vitrine.operators.customers import repeat_purchase_curve

SCHEMA = "order_id long, customer_id long, created_ts timestamp, local_date date"


def _order(order, customer, day):
    return order, customer, dt.datetime(2024, 1, day, 12), dt.date(2024, 1, day)


def test_customers_still_waiting_count_until_the_data_ends(spark):
    orders = [
        _order(1, 1, 1), _order(2, 1, 1),  # again on the same day
        _order(3, 2, 1), _order(4, 2, 3), _order(5, 2, 4),
        _order(6, 3, 4),  # waits one day
        _order(7, 4, 2),  # waits three days
        _order(8, 5, 1), _order(9, 5, 4),
        _order(10, None, 5),  # a guest's order ends the data
    ]
    found = [tuple(r) for r in repeat_purchase_curve(spark.createDataFrame(orders, SCHEMA)).orderBy("dias").collect()]
    left = [4 / 5, 4 / 5, 4 / 5 * 2 / 3, 4 / 5 * 2 / 3 * 1 / 2]
    assert [r[:3] for r in found] == [(0, 5, 1), (1, 4, 0), (2, 3, 1), (3, 2, 1)]
    assert [r[3] for r in found] == pytest.approx([1 - x for x in left])
    assert repeat_purchase_curve(spark.createDataFrame([], SCHEMA)).count() == 0
