"""Billing reports on small built rows, odd rows included."""

import datetime as dt

from estate.model import SPECS
from estate.plans import billing


def _bill(i, day, apt, svc):
    return (i, day, apt, svc, dt.datetime(2024, 1, 1))


def test_billing_gaps_reports_missing_months_of_regular_billing_only(spark):
    d = dt.date
    bills = [
        # A1/s1 billed in Jan, Feb, May 2024 (two bills in Feb): Mar and Apr are missing
        _bill(1, d(2024, 1, 5), "A1", "s1"), _bill(2, d(2024, 2, 5), "A1", "s1"), _bill(3, d(2024, 2, 20), "A1", "s1"),
        _bill(4, d(2024, 5, 5), "A1", "s1"),
        _bill(4, d(2024, 5, 5), "A1", "s1"),  # a re-sent copy
        # A1/s2 billed in only two months: not regular, no gap reported
        _bill(5, d(2024, 1, 5), "A1", "s2"), _bill(6, d(2024, 6, 5), "A1", "s2"),
        # A2/s1 billed Nov 2023, Dec 2023, Feb 2024: Jan 2024 is missing across the year end
        _bill(7, d(2023, 11, 1), "A2", "s1"), _bill(8, d(2023, 12, 31), "A2", "s1"), _bill(9, d(2024, 2, 1), "A2", "s1"),
        # a bill without a date, one of an unknown service and one of an unknown apartment take no part
        _bill(10, None, "A2", "s1"),
        _bill(11, d(2024, 3, 1), "A2", "sX"), _bill(12, d(2024, 4, 1), "A2", "sX"), _bill(13, d(2024, 6, 1), "A2", "sX"),
        _bill(14, d(2024, 1, 1), "A9", "s1"), _bill(15, d(2024, 2, 1), "A9", "s1"), _bill(16, d(2024, 4, 1), "A9", "s1"),
    ]
    t = {
        "monthly_bill": spark.createDataFrame(bills, SPECS["monthly_bill"].schema),
        "apartment": spark.createDataFrame([("A1", 1, 2), ("A2", 1, 1)], SPECS["apartment"].schema),
        "service": spark.createDataFrame([("s1", "cleaning", None, "c1"), ("s2", "repair", None, "c1")],
                                         SPECS["service"].schema),
    }
    got = sorted(tuple(r) for r in billing.billing_gaps(t).collect())
    assert got == [("A1", "s1", d(2024, 3, 1), 3), ("A1", "s1", d(2024, 4, 1), 3), ("A2", "s1", d(2024, 1, 1), 3)]


def test_bills_after_contract_end_are_strictly_after_a_known_end(spark):
    d = dt.date
    bills = [_bill(1, d(2024, 6, 30), "A1", "s1"),   # on the end date: within the contract
             _bill(2, d(2024, 7, 2), "A1", "s1"),    # two days after
             _bill(2, d(2024, 7, 2), "A1", "s1"),    # a re-sent copy
             _bill(3, None, "A1", "s1"),             # undated
             _bill(4, d(2030, 1, 1), "A1", "s2"),    # contractor without an end date
             _bill(5, d(2030, 1, 1), "A1", "sX")]    # unknown service
    t = {
        "monthly_bill": spark.createDataFrame(bills, SPECS["monthly_bill"].schema),
        "service": spark.createDataFrame([("s1", "cleaning", None, "c1"), ("s2", "repair", None, "c2")],
                                         SPECS["service"].schema),
        "contractor": spark.createDataFrame([("c1", d(2024, 6, 30)), ("c2", None)], SPECS["contractor"].schema),
    }
    got = [tuple(r) for r in billing.bills_after_contract_end(t).collect()]
    assert got == [(2, d(2024, 7, 2), "s1", "c1", d(2024, 6, 30), 2)]
