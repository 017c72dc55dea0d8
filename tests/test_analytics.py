"""Approximate, sampled and learned jobs against exact answers, acceptance rules and held-out accuracy."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estate import jobs
from estate.plans import approx, billing, forecast
from estate.sources import read_tables
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_distinct_attendees_within_five_percent(spark, sample):
    root = f"{data_dir()}/{sample}"
    got = {r.event_month: r.approx_attendees for r in jobs.approx_distinct_attendees_monthly(spark, root).collect()}
    exact = dict(duck(root).execute("""
        SELECT CAST(date_trunc('month', e.event_date) AS DATE), count(DISTINCT a.person_id)
        FROM event_attendee a JOIN community_event e ON e.event_id = a.event_id GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_spend_percentiles_within_rank_error(spark, sample):
    root = f"{data_dir()}/{sample}"
    t = read_tables(spark, root)
    totals = {}
    for r in billing.apartment_service_total(t).collect():
        totals.setdefault(r.building_id, []).append(r.service_total)
    got = {r.building_id: r for r in approx.approx_spend_percentiles(t).collect()}
    assert set(got) == set(totals)
    for b, vals in totals.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[b].p50), (0.9, got[b].p90), (0.99, got[b].p99)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (b, q, v)
            assert min(abs(p - q * n) for p in positions) <= max(1, 0.01 * n) + 1


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_heavy_hitters_follow_thresholds(spark, sample):
    root = f"{data_dir()}/{sample}"
    got = {r.service_id: r.approx_bills for r in jobs.approx_heavy_hitter_services(spark, root).collect()}
    exact = dict(duck(root).execute("""
        SELECT service_id, count(DISTINCT bill_id) FROM monthly_bill
        WHERE service_id IN (SELECT service_id FROM service) GROUP BY 1""").fetchall())
    n = sum(exact.values())
    assert "S1" in got
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.005 * n:
            assert s not in got
    for s, c in got.items():
        assert abs(c - exact[s]) <= 0.001 * n


def test_audit_sample_is_reproducible_and_proportional(spark):
    root = f"{data_dir()}/sf0.1"
    a = jobs.sample_bills_for_audit(spark, root)
    rows = a.collect()
    ids = [r.bill_id for r in rows]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == sorted(r.bill_id for r in jobs.sample_bills_for_audit(spark, root).collect())
    con = duck(root)
    per = dict(con.execute("""SELECT service_id, count(DISTINCT bill_id) FROM monthly_bill
                              WHERE service_id IN (SELECT service_id FROM service) GROUP BY 1""").fetchall())
    got = {}
    for r in rows:
        got[r.service_id] = got.get(r.service_id, 0) + 1
    for s, n in per.items():
        if n >= 10_000:
            assert abs(got.get(s, 0) - 0.01 * n) <= 0.3 * 0.01 * n
    known = {r[0] for r in con.execute("SELECT DISTINCT bill_id FROM monthly_bill").fetchall()}
    assert set(ids) <= known


def _forecast_errors(root, key, value_sql, got):
    con = duck(root)
    actual = dict(con.execute(f"""
        WITH b AS (SELECT DISTINCT bill_id, bill_date, apartment_no, service_id FROM monthly_bill
                   WHERE bill_date >= DATE '2025-10-01' AND bill_date < DATE '2026-01-01')
        SELECT {key}, date_trunc('month', bill_date)::DATE AS m, {value_sql}
        FROM b JOIN apartment a USING (apartment_no) JOIN service s USING (service_id) GROUP BY 1, 2
    """).fetchall() and [((r[0], str(r[1])), r[2]) for r in con.execute(f"""
        WITH b AS (SELECT DISTINCT bill_id, bill_date, apartment_no, service_id FROM monthly_bill
                   WHERE bill_date >= DATE '2025-11-01' AND bill_date < DATE '2026-01-01')
        SELECT {key}, date_trunc('month', bill_date)::DATE AS m, {value_sql}
        FROM b {"JOIN apartment a USING (apartment_no)" if key == "a.building_id" else ""}
        JOIN service s USING (service_id) GROUP BY 1, 2""").fetchall()])
    model = naive = 0.0
    for k, pred in got.items():
        act = float(actual.get((k, "2025-12-01"), 0))
        model += abs(pred - act)
        naive += abs(float(actual.get((k, "2025-11-01"), 0)) - act)
    return model, naive


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_spend_forecast_beats_last_month(spark, sample):
    root = f"{data_dir()}/{sample}"
    got = {r.building_id: r.predicted_amount for r in jobs.monthly_spend_forecast(spark, root).collect()}
    model, naive = _forecast_errors(root, "a.building_id", "sum(s.cost)", got)
    assert model <= naive


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_demand_forecast_beats_last_month(spark, sample):
    root = f"{data_dir()}/{sample}"
    got = {r.service_id: r.predicted_bills for r in jobs.service_demand_forecast(spark, root).collect()}
    model, naive = _forecast_errors(root, "service_id", "count(*)", got)
    assert model <= naive


def test_forecast_reads_no_bill_of_the_target_month(spark):
    t = read_tables(spark, f"{data_dir()}/sf0.01")
    plan = forecast.building_monthly_amounts(t, dt.date(2025, 12, 1))
    assert plan.agg(F.max("month")).first()[0] < dt.date(2025, 12, 1)


def test_turnout_model_beats_the_mean_on_held_out_events(spark):
    root = f"{data_dir()}/sf0.1"
    out = jobs.event_turnout_prediction(spark, root).collect()
    train = [r for r in out if not r.holdout]
    test = [r for r in out if r.holdout]
    assert train and test
    mean = sum(r.attendees for r in train) / len(train)
    model_err = sum(abs(r.predicted_attendees - r.attendees) for r in test)
    mean_err = sum(abs(mean - r.attendees) for r in test)
    assert model_err < mean_err


def test_anomaly_features_match_brute_force(spark):
    # made-up bills for one apartment: steady months, then a month with repeats and new services
    bills = [(i, dt.date(2024, m, 1), "A1", "S1", dt.datetime(2024, m, 2)) for i, m in enumerate(range(1, 6))]
    bills += [(100, dt.date(2024, 6, 1), "A1", "S1", dt.datetime(2024, 6, 2)),
              (101, dt.date(2024, 6, 3), "A1", "S1", dt.datetime(2024, 6, 4)),
              (102, dt.date(2024, 6, 5), "A1", "S2", dt.datetime(2024, 6, 6)),
              (103, dt.date(2024, 6, 7), "A1", "S9", dt.datetime(2024, 6, 8)),
              (103, dt.date(2024, 6, 7), "A1", "S9", dt.datetime(2024, 6, 8))]
    t = {
        "monthly_bill": spark.createDataFrame(
            bills, "bill_id long, bill_date date, apartment_no string, service_id string, submitted_at timestamp_ntz"),
        "apartment": spark.createDataFrame([("A1", 1, 1)], "apartment_no string, building_id long, tenant_count int"),
        "service": spark.createDataFrame([("S1", "x", Decimal(1), "c"), ("S2", "y", Decimal(2), "c")],
                                         "service_id string, service_name string, cost decimal(19,4), contractor_id string"),
    }
    rows = {r.bill_month: r for r in forecast.bill_anomaly_scores(t).collect()}
    june = rows[dt.date(2024, 6, 1)]
    assert (june.bills, june.services) == (4, 3)
    assert june.repeat_share == pytest.approx(0.25)
    assert june.new_service_share == pytest.approx(2 / 3)
    assert june.unknown_share == pytest.approx(0.25)
    assert june.volume_z == pytest.approx((4 - 1) / 1.0)
    assert june.anomaly_score == max(r.anomaly_score for r in rows.values())
