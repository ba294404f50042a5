"""Models checked against brute-force versions, held-out attempts and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tests.compare import duck
from tests.fixtures import LOGIN_DDL, ts
from versionwatch.operators.models import failure_risk, unusual_addresses
from versionwatch.plans import models


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


def test_forecast_matches_least_squares(spark, data_dir, con):
    got = {r.client_name: r for r in models.deprecated_count_forecast(spark, data_dir).collect()}
    hist = con.sql(
        "SELECT week_of, client_name, coalesce(max(deprecated_count), 0) d, coalesce(max(supported_count), 0) s "
        "FROM deprecation_history GROUP BY ALL"
    ).df()
    next_week = pd.Timestamp(hist.week_of.max()).toordinal() / 7.0 + 1
    for client, g in hist.groupby("client_name"):
        g = g.sort_values("week_of")
        t = np.array([pd.Timestamp(w).toordinal() for w in g["week_of"]], dtype=float) / 7.0
        for col, field in (("d", "deprecated_forecast"), ("s", "supported_forecast")):
            y = g[col].to_numpy(dtype=float)
            if len(g) > 1 and np.ptp(t) > 0:
                slope, intercept = np.polyfit(t, y, 1)
                expected = max(0.0, intercept + slope * next_week)
            else:
                expected = max(0.0, y.mean())
            assert math.isclose(getattr(got[client], field), expected, rel_tol=1e-6, abs_tol=1e-6), client


def log_loss(failed, risk) -> float:
    return -float(np.mean(np.where(failed, np.log(risk), np.log(1 - np.asarray(risk)))))


def test_failure_risk_is_no_worse_than_the_plain_rate(spark, data_dir, con):
    rows = models.login_failure_risk(spark, data_dir).collect()
    split = f"event_timestamp >= TIMESTAMPTZ '{models.RISK_SPLIT_AT}+00'"
    assert len(rows) == con.sql(f"SELECT count(*) FROM logins WHERE {split}").fetchall()[0][0]
    failed = np.array([r.is_success != "YES" for r in rows])
    plain = con.sql(f"SELECT avg(CAST(is_success <> 'YES' AS INT)) FROM logins WHERE NOT ({split})").fetchall()[0][0]
    assert log_loss(failed, [r.risk for r in rows]) <= log_loss(failed, np.full(len(rows), plain)) + 0.002


def test_failure_risk_uses_features_that_tell(spark):
    """Made-up logins: one account nearly always fails, the others hardly ever."""
    rows = [
        (i, ts("2024-01-01 00:00:00") + dt.timedelta(hours=i), f"u{i % 4}", "10.0.0.1", "JDBC", "NO" if (i % 4 == 0) != (i % 37 == 0) else "YES")
        for i in range(2000)
    ]
    scored = failure_risk(spark.createDataFrame(rows, LOGIN_DDL), "2024-03-01 00:00:00").collect()
    failed = np.array([r.is_success == "NO" for r in scored])
    assert log_loss(failed, [r.risk for r in scored]) < 0.5 * log_loss(failed, np.full(len(scored), failed.mean()))


def test_unusual_addresses_by_hand(spark):
    """Made-up logins: a failed attempt from a new address does not make it usual."""
    rows = [
        (1, "2024-01-01 08:00:00", "a", "home", "YES"),
        (2, "2024-01-03 08:00:00", "a", "early", "YES"),  # the account is not yet established
        (3, "2024-02-01 08:00:00", "a", "home", "YES"),
        (4, "2024-02-02 08:00:00", "a", "new", "NO"),
        (5, "2024-02-02 08:05:00", "a", "new", "YES"),
        (6, "2024-02-02 09:00:00", "a", "new", "YES"),  # usual by now
        (7, "2024-02-03 08:00:00", "a", None, "YES"),
        (8, "2024-02-04 08:00:00", "b", "new", "NO"),  # never logged in
        (9, "2024-02-05 08:00:00", "a", "other", "NO"),
        (10, "2024-02-06 08:00:00", "a", "other", "NO"),
    ]
    logins = spark.createDataFrame([(i, ts(t), user, ip, "JDBC", ok) for i, t, user, ip, ok in rows], LOGIN_DDL)
    found = unusual_addresses(logins).collect()
    assert sorted(r.event_id for r in found) == [4, 5, 9, 10]
    assert {r.event_id: r.days_since_first_login for r in found}[5] == 32


def test_upgrade_propensity_is_a_probability_per_deprecated_row(spark, data_dir):
    rows = models.upgrade_propensity(spark, data_dir).collect()
    assert rows
    assert all(0.0 <= r.propensity <= 1.0 for r in rows)
    # Accounts that upgraded before score at least as high as the client's baseline.
    by_client: dict = {}
    for r in rows:
        by_client.setdefault(r.app_name, []).append(r)
    for group in by_client.values():
        never = [r.propensity for r in group if r.past_upgrades == 0]
        often = [r.propensity for r in group if r.past_upgrades >= 2]
        if never and often:
            assert min(often) >= min(never)


def test_upgrade_propensity_matches_brute_force(spark, data_dir):
    from pyspark.sql import functions as F

    from versionwatch.functions.calendar import ts_literal
    from versionwatch.operators import usage
    from versionwatch.operators.reports import only_deprecated
    from versionwatch.plans import calendar as cal
    from versionwatch.plans.grading import audit_classified
    from versionwatch.sources.tables import scan_sessions

    def parts(v):
        out = []
        for p in (v.split(".") + ["", "", ""])[:3]:
            try:
                out.append(int(p))
            except ValueError:
                out.append(None)
        return out

    def raised(a, b):
        (x, y, z), (p, q, r) = parts(a), parts(b)
        if None in (x, p):
            return False
        if x != p:
            return x < p
        if None in (y, q):
            return False
        if y != q:
            return y < q
        return None not in (z, r) and z < r

    sessions = scan_sessions(spark, data_dir).filter(F.col("created_on") < ts_literal(cal.AUDIT_AT))
    events = usage.upgrade_events(sessions).toPandas()
    named = usage.named_sessions(sessions).select(
        "user_name", "app_name", F.to_date("created_on").alias("day")
    ).toPandas()
    deprecated = only_deprecated(audit_classified(spark, data_dir)).toPandas()

    events = events[[raised(a, b) for a, b in zip(events.from_version, events.to_version)]]
    ups = events.groupby(["user_name", "app_name"]).size().rename("upgrades")
    use = named.groupby(["user_name", "app_name"]).day.agg(["min", "max"])
    use["days"] = [(b - a).days + 1.0 for a, b in zip(use["min"], use["max"])]
    use = use.join(ups, how="left").fillna({"upgrades": 0})
    h0 = use.upgrades.sum() / use.days.sum()
    per_app = use.groupby(level="app_name")[["upgrades", "days"]].sum()
    hazard = (per_app.upgrades + 365.0 * h0) / (per_app.days + 365.0)
    use["hz"] = [hazard[a] for a in use.index.get_level_values("app_name")]
    use["expected"] = use.days * use.hz
    per_user = use.groupby(level="user_name")[["upgrades", "expected"]].sum()
    factor = (per_user.upgrades + 1.0) / (per_user.expected + 1.0)

    got = sorted(
        (r.user_name, r.client_app_id, r.app_version, round(r.propensity, 9))
        for r in models.upgrade_propensity(spark, data_dir).collect()
    )
    want = []
    for row in deprecated.itertuples():
        lam = hazard.get(row.app_name, h0) * factor.get(row.user_name, 1.0)
        want.append((row.user_name, row.client_app_id, row.app_version, round(1 - math.exp(-30 * lam), 9)))
    assert got == sorted(want)
