"""Small statistical models learned from the audit's own history, fitted with Spark aggregates.

Each model is an estimator whose sufficient statistics are sums and counts per key, so
fitting is one distributed aggregation and scoring is a join; nothing is collected to
the driver and no per-row Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versionwatch.functions.calendar import ts_literal
from versionwatch.functions.columns import below_version, version_part
from versionwatch.operators.dimensions import broadcast_if_small
from versionwatch.session import checkpointed


def _logit(p) -> Column:
    p = p if isinstance(p, Column) else F.lit(float(p))
    return F.log(p / (F.lit(1.0) - p))


def _scalar(df: DataFrame, column: str) -> float:
    """One aggregate value, read once on the driver and used as a literal."""
    value = df.select(column).first()[0]
    return float(value) if value is not None else 0.0


# Forecast -------------------------------------------------------------------------------


def count_forecast(weekly: DataFrame) -> DataFrame:
    """Next week's deprecated and supported counts per client by a least-squares trend.

    Fitted on all snapshots of each client (one row per week and client); time is measured in
    weeks. The forecast is for the week after the latest snapshot of any client, also for a client
    that stopped reporting. With a single snapshot the forecast is that snapshot. Forecasts are
    clipped at zero.
    """
    t = (F.unix_date("week_of") / F.lit(7.0)).alias("t")
    fit = weekly.select("client_name", "week_of", t, "deprecated_count", "supported_count").groupBy(
        "client_name"
    ).agg(
        F.max("week_of").alias("last_week"),
        F.max("t").alias("last_t"),
        F.count(F.lit(1)).alias("weeks_used"),
        *[
            expr
            for c in ("deprecated_count", "supported_count")
            for expr in (
                F.regr_slope(F.col(c).cast("double"), "t").alias(f"{c}_slope"),
                F.regr_intercept(F.col(c).cast("double"), "t").alias(f"{c}_intercept"),
                F.avg(F.col(c).cast("double")).alias(f"{c}_mean"),
            )
        ],
    )
    everyone = Window.partitionBy()  # one row per client by now
    fit = fit.withColumns({c: F.max(c).over(everyone) for c in ("last_week", "last_t")})
    next_t = F.col("last_t") + F.lit(1.0)

    def forecast(c: str) -> Column:
        trend = F.col(f"{c}_intercept") + F.col(f"{c}_slope") * next_t
        return F.greatest(F.lit(0.0), F.coalesce(trend, F.col(f"{c}_mean")))

    return fit.select(
        "client_name",
        F.date_add("last_week", 7).alias("forecast_week"),
        forecast("deprecated_count").alias("deprecated_forecast"),
        forecast("supported_count").alias("supported_forecast"),
        F.coalesce(F.col("deprecated_count_slope"), F.lit(0.0)).alias("deprecated_trend"),
        F.coalesce(F.col("supported_count_slope"), F.lit(0.0)).alias("supported_trend"),
        "weeks_used",
    )


# Login failure risk -----------------------------------------------------------------------

RISK_FEATURES = ["user_name", "reported_client_type", "client_ip"]
# How much of the features' evidence may count; 0 leaves the overall failure rate.
EVIDENCE_WEIGHTS = [0.0, 0.1, 0.2, 0.35, 0.5, 0.75, 1.0]
TRIAL_SHARE = 0.25  # the latest part of the past, on which the weights are compared


def _with_evidence(attempts: DataFrame, past: DataFrame, prior_weight: float) -> tuple[DataFrame, float]:
    """``attempts`` with ``evidence``, the summed log-odds of their features, and the overall rate."""
    rate = (F.sum("_failed") + F.lit(1.0)) / (F.count(F.lit(1)) + F.lit(2.0))
    p0 = _scalar(past.agg(rate.alias("rate")), "rate")
    evidence = F.lit(0.0)
    for feature in RISK_FEATURES:
        known = past.filter(F.col(feature).isNotNull()).groupBy(feature)
        stats = known.agg(F.sum("_failed").alias("_k"), F.count(F.lit(1)).alias("_n"))
        p = (F.col("_k") + F.lit(prior_weight * p0)) / (F.col("_n") + F.lit(prior_weight))
        lift = stats.select(F.col(feature).alias("_value"), (_logit(p) - _logit(p0)).alias(f"_{feature}"))
        attempts = attempts.join(lift, F.col(feature) == F.col("_value"), "left").drop("_value")
        evidence = evidence + F.coalesce(F.col(f"_{feature}"), F.lit(0.0))
    return attempts.withColumn("evidence", evidence), p0


def _risk(p0: float, weight: float) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(_logit(p0) + F.lit(weight) * F.col("evidence"))))


def evidence_weight(past: DataFrame, prior_weight: float) -> float:
    """The weight with the lowest log-loss on the latest part of ``past``, learned from the rest."""
    seconds = F.unix_seconds("event_timestamp")
    cut = past.agg(F.percentile_approx(seconds, 1 - TRIAL_SHARE).alias("cut")).first().cut
    if cut is None:
        return 0.0
    trial, p0 = _with_evidence(past.filter(seconds >= cut), past.filter(seconds < cut), prior_weight)
    losses = [
        F.avg(-F.log(F.when(F.col("_failed") == 1, _risk(p0, w)).otherwise(1 - _risk(p0, w)))).alias(str(i))
        for i, w in enumerate(EVIDENCE_WEIGHTS)
    ]
    found = trial.agg(*losses).first()
    return min(zip(found, EVIDENCE_WEIGHTS, strict=True))[1]


def failure_risk(logins: DataFrame, split_at, prior_weight: float = 20.0) -> DataFrame:
    """Score login attempts from ``split_at`` on with failure rates learned before it.

    Per feature value (account, reported client type, address) the failure rate is
    smoothed toward the overall rate with ``prior_weight`` pseudo-attempts. The log-odds
    of an attempt's values (none for values never seen) count by a weight that proved best on the
    latest past attempts. Where the features carry no signal the weight is 0, and every attempt
    has the overall rate.
    """
    failed = (F.col("is_success") != "YES").cast("double")
    past = logins.filter(F.col("event_timestamp") < ts_literal(split_at)).withColumn("_failed", failed)
    future = logins.filter(F.col("event_timestamp") >= ts_literal(split_at))
    weight = evidence_weight(past, prior_weight)
    scored, p0 = _with_evidence(future, past, prior_weight)
    return scored.select(
        "event_id",
        "event_timestamp",
        "user_name",
        "reported_client_type",
        "client_ip",
        "is_success",
        _risk(p0, weight).alias("risk"),
    )


# Unusual addresses ----------------------------------------------------------------------------


def unusual_addresses(logins: DataFrame, settle_days: int = 7) -> DataFrame:
    """Login attempts of established accounts from addresses they had not yet logged in from.

    Only successful logins make an address usual, so a failed attempt does not hide the
    successful one that follows; every attempt up to the first success is listed. An account
    is established ``settle_days`` days after its first successful login; before that every
    address is new.
    """
    succeeded = logins.filter(F.col("is_success") == "YES")
    usual = succeeded.groupBy("user_name", "client_ip").agg(F.min("event_timestamp").alias("usual_from"))
    accounts = succeeded.groupBy("user_name").agg(F.min("event_timestamp").alias("first_login"))
    attempts = logins.filter(F.col("client_ip").isNotNull()).join(usual, ["user_name", "client_ip"], "left")
    new = attempts.filter(F.col("usual_from").isNull() | (F.col("event_timestamp") <= F.col("usual_from")))
    settled = F.col("first_login") + F.make_interval(days=F.lit(settle_days))
    return new.join(accounts, "user_name").filter(F.col("event_timestamp") >= settled).select(
        "event_id",
        "user_name",
        "client_ip",
        "event_timestamp",
        "is_success",
        "reported_client_type",
        F.datediff(F.to_date("event_timestamp"), F.to_date("first_login")).alias("days_since_first_login"),
    )


# Upgrade propensity ---------------------------------------------------------------------------


def is_upgrade(from_version: str, to_version: str) -> Column:
    """Whether the change raises (major, minor, patch); incomplete versions never do."""
    old = [version_part(from_version, i) for i in (1, 2, 3)]
    new = [version_part(to_version, i) for i in (1, 2, 3)]
    return F.coalesce(below_version(*old, *new), F.lit(False))


def upgrade_propensity(
    events: DataFrame,
    usage: DataFrame,
    deprecated: DataFrame,
    horizon_days: int = 30,
    client_prior_days: float = 365.0,
    account_prior: float = 1.0,
) -> DataFrame:
    """Probability that each deprecated (account, client version) upgrades within the horizon.

    ``events``: version changes (user_name, app_name, from_version, to_version) before
    the scoring date; ``usage``: per (user_name, app_name) the first and last session
    dates before it; ``deprecated``: graded rows to score.

    A client's daily upgrade hazard is its upgrades per day of use, smoothed toward the
    overall hazard with ``client_prior_days`` pseudo-days; an account's factor is its
    upgrades over those expected from its use, smoothed with ``account_prior``. The
    probability of at least one upgrade in ``horizon_days`` follows from a constant
    hazard.
    """
    ups = events.filter(is_upgrade("from_version", "to_version")).groupBy("user_name", "app_name").agg(
        F.count(F.lit(1)).alias("upgrades")
    )
    exposure = usage.select(
        "user_name",
        "app_name",
        (F.datediff("last_day", "first_day") + F.lit(1)).cast("double").alias("days"),
    ).join(ups, ["user_name", "app_name"], "left").fillna({"upgrades": 0})
    exposure = checkpointed(exposure)  # one row per account and client, read three times
    h0 = _scalar(exposure.agg((F.sum("upgrades") / F.sum("days")).alias("h0")), "h0")
    per_client = (
        exposure.groupBy("app_name")
        .agg(F.sum("upgrades").alias("_u"), F.sum("days").alias("_d"))
        .select(
            "app_name",
            ((F.col("_u") + F.lit(client_prior_days * h0)) / (F.col("_d") + F.lit(client_prior_days))).alias(
                "client_hazard"
            ),
        )
    )
    per_client = broadcast_if_small(per_client)
    expected = exposure.join(per_client, "app_name").groupBy("user_name").agg(
        F.sum("upgrades").alias("account_upgrades"),
        F.sum(F.col("days") * F.col("client_hazard")).alias("_expected"),
    )
    factor = expected.select(
        "user_name",
        "account_upgrades",
        ((F.col("account_upgrades") + F.lit(account_prior)) / (F.col("_expected") + F.lit(account_prior))).alias(
            "account_factor"
        ),
    )
    scored = deprecated.join(per_client, "app_name", "left").join(factor, "user_name", "left")
    hazard = F.coalesce(F.col("client_hazard"), F.lit(h0)) * F.coalesce(F.col("account_factor"), F.lit(1.0))
    return scored.select(
        "user_name",
        "app_name",
        "client_app_id",
        "app_version",
        F.coalesce(F.col("account_upgrades"), F.lit(0)).cast("long").alias("past_upgrades"),
        (F.lit(1.0) - F.exp(-hazard * F.lit(float(horizon_days)))).alias("propensity"),
    )

