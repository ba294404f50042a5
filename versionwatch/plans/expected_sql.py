"""Expected results of the named queries, stated as DuckDB SQL over the same input tables.

Each constant states, in plain SQL over the tables ``sessions``, ``logins``,
``version_feed``, ``tracked_clients``, ``audit_config`` and ``deprecation_history``,
what the query of the same name returns. The tests run both and compare the rows. The
SQL is written independently of the Spark code: JSON is parsed with DuckDB's JSON
functions, joins are written as joins, and time bounds are explicit UTC literals.
"""

from __future__ import annotations

_FEED_SCHEMA = (
    '[{"clientAppId":"VARCHAR","clientId":"VARCHAR","recommendedVersion":"VARCHAR",'
    '"minimumSupportedVersion":"VARCHAR","minimumNearingEndOfSupportVersion":"VARCHAR"}]'
)


def _name(col: str) -> str:
    return f"NULLIF(regexp_extract({col}, '(\\D+)\\s\\d+', 1), '')"


def _part(col: str, n: int) -> str:
    return f"TRY_CAST(split_part({col}, '.', {n}) AS BIGINT)"


def _day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def _ts(text: str) -> str:
    return f"TIMESTAMPTZ '{text}+00'"


def _env_sessions(name: str, start: str | None, end: str | None, source: str = "sessions") -> str:
    """CTE ``name``: sessions in [start, end) with os and tool, console/REST rows dropped."""
    bounds = []
    if start:
        bounds.append(f"created_on >= {_ts(start)}")
    if end:
        bounds.append(f"created_on < {_ts(end)}")
    where = " AND ".join(bounds) if bounds else "TRUE"
    return f"""{name}_raw AS (
  SELECT session_id, created_on, client_application_id, client_application_version, user_name,
         login_event_id, client_environment,
         CASE WHEN json_valid(client_environment) THEN client_environment END AS ej
  FROM {source} WHERE {where}
),
{name}_env AS (
  SELECT *, CASE WHEN json_type(ej) = 'OBJECT' THEN ej->>'$.OS' END AS os,
            CASE WHEN json_type(ej) = 'OBJECT' THEN ej->>'$.APPLICATION' END AS tool
  FROM {name}_raw
),
{name} AS (
  SELECT * FROM {name}_env
  WHERE NOT (client_application_id ILIKE '%SNOWFLAKE UI%')
    AND NOT (client_application_id ILIKE '%SQLAPI%')
    AND NOT (tool ILIKE '%Snowflake Web App%')
)"""


def inventory_cte(name: str, start: str, end: str) -> str:
    """CTE ``name``: the bootstrap inventory of sessions in [start, end)."""
    return f"""{_env_sessions(name + '_s', start, end)},
{name}_g AS (
  SELECT client_application_id, client_application_version, os, tool, user_name,
         max(login_event_id) AS m_login, max({_day('created_on')}) AS last_seen
  FROM {name}_s GROUP BY ALL
),
{name} AS (
  SELECT g.client_application_id AS client_app_id, {_name('g.client_application_id')} AS app_name,
         g.client_application_version AS app_version, g.last_seen, g.os, g.tool, g.user_name,
         l.client_ip AS ip_address,
         {_part('g.client_application_version', 1)} AS ver_a,
         {_part('g.client_application_version', 2)} AS ver_b,
         {_part('g.client_application_version', 3)} AS ver_c
  FROM {name}_g g JOIN logins l ON g.m_login = l.event_id
)"""


def delta_cte(name: str, start: str, end: str | None) -> str:
    """CTE ``name``: a refresh change set of sessions in [start, end)."""
    return f"""{_env_sessions(name + '_s', start, end)},
{name}_g AS (
  SELECT s.client_application_id, s.client_application_version, s.os, s.tool, s.user_name,
         l.client_ip, max({_day('s.created_on')}) AS last_seen
  FROM {name}_s s JOIN logins l ON s.login_event_id = l.event_id
  GROUP BY ALL
),
{name} AS (
  SELECT client_application_id AS client_app_id, {_name('client_application_id')} AS app_name,
         client_application_version AS app_version, last_seen, os, tool, user_name,
         client_ip AS ip_address,
         {_part('client_application_version', 1)} AS ver_a,
         {_part('client_application_version', 2)} AS ver_b,
         {_part('client_application_version', 3)} AS ver_c
  FROM {name}_g
)"""


def _catalog(name: str, as_of: str, load_date: str, fetched_on: str | None = None) -> str:
    """CTE ``name``: catalog rows of the latest parsable download at ``as_of``."""
    pick = (
        f"{_day('fetched_at')} = DATE '{fetched_on}'"
        if fetched_on
        else f"fetched_at = (SELECT max(fetched_at) FROM {name}_ok WHERE fetched_at <= {_ts(as_of)})"
    )
    return f"""{name}_ok AS (
  SELECT fetched_at, payload FROM version_feed
  WHERE json_type(CASE WHEN json_valid(payload) THEN payload END) = 'ARRAY'
),
{name}_el AS (
  SELECT fetched_at, unnest(from_json(payload, '{_FEED_SCHEMA}')) AS el
  FROM {name}_ok WHERE {pick}
),
{name} AS (
  SELECT el.clientAppId AS app_name, el.clientId AS client_id,
         el.recommendedVersion AS recommended_version,
         el.minimumSupportedVersion AS minimum_version,
         el.minimumNearingEndOfSupportVersion AS near_end_of_support_version,
         DATE '{load_date}' AS eol_date
  FROM {name}_el
)"""


def _policy(name: str, catalog: str) -> str:
    return f"""{name} AS (
  SELECT c.app_name, c.client_id, c.eol_date, c.recommended_version, c.minimum_version,
         c.near_end_of_support_version, t.is_supported,
         {_part('c.near_end_of_support_version', 1)} AS eol_a,
         {_part('c.near_end_of_support_version', 2)} AS eol_b,
         {_part('c.near_end_of_support_version', 3)} AS eol_c
  FROM {catalog} c JOIN tracked_clients t ON c.app_name = t.app_name
)"""


def _graded(name: str, inventory: str, policy: str) -> str:
    """CTE ``name``: inventory rows with policy columns and both verdicts."""
    return f"""{name}_j AS (
  SELECT i.*, p.client_id, p.is_supported, p.near_end_of_support_version, p.minimum_version,
         p.recommended_version, p.eol_a, p.eol_b, p.eol_c,
         (i.app_name IS NULL OR i.ver_a IS NULL OR i.ver_b IS NULL OR i.ver_c IS NULL
          OR NOT p.is_supported OR p.near_end_of_support_version IS NULL
          OR p.near_end_of_support_version = '') AS is_unknown_driver
  FROM {inventory} i LEFT JOIN {policy} p ON i.app_name = p.app_name
),
{name} AS (
  SELECT *, CASE WHEN NOT is_unknown_driver THEN
              (ver_a < eol_a) OR (ver_a = eol_a AND ver_b < eol_b)
              OR (ver_a = eol_a AND ver_b = eol_b AND ver_c < eol_c)
            ELSE FALSE END AS is_deprecated
  FROM {name}_j
)"""


_CLASSIFIED_COLUMNS = (
    "client_app_id, app_name, client_id, app_version, last_seen, tool, is_unknown_driver, "
    "is_deprecated, os, user_name, ip_address"
)
_INVENTORY_COLUMNS = (
    "client_app_id, app_name, app_version, last_seen, os, tool, user_name, ip_address, "
    "ver_a, ver_b, ver_c"
)

AUDIT_AT = "2024-06-02 01:00:00"
NEXT_AT = "2024-06-09 01:00:00"
MIDWEEK_AT = "2024-06-05 01:00:00"
LOOKBACK_START = "2024-03-01 00:00:00"
OVERLAP_START = "2024-06-01 23:00:00"

_AUDIT_STATE = ",\n".join(
    [
        inventory_cte("inv", LOOKBACK_START, AUDIT_AT),
        _catalog("cat", AUDIT_AT, "2024-06-02"),
        _policy("pol", "cat"),
        _graded("cls", "inv", "pol"),
    ]
)


def merge_ctes(name: str, inventory: str, delta: str, idempotent: bool) -> str:
    """CTEs ``name`` (merged rows with an action tag) for a refresh merge."""
    keys = (
        ["client_app_id", "app_version", "os", "tool", "user_name", "ip_address"]
        if idempotent
        else ["client_app_id", "os", "tool", "ip_address"]
    )
    op = "IS NOT DISTINCT FROM" if idempotent else "="
    on_dl = " AND ".join(f"i.{k} {op} dl.{k}" for k in keys)
    on_inv = " AND ".join(f"i.{k} {op} d.{k}" for k in keys)
    new_seen = "greatest(i.last_seen, dl.ds)" if idempotent else "dl.ds"
    return f"""{name}_dl AS (
  SELECT {', '.join(keys)}, max(last_seen) AS ds FROM {delta} GROUP BY ALL
),
{name}_kept AS (
  SELECT i.client_app_id, i.app_name, i.app_version,
         CASE WHEN dl.ds IS NOT NULL THEN {new_seen} ELSE i.last_seen END AS last_seen,
         i.os, i.tool, i.user_name, i.ip_address, i.ver_a, i.ver_b, i.ver_c,
         CASE WHEN dl.ds IS NOT NULL THEN 'updated' ELSE 'kept' END AS action
  FROM {inventory} i LEFT JOIN {name}_dl dl ON {on_dl}
),
{name}_ins AS (
  SELECT d.*, 'inserted' AS action FROM {delta} d
  WHERE NOT EXISTS (SELECT 1 FROM {inventory} i WHERE {on_inv})
),
{name} AS (
  SELECT * FROM {name}_kept UNION ALL SELECT {_INVENTORY_COLUMNS}, action FROM {name}_ins
)"""


def _refreshed(end: str, idempotent: bool) -> str:
    return ",\n".join(
        [_AUDIT_STATE, delta_cte("dlt", OVERLAP_START, end), merge_ctes("mrg", "inv", "dlt", idempotent)]
    )


def _snapshot(name: str, graded: str, week: str, zero: bool) -> str:
    def side(flag: str) -> str:
        s = f"sum(CASE WHEN is_deprecated = {flag} THEN rcount END)"
        return f"CAST(coalesce({s}, 0) AS BIGINT)" if zero else f"CAST({s} AS BIGINT)"

    return f"""{name}_c AS (
  SELECT app_name, is_deprecated, count(app_version) AS rcount FROM {graded}
  WHERE NOT is_unknown_driver GROUP BY ALL
),
{name} AS (
  SELECT DATE '{week}' AS week_of, app_name AS client_name,
         {side('TRUE')} AS deprecated_count, {side('FALSE')} AS supported_count
  FROM {name}_c GROUP BY app_name
)"""


# Inventory and policy ------------------------------------------------------------------

BOOTSTRAP_INVENTORY_SQL = f"WITH {_AUDIT_STATE}\nSELECT {_INVENTORY_COLUMNS} FROM inv"
BOOTSTRAP_RERUN_SQL = BOOTSTRAP_INVENTORY_SQL
REBUILD_INVENTORY_SQL = (
    f"WITH {inventory_cte('inv', LOOKBACK_START, NEXT_AT)}\nSELECT {_INVENTORY_COLUMNS} FROM inv"
)
CLASSIFY_INVENTORY_SQL = f"WITH {_AUDIT_STATE}\nSELECT {_CLASSIFIED_COLUMNS} FROM cls"
LOAD_VERSION_CATALOG_SQL = f"WITH {_catalog('cat', AUDIT_AT, '2024-06-02')}\nSELECT * FROM cat"
VERSION_POLICY_SQL = (
    f"WITH {_catalog('cat', AUDIT_AT, '2024-06-02')},\n{_policy('pol', 'cat')}\nSELECT * FROM pol"
)
GRADED_CLIENT_NAMES_SQL = (
    f"WITH {_catalog('cat', AUDIT_AT, '2024-06-02')},\n{_policy('pol', 'cat')}\n"
    "SELECT app_name FROM pol WHERE is_supported"
)
CATALOG_IS_STALE_SQL = (
    f"WITH {_catalog('cat', AUDIT_AT, '2024-06-02')},\n{_policy('pol', 'cat')}\n"
    "SELECT coalesce(bool_or(eol_date < DATE '2024-06-09'), FALSE) AS is_stale FROM pol"
)
LAST_REFRESH_DATE_SQL = """SELECT strftime(CAST(TRY_CAST(conf_value AS TIMESTAMP) AS DATE), '%Y-%m-%d') AS last_refresh
FROM audit_config WHERE conf_name = 'sessions_last_update'"""

CATALOG_HISTORY_SQL = f"""WITH ok AS (
  SELECT fetched_at, payload FROM version_feed
  WHERE json_type(CASE WHEN json_valid(payload) THEN payload END) = 'ARRAY'
), el AS (SELECT fetched_at, unnest(from_json(payload, '{_FEED_SCHEMA}')) AS el FROM ok)
SELECT timezone('UTC', fetched_at) AS fetched_at, el.clientAppId AS app_name, el.clientId AS client_id,
       el.recommendedVersion AS recommended_version, el.minimumSupportedVersion AS minimum_version,
       el.minimumNearingEndOfSupportVersion AS near_end_of_support_version
FROM el"""

CATALOG_THRESHOLD_CHANGES_SQL = f"""WITH ok AS (
  SELECT fetched_at, payload FROM version_feed
  WHERE json_type(CASE WHEN json_valid(payload) THEN payload END) = 'ARRAY'
), seq AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS prev FROM ok),
rows AS (
  SELECT DISTINCT fetched_at, el.clientAppId AS app_name, el.minimumNearingEndOfSupportVersion AS t
  FROM (SELECT fetched_at, unnest(from_json(payload, '{_FEED_SCHEMA}')) AS el FROM ok)
)
SELECT cur.app_name, timezone('UTC', cur.fetched_at) AS changed_at, old.t AS old_threshold, cur.t AS new_threshold
FROM rows cur JOIN seq ON cur.fetched_at = seq.fetched_at
JOIN rows old ON old.fetched_at = seq.prev AND old.app_name = cur.app_name
WHERE cur.t IS DISTINCT FROM old.t"""

# Reports on the graded inventory -----------------------------------------------------------

_REPORT = "is_deprecated, app_name, app_version, last_seen, user_name, os, tool, ip_address"
SESSION_REPORT_SQL = f"WITH {_AUDIT_STATE}\nSELECT {_REPORT} FROM cls"
DEPRECATED_SESSION_REPORT_SQL = f"WITH {_AUDIT_STATE}\nSELECT {_REPORT} FROM cls WHERE is_deprecated"
RECENT_VERSION_COUNTS_SQL = f"""WITH {_AUDIT_STATE}
SELECT client_app_id, app_name, app_version, last_seen, is_deprecated, count(*) AS driver_count
FROM cls WHERE NOT is_unknown_driver AND last_seen >= DATE '2024-05-26' GROUP BY ALL"""
DAILY_CLIENT_TOTALS_SQL = f"""WITH {_AUDIT_STATE},
rvc AS (
  SELECT client_app_id, app_name, app_version, last_seen, is_deprecated, count(*) AS driver_count
  FROM cls WHERE NOT is_unknown_driver AND last_seen >= DATE '2024-05-26' GROUP BY ALL
)
SELECT strftime(last_seen, '%m-%d') AS month_day, app_name, client_app_id,
       CAST(sum(driver_count) AS BIGINT) AS total_drivers
FROM rvc GROUP BY 1, 2, 3"""


def _below(col: str) -> str:
    a, b, c = (_part(col, i) for i in (1, 2, 3))
    return (
        f"coalesce((ver_a < {a}) OR (ver_a = {a} AND ver_b < {b}) "
        f"OR (ver_a = {a} AND ver_b = {b} AND ver_c < {c}), FALSE)"
    )


SUPPORT_TIER_SQL = f"""WITH {_AUDIT_STATE}
SELECT client_app_id, app_version, os, tool, user_name, app_name,
  CASE WHEN is_unknown_driver THEN 'unknown'
       WHEN {_below('minimum_version')} THEN 'unsupported'
       WHEN coalesce(is_deprecated, FALSE) THEN 'deprecated'
       WHEN {_below('recommended_version')} THEN 'outdated'
       ELSE 'current' END AS tier
FROM cls"""

DEPRECATED_USERS_SQL = f"""WITH {_AUDIT_STATE}
SELECT user_name, count(*) AS deprecated_rows,
       list_sort(list(DISTINCT app_name) FILTER (WHERE app_name IS NOT NULL)) AS client_names,
       max(last_seen) AS last_seen
FROM cls WHERE is_deprecated GROUP BY user_name"""


def _verdict_counts(column: str) -> str:
    return f"""WITH {_AUDIT_STATE}
SELECT {column},
  CAST(count(*) FILTER (WHERE is_deprecated IS TRUE) AS BIGINT) AS deprecated,
  CAST(count(*) FILTER (WHERE NOT is_unknown_driver AND is_deprecated IS FALSE) AS BIGINT) AS supported,
  CAST(count(*) FILTER (WHERE NOT is_unknown_driver AND is_deprecated IS NULL) AS BIGINT) AS undetermined,
  CAST(count(*) FILTER (WHERE is_unknown_driver) AS BIGINT) AS unknown
FROM cls GROUP BY {column}"""


DEPRECATED_BY_TOOL_SQL = _verdict_counts("tool")
DEPRECATED_BY_OS_SQL = _verdict_counts("os")
DEPRECATED_IP_ADDRESSES_SQL = f"""WITH {_AUDIT_STATE}
SELECT ip_address, count(DISTINCT user_name) AS users, count(*) AS deprecated_rows,
       list_sort(list(DISTINCT app_name) FILTER (WHERE app_name IS NOT NULL)) AS client_names
FROM cls WHERE is_deprecated AND ip_address IS NOT NULL GROUP BY ip_address"""
TOP_DEPRECATED_VERSIONS_SQL = f"""WITH {_AUDIT_STATE},
u AS (SELECT client_app_id, count(DISTINCT user_name) AS users FROM cls WHERE is_deprecated GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY users DESC, client_app_id) AS place FROM u)
SELECT client_app_id, users, place FROM r WHERE place <= 10"""

REGRADE_BETWEEN_CATALOGS_SQL = "WITH " + ",\n".join(
    [
        inventory_cte("inv", LOOKBACK_START, AUDIT_AT),
        _catalog("oldc", AUDIT_AT, "2024-06-02", fetched_on="2024-03-01"),
        _policy("oldp_all", "oldc"),
        "oldp AS (SELECT DISTINCT * FROM oldp_all)",
        _graded("oldg", "inv", "oldp"),
        _catalog("newc", AUDIT_AT, "2024-06-02", fetched_on="2024-06-01"),
        _policy("newp_all", "newc"),
        "newp AS (SELECT DISTINCT * FROM newp_all)",
        _graded("newg", "inv", "newp"),
    ]
) + """
SELECT o.client_app_id, o.app_version, o.os, o.tool, o.user_name,
       o.is_unknown_driver AS old_unknown, o.is_deprecated AS old_deprecated,
       n.is_unknown_driver AS new_unknown, n.is_deprecated AS new_deprecated
FROM oldg o JOIN newg n
  ON o.client_app_id IS NOT DISTINCT FROM n.client_app_id AND o.app_version IS NOT DISTINCT FROM n.app_version
 AND o.os IS NOT DISTINCT FROM n.os AND o.tool IS NOT DISTINCT FROM n.tool AND o.user_name IS NOT DISTINCT FROM n.user_name
WHERE o.is_unknown_driver IS DISTINCT FROM n.is_unknown_driver OR o.is_deprecated IS DISTINCT FROM n.is_deprecated"""

VANISHED_CLIENT_VERSIONS_SQL = f"""WITH {inventory_cte('inv', LOOKBACK_START, AUDIT_AT)}
SELECT client_app_id, any_value(app_name) AS app_name, max(last_seen) AS last_seen
FROM inv GROUP BY client_app_id HAVING max(last_seen) < DATE '2024-05-03'"""

MERGE_KEY_CONFLICTS_SQL = f"""WITH {inventory_cte('inv', LOOKBACK_START, AUDIT_AT)}
SELECT client_app_id, os, tool, ip_address, count(*) AS row_count, count(DISTINCT user_name) AS users,
       count(DISTINCT app_version) AS versions
FROM inv WHERE client_app_id IS NOT NULL AND os IS NOT NULL AND tool IS NOT NULL AND ip_address IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

# Weekly refresh -------------------------------------------------------------------------------

REFRESH_DELTA_SQL = f"WITH {delta_cte('dlt', OVERLAP_START, NEXT_AT)}\nSELECT {_INVENTORY_COLUMNS} FROM dlt"
REFRESH_INVENTORY_SQL = f"WITH {_refreshed(NEXT_AT, False)}\nSELECT {_INVENTORY_COLUMNS} FROM mrg"
REFRESH_RESTART_SQL = REFRESH_INVENTORY_SQL
REFRESH_INVENTORY_IDEMPOTENT_SQL = (
    f"WITH {_refreshed(NEXT_AT, True)}\nSELECT {_INVENTORY_COLUMNS} FROM mrg"
)
MANUAL_REFRESH_SQL = f"WITH {_refreshed(MIDWEEK_AT, False)}\nSELECT {_INVENTORY_COLUMNS} FROM mrg"
REFRESH_MERGE_COUNTS_SQL = f"""WITH {_refreshed(NEXT_AT, False)},
c AS (SELECT CAST(count(*) FILTER (WHERE action = 'inserted') AS BIGINT) AS rows_inserted,
             CAST(count(*) FILTER (WHERE action = 'updated') AS BIGINT) AS rows_updated FROM mrg)
SELECT rows_inserted, rows_updated,
       CAST(rows_inserted AS VARCHAR) || ' rows inserted, and ' || CAST(rows_updated AS VARCHAR)
       || ' rows updated in sessions.' AS message
FROM c"""

_MERGED_GRADED = f"""mrg_inv AS (SELECT {_INVENTORY_COLUMNS} FROM mrg),
{_graded('mcls', 'mrg_inv', 'pol')}"""

# The checkpoint date is the bootstrap date, so the gap to the refresh is 7 days: the
# NULL-filled snapshot is always due, the zero-filled one when more than one row changed.
REFRESH_HISTORY_ROWS_SQL = f"""WITH {_refreshed(NEXT_AT, False)},
{_MERGED_GRADED},
{_snapshot('snap_null', 'mcls', '2024-06-09', False)},
{_snapshot('snap_zero', 'mcls', '2024-06-09', True)},
changes AS (SELECT count(*) FILTER (WHERE action <> 'kept') AS n FROM mrg)
SELECT * FROM snap_null
UNION ALL
SELECT * FROM snap_zero WHERE (SELECT n FROM changes) > 1"""

REFRESH_HISTORY_ROWS_IDEMPOTENT_SQL = f"""WITH {_refreshed(NEXT_AT, True)},
{_MERGED_GRADED},
{_snapshot('snap_zero', 'mcls', '2024-06-09', True)}
SELECT * FROM snap_zero
WHERE (SELECT max(week_of) FROM deprecation_history) IS NULL
   OR (SELECT max(week_of) FROM deprecation_history) <= DATE '2024-06-02'"""

REFRESH_CHECKPOINT_SQL = f"""WITH {_refreshed(NEXT_AT, False)},
changes AS (SELECT count(*) FILTER (WHERE action <> 'kept') AS n FROM mrg),
boot AS (
  SELECT conf_name, conf_value, last_updated_date FROM audit_config
  WHERE conf_name IS DISTINCT FROM 'sessions_last_update'
  UNION ALL SELECT 'sessions_last_update', '2024-06-02 01:00:00.000', DATE '2024-06-02'
)
SELECT conf_name,
       CASE WHEN conf_name = 'sessions_last_update' AND ((SELECT n FROM changes) > 1 OR 7 > 6)
            THEN '2024-06-09' ELSE conf_value END AS conf_value,
       CASE WHEN conf_name = 'sessions_last_update' AND ((SELECT n FROM changes) > 1 OR 7 > 6)
            THEN DATE '2024-06-09' ELSE last_updated_date END AS last_updated_date
FROM boot"""

NEW_CLIENT_VERSIONS_SQL = f"""WITH {inventory_cte('inv', LOOKBACK_START, AUDIT_AT)},
{_env_sessions('ds', OVERLAP_START, NEXT_AT)},
dsl AS (SELECT * FROM ds WHERE EXISTS (SELECT 1 FROM logins l WHERE l.event_id = ds.login_event_id))
SELECT client_application_id AS client_app_id, {_name('client_application_id')} AS app_name,
       min({_day('created_on')}) AS first_seen, count(DISTINCT user_name) AS users
FROM dsl WHERE client_application_id NOT IN (SELECT client_app_id FROM inv WHERE client_app_id IS NOT NULL)
GROUP BY client_application_id"""

STREAM_INVENTORY_SQL = "WITH " + ",\n".join(
    [
        inventory_cte("inv", LOOKBACK_START, AUDIT_AT),
        delta_cte("dlt", OVERLAP_START, None),
        merge_ctes("mrg", "inv", "dlt", True),
    ]
) + f"\nSELECT {_INVENTORY_COLUMNS} FROM mrg"
STREAM_INVENTORY_RESTART_SQL = STREAM_INVENTORY_SQL

_COUNTS = """SELECT week_of, app_name AS client_name, count(*) FILTER (is_deprecated) AS deprecated_count,
       count(*) FILTER (NOT is_deprecated) AS supported_count
FROM cls WHERE NOT is_unknown_driver GROUP BY ALL"""
STREAM_WEEKLY_HISTORY_SQL = f"""WITH {inventory_cte('inv', LOOKBACK_START, AUDIT_AT)},
{_catalog('cat', AUDIT_AT, '2024-06-02')},
{_policy('pol', 'cat')},
{_env_sessions('late', OVERLAP_START, None)},
weeks AS (SELECT unnest([DATE '2024-06-09', DATE '2024-06-16', DATE '2024-06-23', DATE '2024-06-30']) AS week_of),
present AS (
  SELECT week_of, client_app_id, app_name, app_version, os, tool, user_name, ip_address, ver_a, ver_b, ver_c FROM inv, weeks
  UNION
  SELECT week_of, client_application_id, {_name('client_application_id')}, client_application_version, os, tool, late.user_name,
         client_ip, {', '.join(_part('client_application_version', i) for i in (1, 2, 3))}
  FROM late JOIN logins ON login_event_id = event_id JOIN weeks ON timezone('UTC', created_on) < week_of + INTERVAL 1 HOUR
),
{_graded('cls', 'present', 'pol')}
{_COUNTS}"""

# History ----------------------------------------------------------------------------------------

HISTORY_LATEST_PER_WEEK_SQL = """SELECT week_of, client_name,
       CAST(coalesce(max(deprecated_count), 0) AS BIGINT) AS deprecated_count,
       CAST(coalesce(max(supported_count), 0) AS BIGINT) AS supported_count,
       count(*) AS snapshots
FROM deprecation_history GROUP BY week_of, client_name"""
DEPRECATION_SHARE_TREND_SQL = f"""WITH w AS ({HISTORY_LATEST_PER_WEEK_SQL})
SELECT week_of, client_name,
       CASE WHEN deprecated_count + supported_count <> 0
            THEN deprecated_count / (deprecated_count + supported_count) END AS deprecated_share
FROM w"""
WEEK_OVER_WEEK_CHANGE_SQL = f"""WITH w AS ({HISTORY_LATEST_PER_WEEK_SQL})
SELECT client_name, week_of,
       lag(week_of) OVER (PARTITION BY client_name ORDER BY week_of) AS previous_week_of,
       deprecated_count - lag(deprecated_count) OVER (PARTITION BY client_name ORDER BY week_of) AS deprecated_change,
       supported_count - lag(supported_count) OVER (PARTITION BY client_name ORDER BY week_of) AS supported_change
FROM w"""
DEPRECATION_TREND_SQL = """SELECT week_of, client_name, deprecated_count, supported_count
FROM deprecation_history WHERE client_name IN ('JDBC', 'ODBC', 'Go')"""

# Logs ------------------------------------------------------------------------------------------

_DISTINCT_SESSIONS = "uniq AS (SELECT DISTINCT * FROM sessions)"

SHARED_IP_USERS_SQL = """SELECT client_ip, count(DISTINCT user_name) AS users, count(*) AS login_count,
       timezone('UTC', min(event_timestamp)) AS first_login, timezone('UTC', max(event_timestamp)) AS last_login
FROM logins WHERE client_ip IS NOT NULL GROUP BY client_ip HAVING count(DISTINCT user_name) >= 2"""
LOGIN_FAILURES_BY_CLIENT_TYPE_SQL = f"""SELECT {_day('event_timestamp')} AS login_date, reported_client_type,
       count(*) AS failures, count(DISTINCT user_name) AS users
FROM logins WHERE is_success = 'NO' GROUP BY 1, 2"""
CLIENT_VERSION_DISTRIBUTION_SQL = f"""WITH {_DISTINCT_SESSIONS}
SELECT client_application_id, count(DISTINCT session_id) AS sessions, count(DISTINCT user_name) AS users,
       timezone('UTC', min(created_on)) AS first_seen, timezone('UTC', max(created_on)) AS last_seen
FROM uniq GROUP BY client_application_id"""
UPGRADE_EVENTS_SQL = f"""WITH {_DISTINCT_SESSIONS},
named AS (
  SELECT session_id, user_name, {_name('client_application_id')} AS app_name,
         client_application_version AS v, created_on
  FROM uniq
),
ordered AS (
  SELECT *, lag(v) OVER (PARTITION BY user_name, app_name ORDER BY created_on, session_id) AS prev
  FROM named WHERE app_name IS NOT NULL AND v IS NOT NULL
)
SELECT session_id, user_name, app_name, prev AS from_version, v AS to_version,
       timezone('UTC', created_on) AS changed_at
FROM ordered WHERE prev IS NOT NULL AND prev <> v"""
LATEST_VERSION_PER_USER_SQL = f"""WITH {_DISTINCT_SESSIONS},
named AS (
  SELECT session_id, user_name, {_name('client_application_id')} AS app_name,
         client_application_version AS v, created_on
  FROM uniq WHERE client_application_version IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_name, app_name ORDER BY created_on DESC, session_id DESC) AS r
  FROM named WHERE app_name IS NOT NULL
)
SELECT user_name, app_name, v AS version, timezone('UTC', created_on) AS last_session_at FROM ranked WHERE r = 1"""

SESSION_LOG_QUALITY_SQL = f"""WITH {_env_sessions('q', None, None, '(SELECT DISTINCT * FROM sessions)')},
totals AS (
  SELECT
    CAST((SELECT count(*) FROM sessions) - (SELECT count(DISTINCT session_id) FROM sessions) AS BIGINT) AS repeated_rows,
    count(*) FILTER (WHERE client_application_id IS NULL) AS null_client_id,
    count(*) FILTER (WHERE client_application_id IS NOT NULL AND {_name('client_application_id')} IS NULL) AS no_client_name,
    count(*) FILTER (WHERE client_application_version IS NULL OR {_part('client_application_version', 1)} IS NULL
                       OR {_part('client_application_version', 2)} IS NULL
                       OR {_part('client_application_version', 3)} IS NULL) AS bad_version,
    count(*) FILTER (WHERE json_type(ej) IS DISTINCT FROM 'OBJECT') AS bad_environment,
    count(*) FILTER (WHERE tool IS NULL) AS no_tool,
    count(*) FILTER (WHERE os IS NULL) AS no_os,
    count(*) FILTER (WHERE client_application_id ILIKE '%SNOWFLAKE UI%' OR client_application_id ILIKE '%SQLAPI%'
                       OR tool ILIKE '%Snowflake Web App%') AS excluded_client,
    count(*) FILTER (WHERE login_event_id IS NULL) AS null_login_id,
    count(*) FILTER (WHERE login_event_id IS NOT NULL
                       AND NOT EXISTS (SELECT 1 FROM logins l WHERE l.event_id = q_env.login_event_id)) AS login_not_found
  FROM q_env
)
SELECT issue, CAST(n AS BIGINT) AS sessions FROM totals
UNPIVOT (n FOR issue IN (repeated_rows, null_client_id, no_client_name, bad_version, bad_environment,
                         no_tool, no_os, excluded_client, null_login_id, login_not_found))"""

UNMATCHED_SESSIONS_SQL = f"""WITH {_DISTINCT_SESSIONS}
SELECT session_id, timezone('UTC', created_on) AS created_on, user_name, login_event_id,
       CASE WHEN login_event_id IS NULL THEN 'no_login_id' ELSE 'login_not_found' END AS reason
FROM uniq u WHERE login_event_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM logins l WHERE l.event_id = u.login_event_id)"""
DUPLICATE_SESSIONS_SQL = """SELECT session_id, count(*) AS copies FROM sessions GROUP BY session_id HAVING count(*) > 1"""
QUARANTINE_SESSIONS_SQL = f"""WITH {_DISTINCT_SESSIONS},
c AS (
  SELECT session_id,
    CASE WHEN client_application_id IS NULL THEN 'null_client_id'
         WHEN json_type(CASE WHEN json_valid(client_environment) THEN client_environment END)
              IS DISTINCT FROM 'OBJECT' THEN 'bad_environment'
         WHEN login_event_id IS NULL THEN 'null_login_id' END AS reason
  FROM uniq
)
SELECT session_id, reason FROM c WHERE reason IS NOT NULL"""
STREAM_QUARANTINE_SQL = QUARANTINE_SESSIONS_SQL

OS_TOOL_MATRIX_SQL = f"""WITH {_env_sessions('m', None, None, '(SELECT DISTINCT * FROM sessions)')}
SELECT os, tool, count(DISTINCT session_id) AS sessions, count(DISTINCT user_name) AS users
FROM m GROUP BY ALL"""
ROLLING_7DAY_USERS_SQL = f"""WITH {_DISTINCT_SESSIONS},
a AS (
  SELECT DISTINCT {_name('client_application_id')} AS app_name, {_day('created_on')} AS d, user_name
  FROM uniq
  WHERE {_name('client_application_id')} IS NOT NULL
    AND NOT (client_application_id ILIKE '%SNOWFLAKE UI%') AND NOT (client_application_id ILIKE '%SQLAPI%')
),
days AS (SELECT DISTINCT app_name, d FROM a)
SELECT days.d AS session_date, days.app_name, count(DISTINCT a.user_name) AS users_7d
FROM days JOIN a ON a.app_name = days.app_name AND a.d BETWEEN days.d - INTERVAL 6 DAY AND days.d
GROUP BY ALL"""
USER_CLIENT_MATRIX_SQL = f"""WITH {_DISTINCT_SESSIONS},
n AS (SELECT session_id, user_name, {_name('client_application_id')} AS app_name FROM uniq)
SELECT user_name, count(DISTINCT session_id) AS sessions,
       coalesce(list_sort(list(DISTINCT app_name) FILTER (WHERE app_name IS NOT NULL)), []::VARCHAR[]) AS clients,
       CAST(count(DISTINCT app_name) AS BIGINT) AS client_count
FROM n GROUP BY user_name"""

STREAM_DAILY_CLIENT_COUNTS_SQL = f"""WITH {_DISTINCT_SESSIONS}
SELECT {_day('created_on')} AS session_date, {_name('client_application_id')} AS app_name,
       count(DISTINCT session_id) AS sessions, count(DISTINCT user_name) AS users
FROM uniq GROUP BY 1, 2"""
STREAM_SESSION_IPS_SQL = f"""WITH {_DISTINCT_SESSIONS}
SELECT u.session_id, timezone('UTC', u.created_on) AS created_on, u.user_name, u.client_application_id, l.client_ip
FROM uniq u JOIN logins l ON u.login_event_id = l.event_id"""
STREAM_DEPRECATED_ALERTS_SQL = "WITH " + ",\n".join(
    [
        _env_sessions("al", None, None),
        f"""al_inv AS (
  SELECT user_name, client_application_id, client_application_version, created_on,
         {_name('client_application_id')} AS app_name,
         {_part('client_application_version', 1)} AS ver_a,
         {_part('client_application_version', 2)} AS ver_b,
         {_part('client_application_version', 3)} AS ver_c
  FROM al
)""",
        _catalog("cat", AUDIT_AT, "2024-06-02"),
        _policy("pol", "cat"),
        _graded("g", "al_inv", "pol"),
    ]
) + """
SELECT user_name, client_application_id, client_application_version, timezone('UTC', min(created_on)) AS first_seen
FROM g WHERE is_deprecated GROUP BY ALL"""

SHARED_IP_USER_GROUPS_SQL = """WITH RECURSIVE
edges AS (SELECT DISTINCT user_name, client_ip FROM logins WHERE client_ip IS NOT NULL),
links AS (
  SELECT DISTINCT a.user_name AS u, b.user_name AS v FROM edges a JOIN edges b ON a.client_ip = b.client_ip
),
reach(u, v) AS (
  SELECT u, v FROM links
  UNION
  SELECT r.u, l.v FROM reach r JOIN links l ON r.v = l.u
),
users AS (SELECT DISTINCT user_name FROM logins),
grp AS (
  SELECT users.user_name, coalesce(min(reach.v), users.user_name) AS g
  FROM users LEFT JOIN reach ON reach.u = users.user_name GROUP BY users.user_name
)
SELECT user_name, least(g, user_name) AS group_id, count(*) OVER (PARTITION BY least(g, user_name)) AS group_size
FROM grp"""

# Follow-up on deprecated clients ------------------------------------------------------------

LOGIN_FAILURES_BY_CLIENT_VERSION_SQL = """WITH used AS (
  SELECT user_name, created_on, arg_max({'id': client_application_id}, session_id) AS client
  FROM sessions GROUP BY ALL
)
SELECT u.client.id AS client_app_id, count(*) AS attempts, count(*) FILTER (is_success = 'NO') AS failures,
       count(DISTINCT l.user_name) FILTER (is_success = 'NO') AS failed_users
FROM logins l ASOF LEFT JOIN used u ON l.user_name = u.user_name AND l.event_timestamp > u.created_on
GROUP BY 1"""

_PARTS = ", ".join(f"{_part('client_application_version', i)} AS ver_{s}" for i, s in enumerate("abc", start=1))

UPGRADE_WORKLIST_SQL = f"""WITH {_env_sessions('s', None, None)},
{_catalog('cat', '2999-01-01 00:00:00', '2024-06-30')},
{_policy('pol', 'cat')},
named AS (
  SELECT *, {_name('client_application_id')} AS app_name, {_PARTS} FROM s
),
full_ AS (SELECT * FROM named WHERE app_name IS NOT NULL AND ver_a IS NOT NULL AND ver_b IS NOT NULL AND ver_c IS NOT NULL),
latest AS (
  SELECT DISTINCT user_name, app_name, client_application_version, created_on, ver_a, ver_b, ver_c FROM full_
  QUALIFY rank() OVER (PARTITION BY user_name, app_name ORDER BY created_on DESC, session_id DESC) = 1
),
{_graded('cls', 'latest', 'pol')}
SELECT user_name, app_name, client_application_version AS version, max(recommended_version) AS recommended_version,
       timezone('UTC', created_on) AS last_session_at,
       (SELECT list_sort(list(DISTINCT tool)) FROM full_ f WHERE f.user_name = c.user_name AND f.app_name = c.app_name
        AND f.client_application_version = c.client_application_version) AS tools
FROM cls c WHERE is_deprecated GROUP BY ALL"""

_POLICIES = f"""ok AS (
  SELECT fetched_at, payload FROM version_feed
  WHERE json_type(CASE WHEN json_valid(payload) THEN payload END) = 'ARRAY'
),
cat AS (
  SELECT fetched_at, el.clientAppId AS app_name, el.minimumNearingEndOfSupportVersion AS t
  FROM (SELECT fetched_at, unnest(from_json(payload, '{_FEED_SCHEMA}')) AS el FROM ok)
)"""


def _under(threshold: str) -> str:
    a, b, c = (_part(threshold, i) for i in (1, 2, 3))
    return f"(ver_a < {a} OR (ver_a = {a} AND ver_b < {b}) OR (ver_a = {a} AND ver_b = {b} AND ver_c < {c}))"


WEEKLY_DEPRECATED_USAGE_SQL = f"""WITH {_env_sessions('s', None, None)},
{_POLICIES},
one AS (
  SELECT DISTINCT session_id, created_on, user_name, {_name('client_application_id')} AS app_name, {_PARTS},
         (SELECT max(fetched_at) FROM ok WHERE fetched_at <= created_on) AS in_force
  FROM s
),
graded AS (
  SELECT session_id, created_on, user_name, one.app_name, bool_or(coalesce({_under('cat.t')}, FALSE)) AS old
  FROM one JOIN cat ON cat.fetched_at = one.in_force AND cat.app_name = one.app_name
  JOIN tracked_clients t ON t.app_name = one.app_name
  WHERE t.is_supported AND cat.t <> '' AND ver_a IS NOT NULL AND ver_b IS NOT NULL AND ver_c IS NOT NULL
  GROUP BY ALL
),
dated AS (SELECT *, timezone('UTC', created_on) AS opened_at FROM graded)
SELECT CAST(date_trunc('week', opened_at + INTERVAL 23 HOUR) AS DATE) + 6 AS week_of, app_name, count(*) AS sessions,
       count(DISTINCT user_name) AS users, count(*) FILTER (old) AS deprecated_sessions,
       count(DISTINCT user_name) FILTER (old) AS deprecated_users
FROM dated GROUP BY ALL"""

THRESHOLD_FOLLOWUP_SQL = f"""WITH changes AS ({CATALOG_THRESHOLD_CHANGES_SQL}),
one AS (
  SELECT DISTINCT session_id, timezone('UTC', created_on) AS opened_at, user_name, client_application_version AS version,
         {_name('client_application_id')} AS app_name, {_PARTS}
  FROM sessions
),
seen AS (
  SELECT c.changed_at, one.*, coalesce({_under('c.new_threshold')}, FALSE) AS below,
         lead(opened_at) OVER (PARTITION BY one.app_name, changed_at, user_name ORDER BY opened_at, session_id) AS next_at
  FROM one JOIN changes c ON c.app_name = one.app_name JOIN tracked_clients t ON t.app_name = c.app_name AND t.is_supported
  WHERE ver_a IS NOT NULL AND ver_b IS NOT NULL AND ver_c IS NOT NULL
),
before AS (
  SELECT * FROM seen WHERE opened_at < changed_at
  QUALIFY row_number() OVER (PARTITION BY app_name, changed_at, user_name ORDER BY opened_at DESC, session_id DESC) = 1
),
last_below AS (
  SELECT * FROM seen WHERE below
  QUALIFY row_number() OVER (PARTITION BY app_name, changed_at, user_name ORDER BY opened_at DESC, session_id DESC) = 1
)
SELECT b.app_name, b.changed_at, b.user_name, b.version AS version_before, l.opened_at AS last_below_at, l.next_at AS upgraded_at
FROM before b JOIN last_below l ON l.app_name = b.app_name AND l.changed_at = b.changed_at AND l.user_name = b.user_name
WHERE b.below"""

_INVENTORY_KEY = "client_app_id, app_version, os, tool, user_name"
RECONCILE_INVENTORY_SQL = f"""WITH {_refreshed(NEXT_AT, False)},
{inventory_cte('reb', '2024-03-01 00:00:00', NEXT_AT)},
a AS (SELECT {_INVENTORY_KEY}, max(last_seen) AS seen FROM mrg GROUP BY ALL),
b AS (SELECT {_INVENTORY_KEY}, max(last_seen) AS seen FROM reb GROUP BY ALL),
both_ AS (
  SELECT {', '.join(f'coalesce(a.{k}, b.{k}) AS {k}' for k in _INVENTORY_KEY.split(', '))}, a.seen AS stored_last_seen, b.seen AS rebuilt_last_seen
  FROM a FULL JOIN b ON {' AND '.join(f'a.{k} IS NOT DISTINCT FROM b.{k}' for k in _INVENTORY_KEY.split(', '))}
)
SELECT *, CASE WHEN stored_last_seen IS NULL THEN 'missing' WHEN rebuilt_last_seen IS NULL THEN 'extra'
               WHEN stored_last_seen < rebuilt_last_seen THEN 'stale' ELSE 'ahead' END AS status
FROM both_ WHERE stored_last_seen IS DISTINCT FROM rebuilt_last_seen"""

CLIENT_DASHBOARD_SQL = f"""WITH {_refreshed(NEXT_AT, False)},
{_graded('after_refresh', 'mrg', 'pol')}
SELECT {_REPORT} FROM after_refresh WHERE app_name IN ('JDBC', 'PythonConnector', 'PHP')"""

HIDDEN_DEPRECATED_USE_SQL = f"""WITH {_AUDIT_STATE},
{_env_sessions('h', LOOKBACK_START, AUDIT_AT, '(SELECT DISTINCT * FROM sessions)')},
named AS (
  SELECT *, {_name('client_application_id')} AS app_name, {_PARTS} FROM h_env
  WHERE client_application_id NOT ILIKE '%SNOWFLAKE UI%' AND client_application_id NOT ILIKE '%SQLAPI%'
    AND (tool IS NULL OR tool NOT ILIKE '%Snowflake Web App%')
),
{_graded('old', 'named', 'pol')},
once AS (SELECT DISTINCT session_id, user_name, app_name, client_application_version AS version, created_on, tool FROM old WHERE is_deprecated)
SELECT user_name, app_name, version, count(*) AS sessions, timezone('UTC', max(created_on)) AS last_session_at,
       count(*) - count(tool) AS lost_by_tool, count(tool) AS lost_by_login
FROM once o WHERE NOT EXISTS (
  SELECT 1 FROM cls c WHERE c.user_name = o.user_name AND c.app_name = o.app_name AND c.app_version = o.version)
GROUP BY ALL"""

REBUILT_WEEKLY_HISTORY_SQL = f"""WITH {_env_sessions('s', None, None)},
{_POLICIES},
runs AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-04-07', TIMESTAMP '2024-06-30', INTERVAL 7 DAY)) AS DATE) AS week_of),
latest AS (
  SELECT week_of, client_application_id, client_application_version, os, tool, user_name, max(login_event_id) AS login
  FROM s JOIN runs ON timezone('UTC', created_on) < week_of + INTERVAL 1 HOUR
    AND timezone('UTC', created_on) >= date_trunc('month', week_of) - INTERVAL 3 MONTH
  GROUP BY ALL
),
rows_ AS (
  SELECT week_of, {_name('client_application_id')} AS app_name, {_PARTS} FROM latest JOIN logins ON login = event_id
),
graded AS (
  SELECT r.*, {_under('t')} AS is_deprecated FROM rows_ r
  JOIN cat c ON c.app_name = r.app_name AND c.fetched_at = (
    SELECT max(fetched_at) FROM ok WHERE timezone('UTC', fetched_at) <= week_of + INTERVAL 1 HOUR)
  JOIN tracked_clients k ON k.app_name = r.app_name AND k.is_supported
  WHERE t <> '' AND ver_a IS NOT NULL AND ver_b IS NOT NULL AND ver_c IS NOT NULL
)
SELECT week_of, app_name AS client_name, count(*) FILTER (is_deprecated) AS deprecated_count,
       count(*) FILTER (NOT is_deprecated) AS supported_count
FROM graded GROUP BY ALL"""
