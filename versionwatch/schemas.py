"""Schemas of the audit's inputs and of the tables it stores.

Inputs are read with only the columns the audit uses; the stored tables have fixed
schemas so that an empty table and a computed one always agree.
"""

from pyspark.sql import types as T

SESSION_COLUMNS = {
    "session_id": T.LongType(),
    "created_on": T.TimestampType(),
    "user_name": T.StringType(),
    "login_event_id": T.LongType(),
    "client_application_id": T.StringType(),
    "client_application_version": T.StringType(),
    "client_environment": T.StringType(),
}

LOGIN_COLUMNS = {
    "event_id": T.LongType(),
    "event_timestamp": T.TimestampType(),
    "user_name": T.StringType(),
    "client_ip": T.StringType(),
    "reported_client_type": T.StringType(),
    "is_success": T.StringType(),
}

VERSION_FEED_COLUMNS = {"fetched_at": T.TimestampType(), "payload": T.StringType()}

TRACKED_COLUMNS = {"app_name": T.StringType(), "is_supported": T.BooleanType()}

CONFIG_COLUMNS = {
    "conf_name": T.StringType(),
    "conf_value": T.StringType(),
    "last_updated_date": T.DateType(),
}

HISTORY_COLUMNS = {
    "week_of": T.DateType(),
    "client_name": T.StringType(),
    "deprecated_count": T.LongType(),
    "supported_count": T.LongType(),
}


def struct(columns: dict) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns.items()])


SESSIONS_SCHEMA = struct(SESSION_COLUMNS)
CONFIG_SCHEMA = struct(CONFIG_COLUMNS)
HISTORY_SCHEMA = struct(HISTORY_COLUMNS)
TRACKED_SCHEMA = struct(TRACKED_COLUMNS)

# One element of the version feed's JSON array; only these keys are read.
FEED_ELEMENT_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("clientAppId", T.StringType()),
            T.StructField("clientId", T.StringType()),
            T.StructField("recommendedVersion", T.StringType()),
            T.StructField("minimumSupportedVersion", T.StringType()),
            T.StructField("minimumNearingEndOfSupportVersion", T.StringType()),
        ]
    )
)

CATALOG_COLUMNS = [
    "app_name",
    "client_id",
    "recommended_version",
    "minimum_version",
    "near_end_of_support_version",
    "eol_date",
]

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("app_name", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("recommended_version", T.StringType()),
        T.StructField("minimum_version", T.StringType()),
        T.StructField("near_end_of_support_version", T.StringType()),
        T.StructField("eol_date", T.DateType()),
    ]
)

POLICY_COLUMNS = [
    "app_name",
    "client_id",
    "eol_date",
    "recommended_version",
    "minimum_version",
    "near_end_of_support_version",
    "is_supported",
    "eol_a",
    "eol_b",
    "eol_c",
]

INVENTORY_COLUMNS = [
    "client_app_id",
    "app_name",
    "app_version",
    "last_seen",
    "os",
    "tool",
    "user_name",
    "ip_address",
    "ver_a",
    "ver_b",
    "ver_c",
]

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("client_app_id", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("last_seen", T.DateType()),
        T.StructField("os", T.StringType()),
        T.StructField("tool", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("ver_a", T.LongType()),
        T.StructField("ver_b", T.LongType()),
        T.StructField("ver_c", T.LongType()),
    ]
)

# The grain of the bootstrap inventory, and the grain of a refresh's change set.
INVENTORY_GRAIN = ["client_app_id", "app_version", "os", "tool", "user_name"]
DELTA_GRAIN = INVENTORY_GRAIN + ["ip_address"]
# The weekly refresh matches stored rows on these four columns only.
MERGE_KEY = ["client_app_id", "os", "tool", "ip_address"]

CLASSIFIED_COLUMNS = [
    "client_app_id",
    "app_name",
    "client_id",
    "app_version",
    "last_seen",
    "tool",
    "is_unknown_driver",
    "is_deprecated",
    "os",
    "user_name",
    "ip_address",
]
