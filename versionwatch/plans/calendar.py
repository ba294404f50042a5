"""The audit calendar the named queries report on.

The audit bootstraps on a Sunday at 01:00 UTC and refreshes weekly at the same hour. The
named queries report on the extract's bootstrap at ``AUDIT_AT`` and on the weekly
refresh that follows it; a hand-run refresh mid-week uses ``MIDWEEK_REFRESH_AT``. Every
job also takes an explicit ``as_of``, which replaces every clock read.
"""

AUDIT_AT = "2024-06-02 01:00:00"
NEXT_REFRESH_AT = "2024-06-09 01:00:00"
MIDWEEK_REFRESH_AT = "2024-06-05 01:00:00"

# Backfill: bootstrap early, then replay each weekly refresh in turn.
BACKFILL_BOOTSTRAP_AT = "2024-03-03 01:00:00"
BACKFILL_LAST_REFRESH_AT = "2024-06-30 01:00:00"
# An interrupted backfill: its last complete week, and the run that stops halfway.
BACKFILL_COMPLETE_AT = "2024-04-28 01:00:00"
BACKFILL_STOPPED_AT = "2024-05-05 01:00:00"
# First week of the trend that is rebuilt from the logs.
TREND_FROM = "2024-04-07 01:00:00"

# The two catalog downloads compared when regrading (their fetch dates).
OLDER_CATALOG_ON = "2024-03-01"
NEWER_CATALOG_ON = "2024-06-01"

# Window lengths of the reports.
RECENT_DAYS = 7
VANISHED_DAYS = 30
