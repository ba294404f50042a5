"""Column expressions shared by the audit's operators. All are native Spark expressions."""

from versionwatch.functions.columns import (
    below_version,
    client_name,
    environment,
    is_excluded_client,
    is_excluded_id,
    is_excluded_tool,
    is_json_object,
    keeps_client,
    version_part,
    with_client_fields,
    with_environment,
    with_version_parts,
)

__all__ = [
    "below_version",
    "client_name",
    "environment",
    "is_excluded_client",
    "is_excluded_id",
    "is_excluded_tool",
    "is_json_object",
    "keeps_client",
    "version_part",
    "with_client_fields",
    "with_environment",
    "with_version_parts",
]
