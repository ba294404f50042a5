"""Column expressions for client ids, versions and client environments.

Each function returns a Spark ``Column`` (or adds columns to a DataFrame) built only from
built-in expressions, so the work stays inside whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The client name is group 1 of the first match of this pattern in the client id: the
# text before the first whitespace-and-digit ("JDBC 3.13.9" -> "JDBC").
CLIENT_NAME_PATTERN = r"(\D+)\s\d+"

# Sessions from these clients are console or REST traffic, not client libraries; the
# match ignores case and looks anywhere in the text.
EXCLUDED_ID_PARTS = ["SNOWFLAKE UI", "SQLAPI"]
EXCLUDED_TOOL_PARTS = ["Snowflake Web App"]

# The two keys read from the client environment JSON object.
ENVIRONMENT_SCHEMA = "OS: string, APPLICATION: string"
# Strict JSON: single-quoted strings are not JSON.
_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _json_objects(text) -> Column:
    """The text's single JSON object in an array; NULL for anything else.

    Alone, the parser would accept an object followed by other text. As the only element of
    an array, the whole text has to be one object.
    """
    listed = F.concat(F.lit("["), _col(text), F.lit("]"))
    parsed = F.from_json(listed, f"array<struct<{ENVIRONMENT_SCHEMA}>>", _JSON_OPTIONS)
    return F.when(F.size(parsed) == 1, parsed)


def environment(text) -> Column:
    """Parse the client environment into a struct of ``OS`` and ``APPLICATION``.

    Keys are case-sensitive. A missing key, a JSON null, a NULL or malformed text, and
    text that is not a JSON object all give NULL fields.
    """
    return F.get(_json_objects(text), F.lit(0))


def is_json_object(text) -> Column:
    """True when the text is a JSON object, false otherwise (also for NULL)."""
    return F.get(_json_objects(text), F.lit(0)).isNotNull()


def with_environment_struct(df: DataFrame, name: str, column: str = "client_environment") -> DataFrame:
    """Add ``environment(column)`` as ``name``, parsing each text once.

    The parsed value is used twice, so it gets a column of its own first; within one expression
    Spark would parse the text for each use.
    """
    listed = F.concat(F.lit("["), F.col(column), F.lit("]"))
    parsed = df.withColumn("_objects", F.from_json(listed, f"array<struct<{ENVIRONMENT_SCHEMA}>>", _JSON_OPTIONS))
    only = F.when(F.size("_objects") == 1, F.col("_objects"))
    return parsed.withColumn(name, F.get(only, F.lit(0))).drop("_objects")


def with_environment(df: DataFrame, column: str = "client_environment") -> DataFrame:
    """Add ``os`` and ``tool`` from the JSON keys ``OS`` and ``APPLICATION``."""
    env = environment(column)
    return df.withColumns({"os": env["OS"], "tool": env["APPLICATION"]})


def client_name(client_id) -> Column:
    """The client name inside a client id, or NULL when the pattern does not match."""
    return F.nullif(F.regexp_extract(_col(client_id), CLIENT_NAME_PATTERN, 1), F.lit(""))


def version_part(version, n: int) -> Column:
    """Part ``n`` (1-based) of a dotted version as a 64-bit integer.

    A missing, empty or non-integer part is NULL; leading zeros and surrounding spaces
    are accepted. 64 bits keep 14-digit build stamps.
    """
    return F.split_part(_col(version), F.lit("."), F.lit(n)).try_cast("long")


def with_version_parts(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Add ``{prefix}_a``, ``{prefix}_b`` and ``{prefix}_c``: the first three parts."""
    return df.withColumns(
        {f"{prefix}_{s}": version_part(column, i) for i, s in enumerate("abc", start=1)}
    )


def with_client_fields(df: DataFrame, id_column: str, version_column: str) -> DataFrame:
    """Add ``app_name`` and ``ver_a``..``ver_c`` derived from a client id and version."""
    return with_version_parts(
        df.withColumn("app_name", client_name(id_column)), version_column, "ver"
    )


def _contains_any(column: Column, parts) -> Column:
    cond = None
    for part in parts:
        c = column.ilike(f"%{part}%")
        cond = c if cond is None else cond | c
    return cond


def is_excluded_id(client_id) -> Column:
    """A console or REST-API client id, ignoring case (NULL for a NULL id)."""
    return _contains_any(_col(client_id), EXCLUDED_ID_PARTS)


def is_excluded_tool(tool) -> Column:
    """A web-console tool, ignoring case (NULL for a NULL tool)."""
    return _contains_any(_col(tool), EXCLUDED_TOOL_PARTS)


def is_excluded_client(client_id, tool) -> Column:
    """Console and REST traffic, in SQL three-valued logic (NULL when undecided)."""
    return is_excluded_id(client_id) | is_excluded_tool(tool)


def keeps_client(client_id, tool) -> Column:
    """Filter predicate of the audit: a named client library used from a named tool.

    Drops console and REST traffic ignoring case, and drops rows whose client id or
    tool is NULL (``NOT ILIKE`` on NULL is NULL, which a filter rejects).
    """
    return ~is_excluded_client(client_id, tool)


def below_version(a, b, c, xa, xb, xc) -> Column:
    """Whether (a, b, c) is strictly below (xa, xb, xc), in SQL three-valued logic.

    Lower major; or equal major and lower minor; or both equal and lower patch. A NULL
    part can make the answer NULL, as SQL comparisons do.
    """
    a, b, c, xa, xb, xc = (_col(x) for x in (a, b, c, xa, xb, xc))
    return (a < xa) | ((a == xa) & (b < xb)) | ((a == xa) & (b == xb) & (c < xc))
