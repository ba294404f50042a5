"""URL filtering with block and allow rules that also reach a page's aliases.

A rule names a host, which covers its subdomains, and the start of a path. Pages that
redirect to each other or name the same canonical address are one page under several
names: a block decision for one name holds for all, unless one is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionwatch.operators.components import connected_components
from versionwatch.operators.skew import lookup
from versionwatch.llm.text import lower_ascii
from versionwatch.session import checkpointed

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def with_address(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without a ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return urls.withColumns({"host": lower_ascii(F.regexp_extract(url, ADDRESS, 1)), "path": F.regexp_extract(url, ADDRESS, 2)})


def attach_rule(addresses: DataFrame, rules: DataFrame, spread: str) -> DataFrame:
    """Add ``rule`` (host and path) and ``ruling`` of the longest fitting rule, else NULL.

    Rules (``host, path, verdict``) meet the distinct hosts first, by every suffix of the
    host; pages then look up their host's rules. Rules for short hosts such as a whole
    top-level domain meet the most hosts and count as the frequent keys.
    """
    by_host = rules.groupBy("host").agg(F.collect_set(F.struct(F.length("path").alias("n"), "path", "verdict")).alias("fitting"))
    by_host = checkpointed(by_host.select(F.xxhash64("host").alias("k"), F.col("host").alias("suffix"), (-F.size(F.split("host", r"\."))).alias("breadth"), "fitting"))
    hosts = addresses.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    tried = hosts.select("host", "n_pages", F.explode(suffixes).alias("suffix")).withColumn("k", F.xxhash64("suffix"))
    found = lookup(tried, by_host, ["k", "suffix"], "breadth", ["host"]).filter("fitting IS NOT NULL")
    named = F.transform("fitting", lambda r: F.struct((r["n"] + F.length("suffix")).alias("n"), F.concat("suffix", r["path"]).alias("rule"), r["path"].alias("path"), r["verdict"].alias("verdict")))
    per_host = found.groupBy("host").agg(F.max("n_pages").alias("n_pages"), F.flatten(F.collect_list(named)).alias("host_rules"))
    per_host = checkpointed(per_host.withColumn("host_key", F.xxhash64("host")))
    judged = lookup(addresses.withColumn("host_key", F.xxhash64("host")), per_host, ["host_key", "host"], "n_pages", [spread])
    best = F.array_max(F.filter("host_rules", lambda r: F.startswith(F.col("path"), r["path"])))
    judged = judged.withColumn("best", best)
    return judged.withColumns({"rule": F.col("best.rule"), "ruling": F.col("best.verdict")}).drop("best", "host_rules", "host_key")


def _without_dots(path: Column) -> Column:
    """``path``, which starts with a slash, with its ``.`` and ``..`` steps carried out."""
    steps = F.split(F.regexp_replace(F.substr(path, F.lit(2)), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
    walk = lambda done, s: F.when(s == ".", done).when(s == "..", up(done)).otherwise(F.concat(done, F.array(s)))
    return F.concat(F.lit("/"), F.array_join(F.aggregate(steps, F.array().cast("array<string>"), walk), "/"))


def resolved(url: Column, target: Column) -> Column:
    """The whole address that ``target`` means on the page ``url``.

    NULL for a target that names no other page: an empty one, a mere fragment, a scheme
    without ``://`` such as ``mailto:``, or a relative one on a page without an address.
    """
    target = F.regexp_replace(F.btrim(target), r"(?s)#.*$", "")
    site, path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), F.regexp_extract(url, ADDRESS, 2)
    folder = F.concat(F.lit("/"), F.regexp_replace(path, r"(?s)^/|[^/]*$", ""))
    place, query = F.regexp_extract(target, r"(?s)^[^?]*", 0), F.regexp_extract(target, r"(?s)\?.*$", 0)
    place = F.when(F.startswith(place, F.lit("/")), place).otherwise(F.concat(folder, place))
    whole = F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), target)
    whole = whole.when((target == "") | (site == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), None)
    whole = whole.when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(site, "^.*?:", 0), target))
    whole = whole.when(F.startswith(target, F.lit("?")), F.concat(site, path, target))
    return whole.otherwise(F.concat(site, _without_dots(place), query))


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target`` for each page that names a canonical address or redirects by a meta tag, as written there but for ``&amp;``."""
    likely = pages.filter(F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|http-equiv"))
    found = F.explode(F.array(*[F.replace(F.regexp_extract("html", p, 1), F.lit("&amp;"), F.lit("&")) for p in (CANONICAL, REFRESH)]))
    return likely.select("url", found.alias("target")).filter("target != ''")


def _node(url: Column) -> Column:
    """One id for all spellings of an address that differ in scheme, fragment, case of the host or an empty path only."""
    url = F.coalesce(url, F.lit(""))
    host, path = lower_ascii(F.regexp_extract(url, ADDRESS, 1)), F.regexp_extract(url, ADDRESS, 2)
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.xxhash64(F.concat(host, F.when(path == "", "/").otherwise(path), query))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` (allow or block) for every page.

    The longest fitting rule decides. A page without one is blocked if any address linked
    to it, directly or through others, is blocked and none is explicitly allowed; else it is
    allowed. ``redirects`` (``url, target``) adds known redirects to the links found in the
    pages; relative targets of both are resolved. A NULL url, or one without ``://``, has empty parts, no rule and is allowed.
    """
    links = page_links(pages) if "html" in pages.columns else None
    if redirects is not None:
        links = redirects.select("url", "target") if links is None else links.unionByName(redirects.select("url", "target"))
    own = attach_rule(with_address(pages.select("page_id", "url")), rules, "page_id").withColumn("node", _node(F.col("url")))
    links = None if links is None else checkpointed(links.select("url", resolved(F.col("url"), F.col("target")).alias("target")).filter("url IS NOT NULL AND target IS NOT NULL"))
    if links is None or links.isEmpty():
        return own.select("page_id", "host", "path", "rule", F.coalesce("ruling", F.lit("allow")).alias("verdict"))
    groups = connected_components(links.select(_node(F.col("url")), _node(F.col("target"))))
    ends = links.select(F.explode(F.array("url", "target")).alias("url")).distinct()
    named = with_address(ends).withColumn("path", F.when(F.col("path") == "", "/").otherwise(F.col("path")))
    ruled = attach_rule(named, rules, "url").withColumn("node", _node(F.col("url"))).select("node", "ruling")
    members = checkpointed(groups.join(ruled, "node").groupBy("component", "node").agg(F.max(F.col("ruling") == "block").alias("block"), F.max(F.col("ruling") == "allow").alias("allow")))
    spread = members.groupBy("component").agg(F.max("block").alias("any_block"), F.max("allow").alias("any_allow"), F.count(F.lit(1)).alias("n"))
    blocked = spread.filter("any_block AND NOT coalesce(any_allow, false)").select("component", F.lit("block").alias("inherited"), "n")
    aliases = lookup(members.select("component", "node"), checkpointed(blocked), ["component"], "n", ["node"]).filter("inherited IS NOT NULL")
    aliases = checkpointed(aliases.select("node", "inherited", F.lit(1).alias("n")))
    judged = lookup(own, aliases, ["node"], "n", ["page_id"])
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruling", "inherited", F.lit("allow")).alias("verdict"))
