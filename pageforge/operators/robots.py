"""Robots files as rule tables, and the allow/block decision per URL.

A robots file is exploded into numbered lines; agent groups are found with
running window aggregates over the lines of each host (files are small and
one host's lines stay in one task).  The group that governs a crawler becomes
one ordered array of rules per host, so each URL meets its host's rules in a
single row and the first match is found inside the array.  A host without a
fetched (200) robots file allows everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageforge.functions.text import ws_trim
from pageforge.functions.urls import url_host, url_path_and_query


def _unquote(c):
    """Percent-decoding that keeps '+' and leaves invalid escapes as they are."""
    protected = F.regexp_replace(c, r"\+", "%2B")
    return F.coalesce(F.try_url_decode(protected), c)


def robots_lines(robots_files: DataFrame) -> DataFrame:
    """(host, line_no, event, key, value) for the lines of 200 robots files."""
    ok = robots_files.where((F.col("status") == 200) & F.col("body").isNotNull())
    lines = ok.select("host", F.posexplode(F.split("body", "\r\n|\r|\n")).alias("line_no", "raw"))
    stripped = ws_trim(F.regexp_replace("raw", "#.*$", ""))
    has_colon = F.locate(":", stripped) > 0
    key = F.lower(ws_trim(F.substring_index(stripped, ":", 1)))
    value = ws_trim(F.regexp_extract(stripped, "^[^:]*:(.*)$", 1))
    event = (
        F.when(F.col("raw") == "", F.lit("blank"))
        .when(has_colon & (key == "user-agent"), F.lit("agent"))
        .when(has_colon & key.isin("allow", "disallow"), F.lit("rule"))
        .when(has_colon & key.isin("crawl-delay", "request-rate"), F.lit("pace"))
    )
    return lines.select(
        "host",
        "line_no",
        event.alias("event"),
        key.alias("key"),
        value.alias("value"),
    ).where(F.col("event").isNotNull())


def robots_groups(robots_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The agents (host, group_no, agent) and rules (host, group_no, rule_no, allow, path) of all groups.

    Consecutive User-agent lines share a group.  A User-agent line after any
    other line of a group opens the next one, and a blank line ends a group;
    rules outside a group are ignored.  An empty Disallow allows everything.
    """
    ev = robots_lines(robots_files)
    w = Window.partitionBy("host").orderBy("line_no")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_prev", F.lag("event").over(w))
    starts = (F.col("event") == "agent") & (F.col("_prev").isNull() | (F.col("_prev") != "agent"))
    ev = ev.withColumn("group_no", F.sum(starts.cast("int")).over(running).cast("int"))
    ev = ev.withColumn("_last_blank", F.max(F.when(F.col("event") == "blank", F.col("line_no"))).over(running))
    ev = ev.withColumn("_last_agent", F.max(F.when(F.col("event") == "agent", F.col("line_no"))).over(running))
    in_group = F.col("_last_agent").isNotNull() & (
        F.col("_last_blank").isNull() | (F.col("_last_agent") > F.col("_last_blank"))
    )
    agents = ev.where(F.col("event") == "agent").select("host", "group_no", F.col("value").alias("agent")).distinct()
    rules = ev.where((F.col("event") == "rule") & in_group)
    rw = Window.partitionBy("host", "group_no").orderBy("line_no")
    rules = rules.select(
        "host",
        "group_no",
        F.row_number().over(rw).cast("int").alias("rule_no"),
        ((F.col("key") == "allow") | (F.col("value") == "")).alias("allow"),
        F.col("value").alias("path"),
    )
    return agents, rules


def robots_rules(robots_files: DataFrame) -> DataFrame:
    """One row per (host, group, distinct agent, rule), numbered in file order."""
    agents, rules = robots_groups(robots_files)
    return agents.join(rules, ["host", "group_no"]).select("host", "group_no", "agent", "rule_no", "allow", "path")


def agent_token(user_agent: str) -> str:
    """The product token a robots group is matched against: 'archivist/2.1' -> 'archivist'."""
    return user_agent.split("/")[0].lower()


def host_rules(robots_files: DataFrame, user_agent: str) -> DataFrame:
    """(host, rules): the ordered rules of the group that governs ``user_agent``.

    The first group naming an agent contained in the agent's token applies,
    else the first ``*`` group, whether or not it has rules.  Hosts without
    such a group have no row.  A host's array is no longer than its file.
    """
    agents, rules = robots_groups(robots_files)
    agent = F.lower("agent")
    rank = F.when((agent != "*") & F.lit(agent_token(user_agent)).contains(agent), 0).when(agent == "*", 1)
    ranked = agents.withColumn("_rank", rank).where(F.col("_rank").isNotNull())
    chosen = ranked.groupBy("host").agg(F.min(F.struct("_rank", "group_no"))["group_no"].alias("group_no"))
    listed = rules.join(chosen, ["host", "group_no"]).groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("rule_no", "allow", "path", _unquote(F.col("path")).alias("prefix")))).alias("rules")
    )
    return listed


def robots_filter(urls: DataFrame, robots_files: DataFrame, user_agent: str) -> DataFrame:
    """(url, host, allowed) for every distinct URL in ``urls``.

    Percent-escapes compare decoded; a rule path of ``*`` matches every URL;
    ``*`` inside a path is literal.  No matching rule, no robots file, or a
    robots fetch other than 200 allows the URL.
    """
    known = urls.select("url").distinct().withColumn("host", url_host("url"))
    target = _unquote(url_path_and_query("url"))
    matching = F.filter("rules", lambda r: (r["path"] == "*") | target.startswith(r["prefix"]))
    joined = known.join(host_rules(robots_files, user_agent), "host", "left")
    return joined.select("url", "host", F.coalesce(F.get(matching, F.lit(0))["allow"], F.lit(True)).alias("allowed"))
