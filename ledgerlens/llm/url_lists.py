"""URL filter lists as they stood when a page was fetched.

List entries are dated: an entry is added, and may be removed and added again.
The dates of an entry become validity intervals, and an as-of join judges
every capture by the entries that were active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``kind, value, valid_from, valid_to`` from ``entries`` (kind, value, action, changed_at).

    ``kind`` is ``host`` (the host and all hosts below it) or ``url`` (that
    address, without scheme, query and fragment); ``action`` is ``add`` or
    ``remove``.  ``valid_to`` is exclusive and null while the entry stands.
    Adding an active entry or removing an inactive one changes nothing; of
    changes at the same instant, adding wins.  Rows with nulls are ignored.
    """
    known = entries.select(
        "kind", F.lower(F.trim("value")).alias("value"), "changed_at", (F.col("action") == "add").alias("added"),
    ).dropna().groupBy("kind", "value", "changed_at").agg(F.max("added").alias("added"))
    history = Window.partitionBy("kind", "value").orderBy("changed_at")
    turns = known.withColumn("before", F.coalesce(F.lag("added").over(history), F.lit(False))).where("added <> before")
    return (turns.withColumn("valid_to", F.lead("changed_at").over(history)).where("added")
            .select("kind", "value", F.col("changed_at").alias("valid_from"), "valid_to"))


def url_host(url: Column) -> Column:
    """The lower-case host, without user, port and final dot; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1))
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def list_keys(url: Column) -> Column:
    """The values that list entries may have to match this address: its host, the hosts above it, and the page."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.struct(
        F.lit("host").alias("kind"), F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("value")))
    path = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#\s]*)", 1)
    page = F.struct(F.lit("url").alias("kind"), F.concat(host, F.lower(F.rtrim(path, F.lit("/")))).alias("value"))
    return F.when(host.isNotNull(), F.concat(hosts, F.array(page)))


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """Per capture ``id, url, fetched_at, blocked, kind, value, since``, the last three from the entry that blocks it.

    Of several active entries the longest value is named.  Captures without a
    host or a time are not blocked.  Rows that are equal in id, address and
    time become one.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("fetched_at"))
    keys = rows.select("*", F.explode_outer(list_keys(F.col("url"))).alias("key")).select(
        "id", "url", "fetched_at", F.col("key.kind").alias("kind"), F.col("key.value").alias("value"))
    intervals = validity_intervals(entries)
    active = ((keys["kind"] == intervals["kind"]) & (keys["value"] == intervals["value"])
              & (keys["fetched_at"] >= intervals["valid_from"])
              & (intervals["valid_to"].isNull() | (keys["fetched_at"] < intervals["valid_to"])))
    match = F.when(intervals["value"].isNotNull(), F.struct(
        F.length(intervals["value"]).alias("length"), intervals["kind"].alias("kind"),
        intervals["value"].alias("value"), intervals["valid_from"].alias("since")))
    return (keys.join(intervals, active, "left")
            .groupBy(keys["id"], keys["url"], keys["fetched_at"]).agg(F.max(match).alias("match"))
            .select("id", "url", "fetched_at", F.col("match").isNotNull().alias("blocked"),
                    "match.kind", "match.value", "match.since"))
