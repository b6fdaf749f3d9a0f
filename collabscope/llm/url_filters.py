"""URL filters as of the time a page was fetched.

Filter lists change: a site is listed on one day and removed on another. The
dated entries of each listed site become intervals of validity, from one entry to
the next. A capture is then judged by the entries that held when it was fetched,
for its host and for every domain above it; the most specific one decides.

Intervals are filed by month, so the join is on (site, month): a site with a
third of all captures is spread over the months of its captures, and a site with
a long history meets only the entries of one month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and a final dot; null if there is none."""
    host = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    host = F.regexp_replace(F.lower(host), r"\.+$", "")
    return F.when(host != "", host)


def sites_of(host: Column) -> Column:
    """The host and every domain above it, most specific first; an address of numbers has only itself."""
    labels = F.split(host, r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    return F.when(host.rlike(r"^[0-9.]+$"), F.array(host)).otherwise(above)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``site``, ``action``, ``valid_from`` and ``valid_to`` (null: still valid) from dated entries.

    ``entries`` has ``site``, ``listed_at`` and ``action``. An entry holds until the
    site's next one. Of several entries at the same time the last in the order of
    their actions holds. Entries without a site or a time are left out.
    """
    dated = entries.where("site IS NOT NULL AND listed_at IS NOT NULL").select(
        F.lower(F.trim("site")).alias("site"), "listed_at", "action"
    )
    once = dated.groupBy("site", "listed_at").agg(F.max("action").alias("action"))
    following = F.lead("listed_at").over(Window.partitionBy("site").orderBy("listed_at"))
    return once.select("site", "action", F.col("listed_at").alias("valid_from"), following.alias("valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``capture_id``, ``host``, ``site``, ``action`` and ``listed_at`` of the entry that decided, and ``blocked``.

    ``captures`` has ``capture_id``, ``url`` and ``fetched_at``. A capture is
    blocked if the entry that decides says ``block``; it isn't if that says anything
    else or no entry held. Captures without a host or a time have no entry. Every
    capture has one row, repeated ones as often as they occur.
    """
    pages = captures.select("capture_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    asked = pages.where("host IS NOT NULL AND fetched_at IS NOT NULL").select("host", "fetched_at").distinct()
    month = F.trunc("fetched_at", "month")
    asked = asked.select("*", month.alias("month"), F.posexplode(sites_of(F.col("host"))).alias("level", "site"))

    # Entries still valid are filed up to the month of the last capture.
    last = asked.agg(F.max("month").alias("last")).collect()[0]["last"]
    begins = F.trunc("valid_from", "month")
    ends = F.greatest(begins, F.trunc(F.coalesce("valid_to", F.lit(last).cast("timestamp")), "month"))
    months = F.sequence(begins, ends, F.expr("interval 1 month"))
    intervals = validity_intervals(entries).select("*", F.explode(months).alias("month"))
    held = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    entry = F.struct("level", "site", "action", F.col("valid_from").alias("listed_at"))
    decided = asked.join(intervals, ["site", "month"]).where(held).groupBy("host", "fetched_at").agg(F.min(entry).alias("entry"))
    judged = pages.join(decided, ["host", "fetched_at"], "left")
    return judged.select(
        "capture_id", "host", "entry.site", "entry.action", "entry.listed_at",
        F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"),
    )
