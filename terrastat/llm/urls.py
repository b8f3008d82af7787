"""Filter web captures by dated lists: what counts is the list as it was when a page was fetched.

Dated entries become validity intervals; an as-of join finds for every capture
the entries active at its fetch time, and the most specific one decides.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.llm.tables import bounded_side, free_name, kept

ACTIONS = ("withdraw", "allow", "block")
#: Characters that a host name can have; longer ones are no hosts and match no entry.
LONGEST_HOST = 253


def _host(url: Column) -> Column:
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)?([^/?#:@]++)", 1))
    host = F.regexp_replace(host, r"\.$", "")
    return F.when(F.length(host).between(1, LONGEST_HOST), host)


def _steps(url: Column) -> Column:
    """The parts of the path between slashes, without query and fragment."""
    path = F.regexp_extract(url, r"^[^:/?#]++://[^/?#]++(/[^?#]*+)", 1)
    return F.filter(F.split(path, "/", -1), lambda step: step != "")


def listed_names(url: Column, depth: int = 1) -> Column:
    """What a list may call a page: its host, each domain above it, and the host with up to ``depth`` steps of the path."""
    host, steps = _host(url), F.slice(_steps(url), 1, depth)
    joined = lambda parts, mark: F.array_join(parts, mark)
    labels = F.split(host, r"\.", -1)
    domains = F.transform(labels, lambda _, i: joined(F.slice(labels, i + 1, F.size(labels)), "."))
    below = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), joined(F.slice(steps, 1, i + 1), "/")))
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, below)))


def entry_name(entry: Column) -> Column:
    """A list's entry (host, or host with path) as :func:`listed_names` writes it; null if it has no host."""
    url = F.concat(F.lit("http://"), F.lower(entry))
    return F.array_join(F.concat(F.array(_host(url)), _steps(url)), "/")


def listed_intervals(lists: DataFrame) -> DataFrame:
    """``name``, ``action`` (block), ``list_name``, ``since`` and ``until`` of lists that date both ends of an entry.

    ``lists`` has ``list_name``, ``entry``, ``listed_from`` and ``listed_until`` (null: still listed).
    """
    return lists.where(_host(F.concat(F.lit("http://"), "entry")).isNotNull() & F.col("listed_from").isNotNull()).select(
        entry_name(F.col("entry")).alias("name"), F.lit("block").alias("action"), "list_name",
        F.col("listed_from").alias("since"), F.col("listed_until").alias("until"),
    ).distinct()


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``name``, ``action``, ``since`` and ``until`` (exclusive; null: still valid) of the active entries.

    ``entries`` has ``name`` (domain, or host with path), ``action`` (block, allow,
    withdraw) and ``since``. An entry holds until the next one of its name. Of
    several at one time, block goes before allow and allow before withdraw. Entries
    with a null or an unknown action are ignored.
    """
    rank = F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action"))
    known = entries.where(F.col("name").isNotNull() & F.col("since").isNotNull() & (rank > 0))
    known = known.groupBy(entry_name(F.col("name")).alias("name"), "since").agg(F.max(rank).alias("rank"))
    until = F.lead("since").over(Window.partitionBy("name").orderBy("since"))
    action = F.element_at(F.array(*map(F.lit, ACTIONS)), F.col("rank").cast("int"))
    return known.select("name", action.alias("action"), "since", until.alias("until")).where("action != 'withdraw'")


def with_url_verdicts(captures: DataFrame, intervals: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Add ``blocked``, ``entry`` (the name that decided) and ``list_name`` (its list) to each capture.

    ``intervals`` comes from :func:`listed_intervals` or :func:`validity_intervals`. A
    host covers its pages and the domains below it; a host with a path covers the pages
    below that path. The longest name that was active at the fetch time decides; of
    several lists with that name, the last in alphabetical order is given.

    Captures without a host or a fetch time, and those that no entry covers, aren't
    blocked and have a null ``entry``. Repeated captures are judged each. Columns named
    as the three new ones are replaced.
    """
    if "list_name" not in intervals.columns:
        intervals = intervals.withColumn("list_name", F.lit(None).cast("string"))
    intervals = kept(intervals)
    depth = intervals.agg(F.max(F.size(F.split("name", "/")) - 1)).first()[0] or 0
    asked = captures.select(F.lower(F.col(url)).alias("url"), F.col(fetched).alias("at")).where("url is not null and at is not null")
    asked = asked.distinct().withColumn("name", F.explode(listed_names(F.col("url"), depth)))
    active = (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    covered = asked.join(bounded_side(intervals), "name").where(active)
    decided = covered.groupBy("url", "at").agg(F.max(F.struct(F.length("name"), "name", "action", "list_name")).alias("best"))
    key, at, best = (free_name(captures, c) for c in ("decided_url", "decided_at", "best"))
    decided = decided.select(F.col("url").alias(key), F.col("at").alias(at), F.col("best").alias(best))
    out = captures.join(decided, (F.lower(captures[url]) == decided[key]) & (captures[fetched] == decided[at]), "left")
    found = F.col(best)
    out = out.withColumns({"blocked": F.coalesce(found["action"] == "block", F.lit(False)), "entry": found["name"], "list_name": found["list_name"]})
    return out.drop(key, at, best)
