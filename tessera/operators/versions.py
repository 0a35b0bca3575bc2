"""All versions of records that a log of edits adds, changes, renames and deletes.

A record is known by its name, and a rename moves it to another name. So what happens to a name depends on other
names, and a chain of renames can tie very many of them together. No task replays such a chain. Each name has a
timeline of its own, worked out in ranges of rows, and renames point from one timeline into another:

1. A rename finds a record if its old name is in use just before. That is known at once after an added or deleted
   record, and otherwise follows from earlier renames, whose pointers are shortened round by round.
2. On each timeline, the last event before a row says whether the name is in use and since when, and gives the
   fields set since then. Other fields come from the timeline that the record was moved from, again by pointer jumping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.running import in_ranges, running_totals, with_following, with_previous
from tessera.session import persist_table


def _events(edits: DataFrame, fields: list[str], carry: list[str]) -> DataFrame:
    """A row for each name that an edit touches: a record is added, changed (``set``), leaves or arrives there."""
    action, renamed = F.col("action"), F.col("action") == "rename"
    moved = renamed & (F.col("value") != F.col("name"))
    valid = edits.where(action.isin("add", "set", "delete") | renamed & F.col("value").isNotNull())
    what = F.when(moved, "leave").when(renamed, "set").otherwise(action)
    own = valid.select("name", "edit_id", what.alias("what"), *fields, *carry)
    nothing = [F.lit(None).cast(edits.schema[f].dataType).alias(f) for f in fields]
    return own.unionByName(valid.where(moved).select(F.col("value").alias("name"), "edit_id", F.lit("arrive").alias("what"), *nothing, *carry))


def _found(events: DataFrame) -> DataFrame:
    """``edit_id`` of the renames that find a record under the old name.

    After a rename, the new name is in use if the rename found a record or if the name was in use before. Both
    questions are answered by an earlier event on the same name: no record if there is none or one left or was
    deleted, a record if one was added, and after another rename the answer is that rename's.
    """
    before = with_previous(events.where("what <> 'set'").select("name", "edit_id", "what", "__range"), ["name"], ["edit_id"], ["edit_id", "what"])
    at = lambda what: F.max(F.when(F.col("what") == what, F.col("previous")))
    renames = before.where("what IN ('leave', 'arrive')").groupBy("edit_id").agg(at("leave").alias("old"), at("arrive").alias("new"))
    pointer = lambda side: F.when(F.col(f"{side}.what") == "arrive", F.col(f"{side}.edit_id"))
    added = lambda side: F.coalesce(F.col(f"{side}.what") == "add", F.lit(False))
    renames = persist_table(renames.select("edit_id", pointer("old").alias("a"), pointer("new").alias("b"), added("old").alias("found"), (added("old") | added("new")).alias("used")), "renames")

    undecided = ~F.col("used") & (F.col("a").isNotNull() | F.col("b").isNotNull())
    nodes = renames.select("edit_id", "a", "b", "used")
    while not (left := nodes.where(undecided)).isEmpty():
        for side in ("a", "b"):
            to = nodes.select(F.col("edit_id").alias(side), F.struct("a", "b", "used").alias(f"at_{side}"))
            left = left.join(to, side, "left")

        def shorter(side: str) -> Column:
            """Where the pointer leads if that rename has one pointer left, and the pointer itself if it has two."""
            one, two = F.col(f"at_{side}.a"), F.col(f"at_{side}.b")
            return F.when(one.isNotNull() & two.isNotNull() & (one != two), F.col(side)).otherwise(F.coalesce(one, two))

        used = F.coalesce("at_a.used", F.lit(False)) | F.coalesce("at_b.used", F.lit(False))
        nodes = persist_table(nodes.where(~undecided).unionByName(left.select("edit_id", shorter("a").alias("a"), shorter("b").alias("b"), used.alias("used"))), "renames")
    decided = nodes.where("used").select(F.col("edit_id").alias("a"), F.lit(True).alias("through"))
    return renames.join(decided, "a", "left").where("found OR through").select("edit_id")


def _origins(leaving: DataFrame, fields: list[str]) -> DataFrame:
    """The fields of every moved record as it left its old name: ``arrival`` (the edit) and the fields."""
    moved = persist_table(leaving, "moved-records")
    while not moved.where("since IS NOT NULL").isEmpty():
        above = moved.select(F.col("arrival").alias("since"), F.col("since").alias("__since"), *[F.col(f).alias(f"__{f}") for f in fields])
        moved = moved.join(above, "since", "left").select("arrival", F.col("__since").alias("since"), *[F.coalesce(f, f"__{f}").alias(f) for f in fields])
        moved = persist_table(moved, "moved-records")
    return moved.drop("since")


def record_versions(edits: DataFrame, fields: list[str], carry: list[str] | None = None) -> DataFrame:
    """One row per version: ``name``, the fields, ``edit_id`` and ``carry`` of its edit, and the struct ``following``
    with those of the edit that ended it (null while it stands).

    ``edits`` has a unique ``edit_id``, which orders it, and ``name``, ``action``, ``value`` (the new name in a rename)
    and the fields, each a struct with the one member ``value``, or null where the edit leaves the field as it is.
    Actions are ``add`` (which sets all fields and replaces a record of that name), ``set``, ``rename`` (which
    replaces a record of the new name) and ``delete``. Renames to null, other actions and edits of records that don't
    exist change nothing.
    """
    carry = carry or []
    events = in_ranges(_events(edits, fields, carry), ["name"], ["edit_id"])
    found = _found(events)
    events = events.where("what <> 'arrive'").unionByName(events.where("what = 'arrive'").join(found, "edit_id", "left_semi").select(events.columns))
    events = with_following(events, ["name"], ["edit_id"], ["edit_id", *carry])

    last = lambda condition, *columns: ("max", F.when(condition, F.struct("edit_id", *columns)))
    what = F.col("what")
    events = running_totals(events, ["name"], ["edit_id"], {
        "begin": last(what.isin("add", "arrive"), "what"), "over": last(what.isin("leave", "delete")),
        **{f"last_{f}": last(F.col(f).isNotNull(), F.col(f).alias("set")) for f in fields},
    })
    since = F.when(F.col("begin.what") == "arrive", F.col("begin.edit_id"))
    known = [F.when(F.col(f"last_{f}.edit_id") >= F.col("begin.edit_id"), F.col(f"last_{f}.set")).alias(f) for f in fields]
    events = persist_table(events.select("name", "edit_id", *carry, "what", "following", since.alias("since"), *known, F.coalesce(F.col("begin.edit_id") > F.col("over.edit_id"), F.col("begin").isNotNull()).alias("in_use")), "timelines")

    leaving = events.where("what = 'leave'").join(found, "edit_id", "left_semi").select(F.col("edit_id").alias("arrival"), "since", *fields)
    origins = _origins(leaving, fields).select(F.col("arrival").alias("since"), *[F.col(f).alias(f"__{f}") for f in fields])
    versions = events.where("in_use").join(origins, "since", "left")
    return versions.select("name", *[F.coalesce(f, f"__{f}")["value"].alias(f) for f in fields], "edit_id", *carry, "following")
