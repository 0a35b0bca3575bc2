"""Address book: apply the change log to the previous snapshot, keep its history, and format contacts for display.

Edits apply in ``edit_id`` order and compare names exactly. A rename moves a contact to another name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.versions import record_versions
from tessera.session import latest_version, new_path, publish_version
from tessera.sources.tables import read_table

FIELDS = ["address", "email", "phone"]
SNAPSHOT_SCHEMA = "name string, address string, email string, phone string, last_edit_id bigint"
#: Contacts of an earlier snapshot enter as edits before all others, with so much taken off their edit ids.
_EARLIER = 1 << 62


def _changes(edits: DataFrame, *carry: str) -> DataFrame:
    """The log with general actions, and each field as a struct that is null where an edit leaves it as it is."""
    action = F.col("action")
    general = F.when(action == "modify_name", "rename").when(action.isin(*[f"modify_{f}" for f in FIELDS]), "set").otherwise(action)
    new = lambda f: F.when(action == "add", F.struct(F.col(f"details.{f}").alias("value"))).when(action == f"modify_{f}", F.struct("value"))
    known = F.when(general.isin("add", "set", "rename", "delete") & ~action.isin("set", "rename"), general)
    return edits.select("edit_id", "name", known.alias("action"), "value", *[new(f).alias(f) for f in FIELDS], *carry)


def apply_changes(edits: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """The new snapshot: the base contacts with every edit applied, the last edit winning."""
    changes = _changes(edits)
    if base is not None:
        kept = [F.struct(F.col(f).alias("value")).alias(f) for f in FIELDS]
        changes = changes.unionByName(base.select(
            (F.col("last_edit_id") - F.lit(_EARLIER)).alias("edit_id"), "name", F.lit("add").alias("action"), F.lit(None).cast("string").alias("value"), *kept))
    last = F.when(F.col("edit_id") < 0, F.col("edit_id") + F.lit(_EARLIER)).otherwise(F.col("edit_id"))
    return record_versions(changes, FIELDS).where("following IS NULL").select("name", *FIELDS, last.alias("last_edit_id"))


def contact_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every version of every contact, published as the next version of the table in ``store``, by default a new one.

    The book after edit ``e`` is the rows with ``from_edit_id <= e`` and ``to_edit_id`` null or greater than ``e``.
    """
    versions = record_versions(_changes(read_table(spark, root, "contact_edits"), "edited_at"), FIELDS, ["edited_at"])
    history = versions.select(
        F.col("edit_id").alias("from_edit_id"), F.col("following.edit_id").alias("to_edit_id"),
        F.col("edited_at").alias("valid_from"), F.col("following.edited_at").alias("valid_to"), "name", *FIELDS)
    return publish_version(history, store or new_path(spark, "contact-history"))


def contact_book_snapshot(spark: SparkSession, root: str, book: str | None = None) -> DataFrame:
    """Apply the change log to the last snapshot of ``book`` and publish the result as its new one in one step.

    ``book`` is the folder of an address book, by default a new and empty one.
    """
    book = book or new_path(spark, "contact-book")
    return publish_version(apply_changes(read_table(spark, root, "contact_edits"), latest_version(spark, book)[1]), book)


def _initial_caps(low):
    """Upper-case each letter that starts the text or follows a non-letter."""
    letters = F.split(low, "")
    return F.array_join(
        F.transform(letters, lambda ch, i: F.when((i == 0) | ~F.get(letters, i - 1).rlike(r"^\p{L}$"), F.upper(ch)).otherwise(ch)), ""
    )


def cards(snapshot: DataFrame) -> DataFrame:
    """Display name, initials and the e-mail's user and provider parts."""
    tidy = F.trim(F.regexp_replace(F.col("name"), r"\s+", " "))
    at = F.locate("@", F.reverse(F.col("email")))
    has_at = F.col("email").isNotNull() & F.col("email").contains("@")
    user = F.substring(F.col("email"), F.lit(1), F.length("email") - at)
    provider = F.lower(F.substring(F.col("email"), F.length("email") - at + 2, F.lit(1 << 30)))
    named = snapshot.withColumn("display_name", _initial_caps(F.lower(tidy)))
    initials = F.array_join(F.transform(F.filter(F.split("display_name", " "), lambda p: p != ""), lambda p: F.upper(F.substring(p, 1, 1))), "")
    return named.select(
        "name", "display_name", initials.alias("initials"),
        F.when(has_at, user).alias("email_user"), F.when(has_at, provider).alias("provider"),
    )


def contact_cards(spark: SparkSession, root: str) -> DataFrame:
    """Display cards for every contact of the snapshot built from the change log."""
    return cards(contact_book_snapshot(spark, root))
