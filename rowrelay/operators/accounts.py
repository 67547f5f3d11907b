"""Identity resolution for user accounts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import translate, trim

from rowrelay.operators.chains import find_connected_components
from rowrelay.operators.skew import with_group_totals
from rowrelay.support.frames import enable_shuffle_reuse


def find_linked_accounts(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Group users linked directly or transitively by any current or past email address.

    Accounts that exist only in the change log still link others and count towards ``group_id`` and ``group_size``.
    Each account is linked only to the minimum id for an address, so a placeholder address shared by millions of
    accounts does not produce a quadratic number of pairs.
    """
    user_emails = users.select("id", "email").unionByName(
        changes.filter("op <> 'd'").select("id", "after.email")
    )
    normalized_email = translate(trim("email"), ascii_uppercase, ascii_lowercase).alias(
        "address"
    )
    user_emails = enable_shuffle_reuse(
        user_emails.select("id", normalized_email).filter("address <> ''").distinct()
    )
    edges = with_group_totals(
        user_emails, ["address"], "id", least=("min", "id")
    ).selectExpr("id AS a", "least AS b")
    groups = with_group_totals(
        find_connected_components(edges), ["group_id"], "node", group_size=("sum", "1L")
    )
    return users.join(groups.withColumnRenamed("node", "id"), "id", "left").selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
