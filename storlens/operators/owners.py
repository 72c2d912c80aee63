"""Numeric user and group ids to names.

The directories (``accounts``, ``account_groups``) are small dimension
tables. The joins are plain equi-joins: the planner broadcasts a directory
only when its measured size is under the broadcast threshold, and falls back
to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_owners(df: DataFrame, accounts: DataFrame, account_groups: DataFrame) -> DataFrame:
    """Add ``owner`` and ``group``.

    When ``uid`` is in the accounts and ``gid`` in the groups, they are the
    names; otherwise **both** fall back to the decimal text of the ids, so a
    known user with an unknown group shows two numbers.
    """
    users = accounts.select(F.col("uid").alias("_uid"), F.col("user_name").alias("_user"))
    groups = account_groups.select(F.col("gid").alias("_gid"), F.col("group_name").alias("_group"))
    joined = df.join(users, df["uid"] == users["_uid"], "left").join(
        groups, F.col("gid") == groups["_gid"], "left"
    )
    found = F.col("_user").isNotNull() & F.col("_group").isNotNull()
    return joined.withColumn(
        "owner", F.when(found, F.col("_user")).otherwise(F.col("uid").cast("string"))
    ).withColumn(
        "group", F.when(found, F.col("_group")).otherwise(F.col("gid").cast("string"))
    ).drop("_uid", "_user", "_gid", "_group")


def user_names(df: DataFrame, accounts: DataFrame, how: str = "left") -> DataFrame:
    """Add ``owner``: the user name of ``uid``. ``how='inner'`` drops unknown uids."""
    users = accounts.select(F.col("uid").alias("_uid"), F.col("user_name").alias("owner"))
    return df.join(users, df["uid"] == users["_uid"], how).drop("_uid")


def resolve_owners_strict(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``owner`` and drop rows whose uid has no name."""
    return user_names(df, accounts, "inner")
