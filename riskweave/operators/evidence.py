"""What an investigator looks at: values shared with risky accounts, and how new a payment's device is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.columns import well_formed_time
from riskweave.operators.graph import long_identifiers
from riskweave.session import written

UID = "uid"


def shared_risk(logs: Sequence[DataFrame], columns: Sequence[str], tags: DataFrame, users: DataFrame) -> DataFrame:
    """Per user of ``users``, the identifier values that they share with accounts tagged 1.

    Columns: uid, attr, value, ``other_users`` with the value, and how many of
    these are tagged risky (1) and normal (0) in ``tags``. A column is read
    from each log that has it; the user never counts.
    """
    parts = [long_identifiers(log, [c for c in columns if c in log.columns], keys=(UID,)) for log in logs]
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    values = written(values.distinct().join(tags.select(UID, "tag"), UID, "left"), "evidence")
    risky, normal = F.count(F.when(F.col("tag") == 1, 1)), F.count(F.when(F.col("tag") == 0, 1))
    of_value = values.groupBy("attr", "value").agg(F.count("*").alias("n"), risky.alias("risky"), normal.alias("normal"))
    suspect = written(of_value.where("risky > 0"), "evidence")
    own = lambda tag: F.when(F.col("tag") == tag, 1).otherwise(0)
    found = values.join(users.select(UID).distinct(), UID, "left_semi").join(suspect, ["attr", "value"])
    return found.select(
        UID, "attr", "value", (F.col("n") - 1).alias("other_users"), (F.col("risky") - own(1)).alias("other_risky"),
        (F.col("normal") - own(0)).alias("other_normal")).where("other_risky > 0")


def moment() -> Column:
    """Seconds since day 0 of a log row, null if its day or time is missing or malformed."""
    part = lambda first: F.substring("time", first, 2).try_cast("int")
    return F.when(well_formed_time(), F.col("day").cast("long") * 86400 + part(1) * 3600 + part(4) * 60 + part(7))


def device_ages(payments: DataFrame, operations: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Every payment with ``device_age``, the seconds since its user first used its device1 in either
    log, and ``older_devices``, how many others the user had used before that.

    Rows without a device or a proper moment are left out.
    """
    used = lambda log, columns: log.withColumn("moment", moment()).where("moment IS NOT NULL AND device1 IS NOT NULL").select(*columns, "moment")
    each = [UID, "device1"]
    first = used(payments, each).unionByName(used(operations, each)).groupBy(*each).agg(F.min("moment").alias("first_use"))
    # The window holds a user's different devices, not their events.
    order = F.rank().over(Window.partitionBy(UID).orderBy("first_use"))
    known = written(first.withColumn("older_devices", (order - 1).cast("long")), "evidence")
    return used(payments, keep).join(known, each).select(
        *keep, (F.col("moment") - F.col("first_use")).alias("device_age"), "older_devices")
