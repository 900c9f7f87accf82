"""What re-issued sheets change in the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall import schemas

#: Columns that identify a row within its race and session, by table.
MATCHED_ON = {
    "drivers": ["no"],
    "lap_times": ["no", "lap"],
    "lap_chart": ["no", "lap"],
    "race_results": ["no"],
}
UNIT = ["race_id", "session"]


def changes(name: str, stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Differences between stored and incoming rows of one table: ``table,
    race_id, session, no, lap, field, change, old_value, new_value``.

    Only races and sessions with rows on both sides are compared.  A matched
    row gives one row per value that differs (``changed``; a NULL differs from
    every value), an unmatched one a row without a field (``added`` or
    ``removed``).  Rows without a car number or lap match no other.
    """
    keys = MATCHED_ON[name]
    fields = [c for c in schemas.TABLES[name].fieldNames() if c not in UNIT + keys]

    def side(df: DataFrame, values: str) -> DataFrame:
        session = F.col("session") if schemas.has_session(name) else F.lit("r")
        texts = F.struct(*(F.col(c).cast("string").alias(c) for c in fields))
        return df.select("race_id", session.alias("session"), *keys, texts.alias(values))

    old, new = side(stored, "_old"), side(incoming, "_new")
    both = old.select(UNIT).distinct().join(new.select(UNIT).distinct(), UNIT)
    pairs = old.join(both, UNIT, "left_semi").join(new.join(both, UNIT, "left_semi"), UNIT + keys, "full")

    def change(kind: str, field: str | None = None) -> Column:
        value = [F.col(f"{side}.{field}") if field else F.lit(None).cast("string") for side in ("_old", "_new")]
        return F.struct(
            F.lit(field).cast("string").alias("field"), F.lit(kind).alias("change"),
            value[0].alias("old_value"), value[1].alias("new_value"),
        )

    changed = F.filter(F.array(*(change("changed", c) for c in fields)), lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    found = F.when(F.col("_old").isNull(), F.array(change("added"))).when(F.col("_new").isNull(), F.array(change("removed")))
    lap = F.col("lap") if "lap" in keys else F.lit(None).cast("int")
    return pairs.select(
        F.lit(name).alias("table"), *UNIT, "no", lap.alias("lap"), F.inline(found.otherwise(changed))
    )
