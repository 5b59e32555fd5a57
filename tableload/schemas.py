"""Declared record layouts.

A :class:`RecordSpec` ties together the three views of one record kind:

* the *feed* schema: field names and Spark types as they arrive (all nullable);
* the *stored* schema: the same fields in the same order, some renamed, all
  required once the required-fields rule has been applied;
* the table layout: an optional partition column copied from one field.

Flights and tips are the two presets.  Anything else can be declared the same
way, or derived from an Avro schema document with
:func:`tableload.functions.avsc.spec_from_avsc`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class RecordSpec:
    """One record kind: feed fields, stored names and partitioning."""

    name: str
    feed_schema: T.StructType
    renames: dict[str, str] = field(default_factory=dict)
    non_empty: tuple[str, ...] = ()
    partition_column: str | None = None
    partition_source: str | None = None

    @property
    def feed_names(self) -> list[str]:
        return [f.name for f in self.feed_schema.fields]

    @property
    def stored_names(self) -> list[str]:
        return [self.renames.get(n, n) for n in self.feed_names]

    def stored_name(self, feed_name: str) -> str:
        return self.renames.get(feed_name, feed_name)

    def feed_name(self, stored_name: str) -> str:
        for src, dst in self.renames.items():
            if dst == stored_name:
                return src
        return stored_name

    @property
    def stored_schema(self) -> T.StructType:
        """Stored fields, in feed order, all required."""
        return T.StructType(
            [T.StructField(self.stored_name(f.name), f.dataType, False) for f in self.feed_schema.fields]
        )

    @property
    def table_schema(self) -> T.StructType:
        """Stored fields plus the partition column (last), as the catalog table declares them."""
        fields = list(self.stored_schema.fields)
        if self.partition_column:
            fields.append(T.StructField(self.partition_column, T.StringType(), True))
        return T.StructType(fields)


# The flight feed: twelve fields in feed order with their declared Spark types.
FLIGHT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType(), True),
        T.StructField("dofW", T.IntegerType(), True),
        T.StructField("carrier", T.StringType(), True),
        T.StructField("origin", T.StringType(), True),
        T.StructField("dest", T.StringType(), True),
        T.StructField("crsdephour", T.IntegerType(), True),
        T.StructField("crsdeptime", T.DoubleType(), True),
        T.StructField("depdelay", T.DoubleType(), True),
        T.StructField("crsarrtime", T.DoubleType(), True),
        T.StructField("arrdelay", T.DoubleType(), True),
        T.StructField("crselapsedtime", T.DoubleType(), True),
        T.StructField("dist", T.DoubleType(), True),
    ]
)

# Stored flights rename the feed's `_id` to `flight_id`; the table is partitioned
# by `p_carrier`, a text copy of `carrier`, which stays inside the files too.
FLIGHT = RecordSpec(
    name="flight",
    feed_schema=FLIGHT_FEED_SCHEMA,
    renames={"_id": "flight_id"},
    non_empty=("carrier",),
    partition_column="p_carrier",
    partition_source="carrier",
)

# The tip record: six fields, `likes` a 64-bit integer; stored unpartitioned.
TIP_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("likes", T.LongType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
    ]
)

TIP = RecordSpec(name="tip", feed_schema=TIP_SCHEMA)
