"""Metric and lookup specifications.

A metric turns log records into one value per series and one-minute window.
Its ``tags`` (log fields, in order) form the series; ``action`` says what is
computed (``count``, ``sum`` or ``mean`` of ``field``); ``lookups`` names the
lookup tables whose values are appended to each result row after the
aggregation, in order.  A lookup maps the text of one log field to the text
of another, learned from the logs themselves (last write wins).

Specs are configuration: a handful of rows that decide the shape of the plan.
They are read once on the driver and turned into column expressions, the way
a YAML file would be.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

ACTIONS = ("count", "sum", "mean")

# Tag names that would collide with the fixed fields of an exported document.
RESERVED_TAGS = ("measurement", "value", "@timestamp")

# A spec table is configuration; refuse anything that looks like data.
MAX_SPEC_ROWS = 10_000


@dataclass(frozen=True)
class Lookup:
    name: str
    key_field: str
    value_field: str


@dataclass(frozen=True)
class Metric:
    name: str
    action: str
    field: str | None
    tags: tuple[str, ...]
    lookups: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"metric {self.name!r}: unknown action {self.action!r}")
        if self.action != "count" and not self.field:
            raise ValueError(f"metric {self.name!r}: action {self.action} needs a field")
        if not self.tags:
            raise ValueError(f"metric {self.name!r}: needs at least one tag")
        if len(set(self.tags)) != len(self.tags):
            raise ValueError(f"metric {self.name!r}: repeated tag")
        bad = [t for t in self.tags if t in RESERVED_TAGS]
        if bad:
            raise ValueError(f"metric {self.name!r}: reserved tag name {bad[0]!r}")
        object.__setattr__(self, "tags", tuple(self.tags))
        object.__setattr__(self, "lookups", tuple(self.lookups))

    @property
    def measure_field(self) -> str | None:
        """The field that is summed or averaged; a count reads none."""
        return None if self.action == "count" else self.field


# Default lookups (edge host -> cachegroup -> cdn) and the request, byte and
# timing metrics built on them; spec tables can replace them.
PHN_TO_CACHEGROUP = Lookup("phn_to_cachegroup", "phn", "cachegroup")
CACHEGROUP_TO_CDN = Lookup("cachegroup_to_cdn", "cachegroup", "cdn")
DEFAULT_LOOKUPS = (PHN_TO_CACHEGROUP, CACHEGROUP_TO_CDN)
_CHAIN = ("phn_to_cachegroup", "cachegroup_to_cdn")

COUNT_PSSC = Metric("count_pssc", "count", None, ("pssc", "phn", "shn"), _CHAIN)
COUNT_CRC = Metric("count_crc", "count", None, ("crc", "phn", "shn"), _CHAIN)
SUM_B = Metric("sum_b", "sum", "b", ("phn", "shn"), _CHAIN)
MEAN_TTMS = Metric("mean_ttms", "mean", "ttms", ("phn", "shn"), _CHAIN)


def check_unique(metrics: list[Metric] | tuple[Metric, ...]) -> None:
    names = [m.name for m in metrics]
    if len(set(names)) != len(names):
        raise ValueError("metric names must be unique")


def metrics_from_df(df: DataFrame) -> list[Metric]:
    """Read a spec table ``(metric_name, action, action_field, tags, group_by)``."""
    rows = df.select("metric_name", "action", "action_field", "tags", "group_by").take(MAX_SPEC_ROWS + 1)
    if len(rows) > MAX_SPEC_ROWS:
        raise ValueError("metric spec table is too large to be configuration")
    out = [
        Metric(r.metric_name, r.action, r.action_field, tuple(r.tags or ()), tuple(r.group_by or ()))
        for r in rows
    ]
    check_unique(out)
    return out


def lookups_from_df(df: DataFrame) -> list[Lookup]:
    """Read a spec table ``(lookup_name, key_field, value_field)``."""
    rows = df.select("lookup_name", "key_field", "value_field").take(MAX_SPEC_ROWS + 1)
    if len(rows) > MAX_SPEC_ROWS:
        raise ValueError("lookup spec table is too large to be configuration")
    out = [Lookup(r.lookup_name, r.key_field, r.value_field) for r in rows]
    if len({lk.name for lk in out}) != len(out):
        raise ValueError("lookup names must be unique")
    return out


def load_metrics(spark: SparkSession, path: str) -> list[Metric]:
    return metrics_from_df(spark.read.parquet(path))


def load_lookups(spark: SparkSession, path: str) -> list[Lookup]:
    return lookups_from_df(spark.read.parquet(path))
