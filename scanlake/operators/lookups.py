"""Lookup tables built from reports: IP address to hostname, and vulnerability ID to title."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    count,
    floor,
    lit,
    nullif,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from scanlake.functions.text import (
    MISSING_VALUE,
    cast_to_string,
    blank_to_null,
    is_non_empty,
)
from scanlake.layouts import ColumnTypes
from scanlake.operators.findings import FINDING_KEY
from scanlake.operators.frames import (
    NUM_SALT_BUCKETS,
    is_broadcastable,
    skew_safe_join,
    create_local_df,
    compute_salt,
    unpivot_columns,
    union_all,
)
from scanlake.operators.ordering import add_running_sums
from scanlake.scratch import checkpoint, materialize
from scanlake.session import defaults

_ROWS_PER_BLOCK = 1 << 16
_MAX_PUSHDOWN_KEYS = 64
_BITS_PER_KEY, _MAX_FILTER_BITS = 16, 1 << 29


@dataclass(frozen=True)
class LookupSpec:
    """Definition of a lookup table and the source report columns for its key and value."""

    name: str
    table: str
    key: str
    value: str
    reported_key: str
    reported_value: str

    @property
    def columns(self) -> ColumnTypes:
        return {self.key: "string", self.value: "string", "filename": "string"}


HOST_LOOKUP = LookupSpec("hosts", "host_names", "ip_addr", "hostname", "ip", "dns")
TITLE_LOOKUP = LookupSpec("titles", "qid_titles", "qid", "title", "qid", "title")
LOOKUPS = (HOST_LOOKUP, TITLE_LOOKUP)


def build_lookup_items(
    reports: DataFrame, manifest: DataFrame, lookup: LookupSpec
) -> DataFrame:
    """Return one row per key in the manifest's reports, with its value and source filename.

    The value comes from the key's first row in the latest file by (rundate, filename), even if
    that value is missing. Using a single ``max`` lets hot keys be partially aggregated before the
    shuffle and allows ``reports`` to be a streaming DataFrame.
    """
    precedence = struct(
        "rundate",
        "filename",
        bitwise_not("rowno").alias("earliness"),
        col(lookup.reported_value).alias("value"),
    )
    key = col(lookup.reported_key).cast("string")
    return (
        reports.filter(is_non_empty(key))
        .join(manifest.select("filename", "rundate"), "filename")
        .groupBy(key.alias(lookup.key))
        .agg(F.max(precedence).alias("winner"))
        .select(
            lookup.key,
            cast_to_string(blank_to_null("winner.value"), MISSING_VALUE).alias(
                lookup.value
            ),
            "winner.filename",
        )
    )


def get_distinct_keys(reports: DataFrame) -> DataFrame:
    """Return each file's distinct IPs and vulnerability IDs, ranked by first occurrence."""
    keys = checkpoint(
        unpivot_columns(
            reports, ["filename", "rowno"], "keytype", "keyvalue", ip="ip", qid="qid"
        )
        .groupBy("filename", "keytype", blank_to_null("keyvalue").alias("keyvalue"))
        .agg(F.min("rowno").alias("first_rowno"), count("*").alias("row_count"))
        .withColumn("block", floor(col("first_rowno") / _ROWS_PER_BLOCK))
    )
    ranked = add_running_sums(
        keys, ["filename", "keytype"], "block", "first_rowno", position=lit(1)
    )
    return ranked.select(
        "filename", "keytype", "position", "keyvalue", "first_rowno", "row_count"
    )


def find_unresolved_hosts(host_names: DataFrame, reports: DataFrame) -> DataFrame:
    """Return published hosts that have no hostname, with candidate names from ``reports``."""
    dns_name = when(~col("dns").isin("", MISSING_VALUE), col("dns"))
    unresolved = host_names.filter(col("hostname") == MISSING_VALUE).select("ip_addr")
    name_counts = reports.groupBy(
        col("ip").alias("ip_addr"), dns_name.alias("name")
    ).count()
    return (
        unresolved.join(name_counts, "ip_addr", "left")
        .groupBy("ip_addr")
        .agg(
            zeroifnull(F.sum("count")).alias("report_rows"),
            sort_array(collect_list("name")).alias("candidates"),
        )
    )


def look_up_hosts(host_names: DataFrame, addresses: str | DataFrame) -> DataFrame:
    """Return the published hostname for one IP address or a single-column DataFrame of them.

    Small address lists use predicate pushdown, so the scan of a published lookup table can skip
    non-matching row groups. Larger lists use a join, which avoids shuffling the lookup table as
    long as the addresses can be broadcast.
    """
    if isinstance(addresses, str):
        pushdown_keys = [addresses] if addresses else []
        keys = create_local_df(
            host_names.sparkSession, {"ip_addr": "string"}, zip(pushdown_keys)
        )
    else:
        pushdown_keys, keys = (
            None,
            addresses.toDF("ip_addr").filter(is_non_empty("ip_addr")).distinct(),
        )
        if not is_broadcastable(host_names):
            keys = materialize(keys, "addresses")
            if keys.count() <= _MAX_PUSHDOWN_KEYS:
                pushdown_keys = [row.ip_addr for row in keys.collect()]
            elif is_broadcastable(keys):
                host_names = host_names.join(keys, "ip_addr", "left_semi")
    if pushdown_keys is not None:
        host_names = host_names.filter(_equals_any("ip_addr", pushdown_keys))
    return keys.join(host_names, "ip_addr", "left").select(
        "ip_addr",
        col("hostname").isNotNull().alias("found"),
        nullif("hostname", lit(MISSING_VALUE)).alias("hostname"),
    )


def _equals_any(key: str, values: Sequence[str]) -> Column:
    """Build an OR of equalities, since Parquet prunes a long ``IN`` list only by its min/max."""
    return reduce(or_, (col(key) == value for value in values), lit(False))


def filter_findings(
    findings: DataFrame,
    hosts: str | DataFrame | None = None,
    vulns: int | DataFrame | None = None,
) -> DataFrame:
    """Filter findings by host or vulnerability, adding ``by_host`` and ``by_vuln`` match flags.

    Each filter is either a single key, which is pushed down to the scan, or a single-column
    DataFrame of keys. If the keys can be broadcast, the findings are read once with no shuffle.
    Otherwise, Bloom filters prefilter the scan so that few non-matching rows are shuffled.
    """
    host_filter = _KeyFilter.of("ip", hosts, "by_host")
    vuln_filter = _KeyFilter.of("qid", vulns, "by_vuln")
    if host_filter.is_large or vuln_filter.is_large:
        matches = union_all(
            key_filter.matches(findings).withColumn(
                "_found_by_host", lit(key_filter is host_filter)
            )
            for key_filter in (host_filter, vuln_filter)
        )
        flagged = host_filter.flagged(vuln_filter.flagged(matches)).filter(
            "_found_by_host OR NOT by_host"
        )
    else:
        flagged = host_filter.flagged(vuln_filter.flagged(findings)).filter(
            "by_host OR by_vuln"
        )
    return flagged.select(*findings.columns, "by_host", "by_vuln")


@dataclass(frozen=True)
class _KeyFilter:
    """Filter on no key, one key or a DataFrame of distinct keys; ``flag`` marks matching rows."""

    key: str
    wanted: str | int | DataFrame | None
    flag: str

    @classmethod
    def of(
        cls, key: str, values: str | int | DataFrame | None, flag: str
    ) -> _KeyFilter:
        if isinstance(values, DataFrame):
            values = _materialize_keys(values.toDF(key).distinct(), key)
        return cls(key, values, flag)

    @property
    def is_large(self) -> bool:
        return isinstance(self.wanted, DataFrame) and not is_broadcastable(self.wanted)

    def flagged(self, df: DataFrame) -> DataFrame:
        if self.wanted is None:
            return df.withColumn(self.flag, lit(False))
        if not isinstance(self.wanted, DataFrame):
            return df.withColumn(self.flag, col(self.key).eqNullSafe(self.wanted))
        keys = self.wanted.withColumn(self.flag, lit(True))
        joined = skew_safe_join(df, keys, [self.key], _get_salt_columns(df), "left")
        return joined.fillna({self.flag: False})

    def matches(self, df: DataFrame) -> DataFrame:
        if not self.is_large:
            return self.flagged(df).filter(self.flag).drop(self.flag)
        # Salt the join to spread hot keys, replicating each key only for the salt values in use.
        salted = df.withColumn("_salt", compute_salt(_get_salt_columns(df)))
        join_keys = [self.key, "_salt"]
        with defaults(df.sparkSession, _bloom_filter_settings(self.wanted.count())):
            salted_keys = (
                salted.select(*join_keys).distinct().join(self.wanted, self.key)
            )
            joined = salted.join(
                _materialize_keys(salted_keys, self.key), join_keys, "left_semi"
            )
            return materialize(joined.drop("_salt"), "matches")


def _materialize_keys(keys: DataFrame, key: str) -> DataFrame:
    """Materialize the keys so that Spark knows their size, and drop empty ones.

    The filter is required because Spark only builds Bloom filters from filtered scans.
    """
    return materialize(keys, "keys").filter(is_non_empty(col(key).cast("string")))


def _get_salt_columns(findings: DataFrame) -> list[str]:
    return [
        name for name in findings.columns if name in (*FINDING_KEY, "loadid", "rowno")
    ]


def _bloom_filter_settings(num_keys: int) -> dict[str, str]:
    """Return Spark settings that enable runtime Bloom filters for join inputs of any size.

    Exceeding the filter's capacity only increases the false positive rate.
    """
    num_items = min(max(num_keys, NUM_SALT_BUCKETS), _MAX_FILTER_BITS // _BITS_PER_KEY)
    settings = {
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": "1t",
        "expectedNumItems": num_items,
        "maxNumItems": num_items,
        "numBits": num_items * _BITS_PER_KEY,
        "maxNumBits": _MAX_FILTER_BITS,
    }
    return {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": str(value)
        for name, value in settings.items()
    }
