"""Key sets of a purge, resolved from the worklist and frozen before any change.

Each set is a one-column DataFrame of distinct, non-NULL ids (column ``k``).
With a ``store`` folder every set is written there once and read back, which
freezes it (later rewrites of the input cannot change it), cuts the lineage of
the plans that use it, and counts it, so that only proven-small sets are
broadcast. Without a store the sets stay lazy plans: right for a single query
that reads them once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from purgeflow.functions.keys import MalformedKeyError, cast_key, is_malformed_bigint_text, parse_bigint_text
from purgeflow.operators.keysets import Hop, KeySet, carry_keys, semi_join
from purgeflow.plans.spec import KEYSET_NAMES, STORED_KEYSETS
from purgeflow.sources.snapshot import write_and_read
from purgeflow.sources.tables import join_path


# Input tables each key set is derived from (besides the worklist).
NEEDS = {
    "vendors": (), "mailing": (), "designated": (), "groups": (),
    "collections": ("vendor_group",),
    "owners": ("vendor_group", "vendor_owner"),
    "services": ("vendor_group", "vendor_owner", "monitor_subject", "monitor_service"),
    "requests": ("vendor_group", "vendor_owner", "monitor_subject", "monitor_service", "service_request"),
    "responses": ("vendor_group", "vendor_owner", "monitor_subject", "monitor_service", "service_request"),
    "blobs": ("vendor_group", "vendor_owner", "monitor_subject", "monitor_service", "service_request",
              "file_entity"),
    "status_events": ("vendor_group", "compliance_event"),
}

# Partition of the stored key sets that lists in-scope files with a malformed blob id.
MALFORMED = "malformed_blob_files"
# Stored beside the key sets: the subjects of purged owners' collections, on which a service may still arrive.
OWNER_SUBJECTS = "owner_subjects"


def _keys(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("k")).where(F.col("k").isNotNull()).distinct()


def _stacked(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class PurgeScope:
    """Named key sets of one purge over one set of tables."""

    def __init__(self, tables: Mapping[str, DataFrame], worklist: DataFrame,
                 store: str | None = None, fixed: Mapping[str, KeySet] | None = None):
        self.tables = dict(tables)
        self.store = store
        self._sets: dict[str, KeySet] = dict(fixed or {})
        self._lazy: dict[str, KeySet] = {}
        self.worklist = self._freeze_table("worklist", worklist) if store else worklist

    @classmethod
    def reopen(cls, tables: Mapping[str, DataFrame], worklist: DataFrame, path: str,
               sizes: Mapping[str, int]) -> "PurgeScope":
        """The scope whose key sets an earlier ``freeze_all`` wrote to ``path``."""
        stored = worklist.sparkSession.read.schema("k bigint, keyset string").parquet(path)
        fixed = {n: KeySet(stored.where(F.col("keyset") == F.lit(n)).select("k"), int(rows)) for n, rows in sizes.items()}
        return cls(tables, worklist, None, fixed)

    # -- public -----------------------------------------------------------------

    def counted(self) -> dict[str, int]:
        """Sizes of the key sets that have been counted."""
        return {n: ks.rows for n, ks in self._sets.items() if ks.rows is not None}

    def keyset(self, name: str) -> KeySet:
        if name not in self._sets:
            if name not in KEYSET_NAMES:
                raise KeyError(f"unknown key set {name!r}")
            if self.store:
                self.freeze_all()
                if name not in self._sets:
                    raise KeyError(f"key set {name!r} needs tables {NEEDS[name]}")
            elif name == "blobs":
                self._sets[name] = KeySet(self._derive_blobs())
            else:
                self._sets[name] = KeySet(getattr(self, f"_derive_{name}")())
        return self._sets[name]

    def frame(self, name: str) -> DataFrame:
        return self.keyset(name).df

    def freeze_all(self) -> "PurgeScope":
        """Write every key set in one job, partitioned by set name, and read them back.

        The sets are lazy plans over the stored worklist, so shared parts (the
        flagged groups, the purged services) are planned once and their
        exchanges reused. Sizes are counted on the way through the write. The
        blob ids of in-scope files are validated from the same write: a
        malformed one fails the purge before any table is touched.
        """
        names = [n for n in KEYSET_NAMES if all(t in self.tables for t in NEEDS[n])]
        if not self.store or all(n in self._sets for n in names):
            return self
        parts = []
        for n in names:
            df = self._derive_blob_keys() if n == "blobs" else self._dep(n).df
            parts.append(df.select(F.lit(n).alias("keyset"), F.col("k")))
        if "blobs" in names:
            bad = self._malformed_blob_files().select(F.lit(MALFORMED).alias("keyset"), F.col("id").alias("k"))
            parts.append(bad)
        if "services" in names:
            names.append(OWNER_SUBJECTS)
            parts.append(self._owner_subjects().select(F.lit(OWNER_SUBJECTS).alias("keyset"), F.col("k")))
        long = _stacked(parts)
        obs = Observation(f"scope_{id(self)}")
        counters = [F.count(F.when(F.col("keyset") == F.lit(n), True)).alias(n)
                    for n in names + [MALFORMED]]
        path = join_path(self.store, "keysets")
        stored = write_and_read(long, path, ["keyset"], observe=(obs, *counters))
        sizes = obs.get
        if sizes[MALFORMED]:
            ids = [r["k"] for r in stored.where(F.col("keyset") == MALFORMED).select("k").take(5)]
            raise MalformedKeyError(f"response files {ids} hold a blob id that is not a 64-bit integer")
        for n in names:
            if n not in self._sets:
                self._sets[n] = KeySet(stored.where(F.col("keyset") == F.lit(n)).select("k"), int(sizes[n]))
        self._lazy.clear()
        return self

    def long_form(self, names=KEYSET_NAMES) -> DataFrame:
        """All sets stacked as (keyset, k)."""
        parts = [self.frame(n).select(F.lit(n).alias("keyset"), F.col("k")) for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def sizes(self, names=KEYSET_NAMES) -> dict[str, int]:
        """Distinct keys per set; counted at write time when the scope is stored."""
        out = {}
        for n in names:
            ks = self.keyset(n)
            out[n] = ks.rows if ks.rows is not None else ks.df.count()
        return out

    def rebased(self, tables: Mapping[str, DataFrame]) -> "PurgeScope":
        """A scope over changed tables that keeps the stored sets of this one.

        The lookups that are not stored (owners, requests, responses, blobs,
        status events) are evaluated again on ``tables``; this is how a
        statement-by-statement purge sees its earlier deletes.
        """
        fixed = {n: self.keyset(n) for n in STORED_KEYSETS}
        return PurgeScope(tables, self.worklist, None, fixed)

    def in_scope_files(self) -> DataFrame:
        """(id, streamid) of the response files of purged requests."""
        if "__files" not in self._lazy or not self.store:
            files = semi_join(self.tables["file_entity"], "id", self._dep("responses")).select("id", "streamid")
            self._lazy["__files"] = KeySet(files)
        return self._lazy["__files"].df

    # -- derivations --------------------------------------------------------------

    def _flagged(self) -> DataFrame:
        return self.worklist.where(F.col("covgtodelete") == F.lit(True))

    def _derive_vendors(self):
        return _keys(self.worklist, "covid")

    def _derive_mailing(self):
        return _keys(self.worklist, "mailingaddress_id")

    def _derive_designated(self):
        return _keys(self.worklist, "designatedaddress_id")

    def _derive_groups(self):
        return _keys(self._flagged(), "covgid")

    def _dep(self, name: str) -> KeySet:
        """A set another set is derived from: resolved, or a lazy plan while freezing."""
        if name in self._sets:
            return self._sets[name]
        if not self.store:
            return self.keyset(name)
        if name not in self._lazy:
            self._lazy[name] = KeySet(getattr(self, f"_derive_{name}")())
        return self._lazy[name]

    def _derive_collections(self):
        groups = semi_join(self.tables["vendor_group"], "id", self._dep("groups"))
        return _keys(groups, "vendorownercollection_id")

    def _derive_owners(self):
        owners = semi_join(self.tables["vendor_owner"], "vendorownercollection_id", self._dep("collections"))
        return _keys(owners, "id")

    def _derive_services(self):
        direct = self._flagged().select(F.col("monitorservice_id").alias("k"))
        via_owners = carry_keys(self._dep("owners"), [
            Hop(self.tables["monitor_subject"], "vendorowner_id", "id"),
            Hop(self.tables["monitor_service"], "monitorsubject_id", "id"),
        ])
        return direct.union(via_owners).where(F.col("k").isNotNull()).distinct()

    def _owner_subjects(self):
        return _keys(semi_join(self.tables["monitor_subject"], "vendorowner_id", self._dep("owners")), "id")

    def _derive_requests(self):
        return _keys(semi_join(self.tables["service_request"], "monitorservice_id", self._dep("services")), "id")

    def _derive_responses(self):
        reqs = semi_join(self.tables["service_request"], "monitorservice_id", self._dep("services"))
        return (reqs.select(F.explode(F.col("logs.response_id")).alias("k"))
                .where(F.col("k").isNotNull()).distinct())

    def _derive_blobs(self):
        files = cast_key(self.in_scope_files(), "streamid", "k", "id")
        return _keys(files, "k")

    def _derive_blob_keys(self):
        """Blob ids of in-scope files, malformed texts left out (checked separately)."""
        return _keys(self.in_scope_files().select(parse_bigint_text(F.col("streamid")).alias("k")), "k")

    def _malformed_blob_files(self):
        return self.in_scope_files().where(is_malformed_bigint_text(F.col("streamid"))).select("id")

    def _derive_status_events(self):
        return _keys(semi_join(self.tables["compliance_event"], "vendorgroup_id", self._dep("groups")), "id")

    # -- storage ----------------------------------------------------------------

    def _freeze_table(self, name: str, df: DataFrame) -> DataFrame:
        return write_and_read(df, join_path(self.store, name))



def resolve_scope(tables: Mapping[str, DataFrame], worklist: DataFrame, store: str | None = None) -> PurgeScope:
    """Turn a resolved worklist into the purge's named key sets.

    With ``store`` every set is written there once, before anything changes,
    and read back (frozen); without it the sets stay lazy plans.
    """
    scope = PurgeScope(tables, worklist, store)
    return scope.freeze_all() if store else scope
