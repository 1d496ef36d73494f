"""What a vendor purge removes: its parameters, key sets and delete steps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class PurgeSpec:
    """One tenant and one creation window, both bounds exclusive.

    The defaults describe the bulk import purged in August 2023: tenant 1509,
    vendors and groups created after 2023-08-14 00:00 and before 2023-08-16 00:00.
    """

    tenant: int = 1509
    after: str = "2023-08-14 00:00:00"
    before: str = "2023-08-16 00:00:00"


DEFAULT_SPEC = PurgeSpec()

# The worklist: one row per list line, widened with the resolved ids and the
# group flag. covid is the vendor's id, covgid its group's.
WORKLIST_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("vendornumber", T.StringType()),
    T.StructField("covid", T.LongType()),
    T.StructField("name_id", T.LongType()),
    T.StructField("primaryrepresentative_id", T.LongType()),
    T.StructField("secondaryrepresentative_id", T.LongType()),
    T.StructField("mailingaddress_id", T.LongType()),
    T.StructField("designatedaddress_id", T.LongType()),
    T.StructField("covgid", T.LongType()),
    T.StructField("covgtodelete", T.BooleanType()),
    T.StructField("monitorservice_id", T.LongType()),
])
WORKLIST_DEFAULTS = {"covgtodelete": False}

# Worklist column <- client_vendor column, copied when a list line resolves.
RESOLVED_IDS = {
    "covid": "id",
    "name_id": "name_id",
    "primaryrepresentative_id": "primaryrepresentative_id",
    "secondaryrepresentative_id": "secondaryrepresentative_id",
    "mailingaddress_id": "mailingaddress_id",
    "designatedaddress_id": "designatedaddress_id",
    "covgid": "vendorgroup_id",
    "monitorservice_id": "monitorservice_id",
}

# Key sets of a purge, in the order they are resolved.
KEYSET_NAMES = ("vendors", "mailing", "designated", "groups", "collections", "owners",
                "services", "requests", "responses", "blobs", "status_events")

# Sets kept fixed once resolved; the others are lookups that a script-order
# evaluation repeats against the tables as already changed.
STORED_KEYSETS = ("vendors", "mailing", "designated", "groups", "collections", "services")


@dataclass(frozen=True)
class Step:
    """Delete the rows of ``table`` whose ``column`` is in key set ``keyset``."""

    number: int
    table: str
    column: str
    keyset: str


# The delete steps, in the order the purge runs them. Step 11 repeats step 7
# and so never removes anything; it stays so that counts line up with the
# original run.
PURGE_STEPS = (
    Step(1, "monitor_record", "monitorservice_id", "services"),
    Step(2, "file_entity", "id", "responses"),
    Step(3, "file_stream", "streamid", "blobs"),
    Step(4, "service_request", "monitorservice_id", "services"),
    Step(5, "monitor_service", "id", "services"),
    Step(6, "monitor_subject", "vendor_id", "vendors"),
    Step(7, "monitor_subject", "vendorgroup_id", "groups"),
    Step(8, "client_vendor", "id", "vendors"),
    Step(9, "address", "id", "mailing"),
    Step(10, "address", "id", "designated"),
    Step(11, "monitor_subject", "vendorgroup_id", "groups"),
    Step(12, "compliance_event", "vendorgroup_id", "groups"),
    Step(13, "vendor_group", "id", "groups"),
    Step(14, "monitor_subject", "vendorowner_id", "owners"),
)

# Opt-in extra step: owners of the flagged groups' collections. The standard
# purge keeps them, since owners are shared with other vendors.
OWNER_STEP = Step(15, "vendor_owner", "id", "owners")

# Tables a purge writes, in report order, and each one's row identity column.
SNAPSHOT_TABLES = ("client_vendor", "vendor_group", "vendor_owner", "monitor_subject",
                   "monitor_service", "monitor_record", "service_request", "file_entity",
                   "file_stream", "address", "compliance_event")
ROW_ID = {
    "client_vendor": "id", "vendor_group": "id", "vendor_owner": "id", "monitor_subject": "id",
    "monitor_service": "id", "monitor_record": "id", "service_request": "id",
    "file_entity": "id", "file_stream": "streamid", "address": "id", "compliance_event": "id",
}
