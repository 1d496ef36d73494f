"""A tiny purge input built row by row, covering the edge cases of the purge.

All names, numbers and ids are made up for the tests.
"""

from datetime import datetime

from pyspark.sql import types as T

TS = T.TimestampNTZType()
L = T.LongType()
S = T.StringType()

IN_WINDOW = datetime(2023, 8, 14, 12, 0, 0)
AT_LOWER = datetime(2023, 8, 14, 0, 0, 0)
JUST_INSIDE = datetime(2023, 8, 14, 0, 0, 0, 1)
AT_UPPER = datetime(2023, 8, 16, 0, 0, 0)
OLD = datetime(2022, 3, 1, 9, 0, 0)


def schema(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


CLIENT_VENDOR = schema(("id", L), ("vendornumber", S), ("client_id", L), ("createtime", TS), ("name_id", L),
                       ("primaryrepresentative_id", L), ("secondaryrepresentative_id", L),
                       ("mailingaddress_id", L), ("designatedaddress_id", L), ("vendorgroup_id", L),
                       ("monitorservice_id", L), ("legal_name", S), ("tax_id", S), ("contact_email", S))
LOGS = T.ArrayType(T.StructType([T.StructField("log_id", L), T.StructField("logged_at", TS),
                                 T.StructField("response_id", L), T.StructField("http_status", T.IntegerType())]))


def cv(id_, number, client=1509, created=IN_WINDOW, mail=None, desig=None, group=None, service=None,
       prim=None, sec=None):
    return (id_, number, client, created, None, prim, sec, mail, desig, group, service, f"name {id_}", None, None)


def build(spark, out_dir, list_numbers=None):
    """Write the tiny tables to ``out_dir``; returns out_dir."""
    numbers = list_numbers if list_numbers is not None else [
        "A1", "A1", None, "UNKNOWN", "B2", "C3", "D4", "E5", "F6", " A1", "G7"]
    tables = {
        "purge_list": (schema(("line_no", L), ("vendornumber", S)),
                       [(i + 1, n) for i, n in enumerate(numbers)]),
        "client_vendor": (CLIENT_VENDOR, [
            # A1: flagged group 10, service 100, two addresses; a second eligible A1 with a higher id
            cv(1, "A1", mail=500, desig=501, group=10, service=100, prim=900, sec=901),
            cv(11, "A1", mail=None, desig=None, group=None, service=None),
            # B2: group 20 not trashed; service 200 stays (detached)
            cv(2, "B2", mail=502, desig=502, group=20, service=200, prim=900),
            # C3: exactly on the lower bound: not eligible
            cv(3, "C3", created=AT_LOWER, group=10),
            # D4: one microsecond inside the lower bound: eligible; group 30 trashed NULL
            cv(4, "D4", created=JUST_INSIDE, group=30, mail=503),
            # E5: on the upper bound: not eligible
            cv(5, "E5", created=AT_UPPER),
            # other tenant
            cv(6, "F6", client=77),
            # G7: group 40 trashed but too old; NULL references
            cv(7, "G7", group=40),
            # an unlisted vendor sharing address 500 and group 10
            cv(8, "Z9", mail=500, group=10, service=300, prim=901),
        ]),
        "vendor_group": (schema(("id", L), ("client_id", L), ("createtime", TS), ("trashed", T.BooleanType()),
                                ("vendorownercollection_id", L)), [
            (10, 1509, IN_WINDOW, True, 70), (20, 1509, IN_WINDOW, False, None),
            (30, 1509, IN_WINDOW, None, None), (40, 1509, OLD, True, None)]),
        "vendor_owner": (schema(("id", L), ("vendorownercollection_id", L)), [(80, 70), (81, None)]),
        "monitor_subject": (schema(("id", L), ("subject_type", S), ("vendor_id", L), ("vendorgroup_id", L),
                                   ("vendorowner_id", L)), [
            (1000, "VENDOR", 1, None, None), (1001, "GROUP", None, 10, None), (1002, "OWNER", None, None, 80),
            (1003, "VENDOR", 8, None, None), (1004, "VENDOR", 2, None, None)]),
        "monitor_service": (schema(("id", L), ("monitorsubject_id", L)), [
            (100, 1000), (200, 1004), (300, 1003), (400, 1002)]),
        "monitor_record": (schema(("id", L), ("monitorservice_id", L)), [
            (5000, 100), (5000, 100), (5001, 200), (5002, None), (5003, 400), (5004, 300)]),
        "service_request": (schema(("id", L), ("monitorservice_id", L), ("logs", LOGS)), [
            (6000, 100, [(1, IN_WINDOW, 7000, 200), (2, IN_WINDOW, None, 500)]),
            (6001, 300, [(3, IN_WINDOW, 7001, 200)]),
            (6002, 400, [])]),
        "file_entity": (schema(("id", L), ("streamid", S)), [
            (7000, "42"), (7001, "43"), (7002, "#junk"), (7003, None)]),
        "file_stream": (schema(("streamid", L), ("content", T.BinaryType())), [
            (42, b"made-up blob"), (43, b"other"), (44, b"orphan")]),
        "address": (schema(("id", L), ("city", S)), [
            (500, "X"), (501, "Y"), (502, "Z"), (503, "W"), (504, "V")]),
        "compliance_event": (schema(("id", L), ("vendorgroup_id", L)), [
            (9000, 10), (9001, 20), (9002, None)]),
    }
    for name, (sch, rows) in tables.items():
        spark.createDataFrame(rows, sch).coalesce(1).write.parquet(f"{out_dir}/{name}.parquet")
    return out_dir
