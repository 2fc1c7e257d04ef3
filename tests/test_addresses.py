"""Shortened addresses against Python's ipaddress, and the table they are written to."""

import ipaddress
import random

from pyspark.sql import functions as F

from accesslake.functions.address import shortened_address
from accesslake.schema import LOG_TABLE_COLUMNS, LOG_TABLE_SCHEMA
from accesslake.session import scratch_path, unique_table_name
from accesslake.sources import logtable


def _expected(text):
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return "-"
    if address.version == 4:
        return text.rpartition(".")[0] + ".0"
    if "%" in text:
        return "-"
    return ":".join(f"{int(group, 16):x}" for group in address.exploded.split(":")[:3]) + "::"


def test_every_text_form(spark):
    rng = random.Random(1)
    texts = ["2001:DB8::1", "::", "::1", "1::", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8::", "1::2::3", ":::", ":1::2", "1:2",
             "::ffff:192.0.2.1", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "::1.2.3.256", "1.2.3.4::", "256.1.1.1", "1.2.3", "10.0.0.255",
             "1.2.3.4\n", "::1\n", " ::1", "12345::", "g::1", "fe80::1%eth0", "", "-", "localhost", "::1.2.3.4:5"]
    for _ in range(3000):
        groups = [f"{rng.choice([0, 0, 1, 0xab, 0xffff]):{rng.choice(['x', '04x', 'X'])}}" for _ in range(rng.choice([2, 5, 7, 8, 8, 8, 9]))]
        for _ in range(rng.choice([0, 1, 1, 2])):
            groups[rng.randrange(len(groups))] = ""
        texts.append(":".join(groups))
        texts.append(ipaddress.IPv6Address(rng.getrandbits(128) & rng.getrandbits(128) & ~(0xffffffff << rng.randrange(96))).compressed)
    rows = spark.createDataFrame([(t,) for t in texts], "ip string").select("ip", shortened_address(F.col("ip")).alias("short"))
    got = {r["ip"]: r["short"] for r in rows.collect()}
    assert got == {t: _expected(t) for t in texts}
    again = spark.createDataFrame([(t,) for t in set(got.values())], "ip string")
    assert again.where(F.col("ip") != shortened_address(F.col("ip"))).count() == 0


def test_only_old_days_are_masked_and_once(spark):
    rows = [(day, None, "t", ip, "-", "GET / HTTP/1.1", "GET", "/", "HTTP/1.1", "1", "200", "agent", "NA")
            for day in (None, "20260130", "20260131", "20260201") for ip in ("10.1.2.3", "10.1.2.4", "2001:db8::5")]
    table, location = unique_table_name("masked"), scratch_path(spark, "masked")
    logtable.create_log_table(spark, table, location)
    logtable.overwrite_log_table(spark, spark.createDataFrame(rows, LOG_TABLE_SCHEMA), table, location)
    assert set(logtable.mask_old_addresses(spark, table, "20260201")) == {None, "20260130", "20260131"}
    got = sorted(map(tuple, logtable.scan_log_table(spark, table).select(*LOG_TABLE_COLUMNS).collect()), key=str)
    short = {"10.1.2.3": "10.1.2.0", "10.1.2.4": "10.1.2.0", "2001:db8::5": "2001:db8:0::"}
    assert got == sorted(((*r[:3], r[3] if r[0] == "20260201" else short[r[3]], *r[4:]) for r in rows), key=str)
    assert logtable.mask_old_addresses(spark, table, "20260201") == []
