"""The streamed lead table equals the one built at once, however the three streams advance."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from leadlens.operators.leads import build_leads
from leadlens.sources.tables import read_raw
from leadlens.streaming.lead_table import LeadTableSink, lead_table_stream

TABLES = ("subscribers", "tags", "purchases")


@pytest.mark.parametrize("seed,fold_after", [(1, 2), (2, 100)])
def test_any_interleaving_and_restart_gives_the_lead_table(spark, sf0001, seed, fold_after):
    work = tempfile.mkdtemp(prefix="leadlens-leads-", dir="/tmp")
    tables = {t: read_raw(spark, sf0001, t) for t in TABLES}
    pieces = [(t, i) for t in TABLES for i in range(3)]
    random.Random(seed).shuffle(pieces)
    for t in TABLES:
        os.makedirs(f"{work}/{t}")

    def run() -> LeadTableSink:
        return lead_table_stream(spark, *(f"{work}/{t}" for t in TABLES), f"{work}/sink", f"{work}/checkpoint", fold_after)

    for step, (table, i) in enumerate(pieces):
        part = F.pmod(F.xxhash64(*tables[table].columns, F.monotonically_increasing_id()), F.lit(3)) == i
        tables[table].where(part).write.parquet(f"{work}/{table}/{step}")
        if step % 3 == 2:
            sink = run()
    folders = sorted(os.listdir(f"{work}/sink"))
    sink = run()
    assert sorted(os.listdir(f"{work}/sink")) == folders
    assert os.path.exists(f"{work}/sink_base") == (fold_after == 2)
    expected = build_leads(*tables.values())
    got = sink.current(spark)
    assert got.schema.simpleString() == expected.schema.simpleString()
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_a_replayed_batch_and_early_rows_count_once(spark):
    sink = LeadTableSink(tempfile.mkdtemp(prefix="leadlens-leads-", dir="/tmp") + "/sink", fold_after=2)
    schema = (
        "mailchimp_id bigint, user_email string, member_rating tinyint, optin_time date, country_code string,"
        " listed boolean, tag_count bigint, made_purchase int"
    )
    # Made-up changes: two tags and a purchase of member 7 arrive before the member, and one tag after.
    early = spark.createDataFrame([(7, None, None, None, None, False, 1, 0)] * 2 + [(7, None, None, None, None, False, 0, 1)], schema)
    member = spark.createDataFrame([(7, "a@x.test", 3, None, "us", True, 0, 0)], schema)
    late = early.limit(1)
    sink.write(early, 0)
    assert sink.current(spark).count() == 0
    for batch, rows in ((1, member), (1, member), (2, late), (2, late), (3, late)):
        sink.write(rows, batch)
    assert [tuple(r) for r in sink.current(spark).collect()] == [(7, "a@x.test", 3, None, "us", 4, 1)]
