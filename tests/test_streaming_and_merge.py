"""Streams, idempotent sinks, the incremental lead merge and CSV ingest."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from leadlens.functions.parsing import REQUEST_RATING_PATTERN
from leadlens.operators.leads import build_leads, tag_counts
from leadlens.operators.merge import current_leads, merge_batch
from leadlens.operators.typed import parse_calendar_date_strict
from leadlens.plans.propensity_jobs import train_and_save
from leadlens.plans.sales_jobs import ingest_sales_csv
from leadlens.sources.tables import read_raw
from leadlens.streaming import jobs
from leadlens.streaming.sinks import BatchFolderSink, KeyedUpsertSink


def fresh() -> str:
    return tempfile.mkdtemp(prefix="leadlens-stream-", dir="/tmp")


def deliver(df, folder: str, pieces: int):
    """Write a table as ``pieces`` consecutive chunks, yielding after each one lands."""
    marked = df.withColumn("_piece", F.pmod(F.monotonically_increasing_id(), F.lit(pieces)))
    for i in range(pieces):
        marked.where(F.col("_piece") == i).drop("_piece").write.parquet(f"{folder}/chunk-{i:03d}")
        yield i


def test_tag_counts_survive_restarts(spark, sf0001):
    tags = read_raw(spark, sf0001, "tags")
    work = fresh()
    for _ in deliver(tags, f"{work}/in", 3):
        jobs.tag_count_stream(spark, f"{work}/in", f"{work}/sink", f"{work}/ckpt")
    before = sorted(os.listdir(f"{work}/sink"))
    jobs.tag_count_stream(spark, f"{work}/in", f"{work}/sink", f"{work}/ckpt")
    assert sorted(os.listdir(f"{work}/sink")) == before
    current = KeyedUpsertSink(f"{work}/sink", ["mailchimp_id"]).current(spark)
    expected = tag_counts(tags)
    assert current.count() == expected.count()
    assert current.exceptAll(expected).count() == 0


def test_replayed_batch_is_written_once(spark):
    sink = BatchFolderSink(fresh() + "/sink")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    sink.write(df, 7)
    sink.write(df, 7)
    assert sink.read(spark).count() == 2


def test_keyed_sink_keeps_the_latest_value(spark):
    sink = KeyedUpsertSink(fresh() + "/sink", ["k"])
    sink.write(spark.createDataFrame([(1, 10), (2, 20)], "k int, n bigint"), 0)
    sink.write(spark.createDataFrame([(1, 11)], "k int, n bigint"), 1)
    assert sorted(map(tuple, sink.current(spark).collect())) == [(1, 11), (2, 20)]


def test_buyer_flags_stream_equals_lead_flags(spark, sf0001):
    subscribers = read_raw(spark, sf0001, "subscribers")
    purchases = read_raw(spark, sf0001, "purchases")
    work = fresh()
    for _ in deliver(purchases, f"{work}/in", 3):
        jobs.buyer_flag_stream(spark, f"{work}/in", subscribers, f"{work}/sink", f"{work}/ckpt")
    flags = jobs.current_buyer_flags(spark, subscribers, BatchFolderSink(f"{work}/sink"))
    expected = build_leads(subscribers, read_raw(spark, sf0001, "tags"), purchases).select("mailchimp_id", "made_purchase")
    assert flags.exceptAll(expected).count() == 0 and flags.count() == expected.count()


def test_requests_answered_once_despite_redelivery(spark, sf0001):
    from leadlens.plans.lead_jobs import leads_of

    _, model = train_and_save(spark, leads_of(spark, sf0001), fresh() + "/models")
    requests = read_raw(spark, sf0001, "scoring_requests")
    # Deliver every request twice, in different chunks, as a redelivery would.
    doubled = requests.unionByName(requests)
    work = fresh()
    for _ in deliver(doubled, f"{work}/in", 3):
        jobs.request_scoring_stream(spark, f"{work}/in", model, f"{work}/answers", f"{work}/quarantine", f"{work}/ckpt")
    answers = BatchFolderSink(f"{work}/answers").read(spark)
    quarantine = BatchFolderSink(f"{work}/quarantine").read(spark)
    distinct = requests.select("request_id").distinct().count()
    assert answers.select("request_id").distinct().count() == answers.count()
    assert answers.count() + quarantine.count() == distinct
    payload = json.loads(answers.first().payload)
    assert set(payload) == {"member_rating", "country_code", "prediction_label", "prediction_score"}


def test_merge_counts_early_tags_and_is_idempotent(spark):
    subs_schema = "mailchimp_id bigint, user_email string, member_rating double, optin_time string, country_code string"
    tags_schema = "mailchimp_id bigint, tag string, tagged_at timestamp"
    buys_schema = "user_email string, product_id bigint, purchased_at string"
    # Made-up rows: subscriber 2's tag and purchase arrive one batch before subscriber 2 does.
    subs1 = spark.createDataFrame([(1, "a@x.test", 3.0, "2021-01-01", "us")], subs_schema)
    tags1 = spark.createDataFrame([(1, "lab", None), (2, "web", None), (2, None, None)], tags_schema)
    buys1 = spark.createDataFrame([("b@x.test", 5, "2021-02-01")], buys_schema)
    subs2 = spark.createDataFrame([(2, "b@x.test", 9.0, "bad", None)], subs_schema)
    tags2 = spark.createDataFrame([(1, "lab", None)], tags_schema)
    buys2 = spark.createDataFrame([], buys_schema)
    root = fresh() + "/state"
    merge_batch(spark, root, "one", subs1, tags1, buys1)
    merge_batch(spark, root, "two", subs2, tags2, buys2)
    merge_batch(spark, root, "two", subs2, tags2, buys2)
    got = {r.mailchimp_id: (r.tag_count, r.made_purchase, r.member_rating, r.optin_time) for r in current_leads(spark, root).collect()}
    assert got[1][:2] == (2, 0)
    assert got[2] == (1, 1, None, None)
    everything = build_leads(subs1.unionByName(subs2), tags1.unionByName(tags2), buys1.unionByName(buys2))
    assert current_leads(spark, root).exceptAll(everything).count() == 0


def lead_files(root: str) -> dict[str, set[str]]:
    """The files that now hold each bucket of the lead table."""
    found: dict[str, set[str]] = {}
    for path in current_leads(SparkSession.active(), root).inputFiles():
        found.setdefault(path.split("_bucket=")[1].split("/")[0], set()).add(path)
    return found


def test_merge_leaves_untouched_buckets_in_their_files(spark, sf0001):
    subs, tags, buys = (read_raw(spark, sf0001, t) for t in ("subscribers", "tags", "purchases"))
    root = fresh() + "/state"
    bought = buys.where("user_email IS NOT NULL").select("user_email")
    buyer = subs.join(bought, "user_email", "left_semi").orderBy("mailchimp_id").first()
    tagged = subs.orderBy(F.desc("mailchimp_id")).first()
    late_buy = F.coalesce(F.col("user_email") == buyer.user_email, F.lit(False))
    late_tag = F.col("mailchimp_id") == tagged.mailchimp_id
    merge_batch(spark, root, "most", subs, tags.where(~late_tag), buys.where(~late_buy))
    before = lead_files(root)
    rewritten = merge_batch(spark, root, "rest", subs.limit(0), tags.where(late_tag), buys.where(late_buy))
    after = lead_files(root)
    assert 1 <= len(rewritten) <= 4 and len(before) == 64
    assert {b for b in after if after[b] != before.get(b)} == {str(b) for b in rewritten}
    everything = build_leads(subs, tags, buys)
    assert current_leads(spark, root).exceptAll(everything).count() == 0
    assert everything.exceptAll(current_leads(spark, root)).count() == 0


def test_merge_replaces_subscribers_and_ignores_an_unfinished_version(spark):
    subs_schema = "mailchimp_id bigint, user_email string, member_rating double, optin_time string, country_code string"
    no_tags = spark.createDataFrame([], "mailchimp_id bigint, tag string, tagged_at timestamp")
    no_buys = spark.createDataFrame([], "user_email string, product_id bigint, purchased_at string")
    # Made-up rows: subscriber 1 changes address, so an earlier purchase no longer matches.
    old = spark.createDataFrame([(1, "a@x.test", 3.0, None, "us"), (2, None, None, None, None)], subs_schema)
    new = spark.createDataFrame([(1, "z@x.test", 4.0, None, "de")], subs_schema)
    bought = spark.createDataFrame([("a@x.test", 5, None), (None, 6, None)], no_buys.schema)
    root = fresh() + "/state"
    merge_batch(spark, root, "one", old, no_tags, bought)
    assert {r.mailchimp_id: r.made_purchase for r in current_leads(spark, root).collect()} == {1: 1, 2: 0}
    # An interrupted merge leaves a version without a manifest.
    os.makedirs(f"{root}/v=99999999999999999999-stopped/leads/_bucket=1")
    merge_batch(spark, root, "two", new, no_tags, no_buys)
    got = {r.mailchimp_id: (r.user_email, r.member_rating, r.made_purchase) for r in current_leads(spark, root).collect()}
    assert got == {1: ("z@x.test", 4, 0), 2: (None, None, 0)}
    assert merge_batch(spark, root, "three", new.limit(0), no_tags, no_buys) == set()
    assert current_leads(spark, root).count() == 2


def test_csv_ingest_quarantines_bad_lines_and_checks_headers(spark):
    folder = fresh()
    # Made-up sales lines, one with an unparseable date.
    with open(f"{folder}/good.csv", "w", newline="") as out:
        out.write('sales_date,sales_amount,region,product\r\n2023-01-01,100,North,"Kit, ""Pro"""\r\n'
                  '2023-01-0x,5,West,C\r\n2023-01-02,,"",Plain\r\n')
    rows = ingest_sales_csv(spark, f"{folder}/good.csv", f"{folder}/table", f"{folder}/quarantine")
    got = sorted(map(tuple, rows.collect()), key=str)
    assert [r[1:] for r in got] == [(100, "North", 'Kit, "Pro"'), (None, "", "Plain")]
    quarantined = spark.read.parquet(*[os.path.join(f"{folder}/quarantine", d) for d in os.listdir(f"{folder}/quarantine")])
    assert [r.line for r in quarantined.collect()] == ["2023-01-0x,5,West,C"]
    with open(f"{folder}/bad.csv", "w") as out:
        out.write("sales_date,amount,region,product\n2023-01-01,1,N,P\n")
    with pytest.raises(Exception, match="header"):
        ingest_sales_csv(spark, f"{folder}/bad.csv", f"{folder}/table2", f"{folder}/quarantine2")


def test_compaction_keeps_the_current_view(spark):
    sink = KeyedUpsertSink(fresh() + "/sink", ["k"])
    sink.write(spark.createDataFrame([(1, 10), (2, 20)], "k int, n bigint"), 0)
    sink.write(spark.createDataFrame([(1, 11)], "k int, n bigint"), 1)
    sink.compact(spark)
    sink.write(spark.createDataFrame([(2, 21), (3, 30)], "k int, n bigint"), 2)
    assert sorted(map(tuple, sink.current(spark).collect())) == [(1, 11), (2, 21), (3, 30)]
    sink.compact(spark)
    assert sorted(map(tuple, sink.current(spark).collect())) == [(1, 11), (2, 21), (3, 30)]


def test_flag_upsert_only_turns_flags_on(spark):
    from leadlens.sources import storage

    root = fresh() + "/leads"
    # Made-up lead rows: id 1 already a buyer, id 2 not yet, id 3 never.
    storage.write_version(spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "mailchimp_id bigint, made_purchase int"), root)
    flags = spark.createDataFrame([(1, 0), (2, 1), (3, 0)], "mailchimp_id bigint, made_purchase int")
    jobs.upsert_buyer_flags(spark, root, flags)
    assert sorted(map(tuple, storage.read_latest(spark, root).collect())) == [(1, 1), (2, 1), (3, 0)]


def test_volume_counts_late_requests_unless_bounded(spark):
    from datetime import datetime, timedelta

    base = datetime(2024, 3, 10, 12, 0, 0)
    schema = "request_id bigint, received_at timestamp, member_rating string, country_code string"
    # Made-up requests: the second chunk brings one request nine days late and a redelivered copy.
    first = spark.createDataFrame([(1, base, "4", "us"), (2, base + timedelta(minutes=5), "five", "de")], schema)
    second = spark.createDataFrame(
        [(3, base - timedelta(days=9), "2", "us"), (1, base, "4", "us"), (4, base + timedelta(hours=1), None, None)],
        schema,
    )
    results = {}
    for lateness in (None, "2 days"):
        work = fresh()
        for i, chunk in enumerate((first, second)):
            chunk.write.parquet(f"{work}/in/chunk-{i}")
            jobs.request_volume_stream(spark, f"{work}/in", f"{work}/sink", f"{work}/ckpt", lateness=lateness)
        results[lateness] = {
            (r.window_start, r.requests, r.invalid_ratings)
            for r in KeyedUpsertSink(f"{work}/sink", ["window_start"]).current(spark).collect()
        }
    hour = base.replace(minute=0)
    assert results[None] == {(hour, 2, 1), (hour + timedelta(hours=1), 1, 0), (hour - timedelta(days=9), 1, 0)}
    assert results["2 days"] == {(hour, 2, 1), (hour + timedelta(hours=1), 1, 0)}


def test_a_half_written_batch_is_replaced_on_replay(spark, tmp_path):
    sink = BatchFolderSink(str(tmp_path / "sink"))
    rows = spark.range(2)
    rows.write.parquet(f"{sink.batch_path(0)}/v=0-left-behind")
    (tmp_path / "sink" / "batch=000000000000" / "v=0-left-behind" / "_SUCCESS").unlink()
    for _ in range(2):
        sink.write(rows, 0)
    assert sorted(r["id"] for r in sink.read(spark).collect()) == [0, 1]


def test_texts_with_a_trailing_line_break_are_not_dates_or_ratings(spark):
    df = spark.createDataFrame([("2021-01-01\n", "4\n"), ("2021-01-01", "4")], "day string, rating string")
    got = df.select(parse_calendar_date_strict("day").isNull(), F.col("rating").rlike(REQUEST_RATING_PATTERN)).collect()
    assert [tuple(r) for r in got] == [(True, False), (False, True)]
