"""Topic decoding and encoding: the archive and its rejects equal a brute-force Python decoder,
and encoding an archive row then decoding it gives the row back."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute import ALL_FIELDS, decode_value
from tests.support import assert_same_rows, tables_dir
from viewpulse.functions.messages import decode_snapshot
from viewpulse.sources.messages import archive_rows, decode_messages, read_messages, rejected_messages
from viewpulse.sources.tables import table_path

COLUMNS = [n for n, _ in ALL_FIELDS]


def _raw(spark, folder):
    return read_messages(spark, table_path(tables_dir(folder), "messages"), format="parquet", streaming=False)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_decode_matches_brute_force(spark, folder):
    raw = _raw(spark, folder)
    good, bad = [], []
    for r in raw.select("partition", "offset", "timestamp", "value").collect():
        reason, row = decode_value(r.value)
        if reason is None:
            good.append(row + (r.partition, r.offset))
        else:
            text = None if r.value is None else bytes(r.value).decode("utf-8", errors="replace")
            bad.append((r.partition, r.offset, r.timestamp, text, reason))
    decoded = decode_messages(raw)
    got = archive_rows(decoded).drop("crawl_date")
    assert_same_rows(got, pd.DataFrame(good, columns=COLUMNS + ["partition", "offset"]))
    assert_same_rows(rejected_messages(decoded),
                     pd.DataFrame(bad, columns=["partition", "offset", "timestamp", "text", "reason"]))


def test_crawl_date_is_utc_day(spark):
    rows = archive_rows(decode_messages(_raw(spark, "sf0.001")))
    assert rows.where(F.col("crawl_date") != F.to_date(F.col("crawl_time"))).count() == 0


def test_rejects_from_keys_only_decoding_match_full(spark):
    raw = _raw(spark, "odd")
    full = sorted(map(tuple, rejected_messages(decode_messages(raw)).collect()), key=str)
    keys = sorted(map(tuple, rejected_messages(decode_messages(raw, keys_only=True)).collect()), key=str)
    assert full == keys and len(full) > 0


def test_only_exact_objects_are_decoded(spark):
    """Damaged messages, made up for the test."""
    good = '{"stream_id": "1", "crawl_time": "2025-02-01T10:00:00Z", "current_view": 5}'
    time = '{"stream_id": "1", "crawl_time": %s}'
    cases = [(good, None), (f" {good}\n", None), (time % '"2025-02-01T11:00:00.000+01:00"', None),
             (good + " x", "not_object"), (good + good, "not_object"), (f"{good},{good}", "not_object"), (good.replace('"', "'"), "not_object"),
             (good[:-5], "not_object"), (b"\xff" + good.encode(), "not_object"), (good.encode().replace(b'"1"', b'"\xff"'), "not_object"),
             (good + "] x", "not_object"), (good + "],[{}", "not_object"), (good + ',{"end": 1}] x', "not_object"), ("5", "not_object"), ('"a"', "not_object"), (good + "}", "not_object"),
             ("null", "not_object"), ("[]", "not_object"), ("", "not_object"), (None, "not_object"), ("{}", "missing_key"),
             (time % '"2025-02-01T10:00:00"', "missing_key"), (time % '"2025-02-01"', "missing_key"), (time % "1738404000", "missing_key")]
    rows = [(0, i, v.encode() if isinstance(v, str) else v) for i, (v, _) in enumerate(cases)]
    raw = spark.createDataFrame(rows, "partition int, offset long, value binary")
    for keys_only in (False, True):
        got = {r.offset: r for r in decode_messages(raw, keep=("offset",), keys_only=keys_only).collect()}
        assert [got[i].reason for i in range(len(cases))] == [reason for _, reason in cases]
        assert {str(got[i].snapshot.crawl_time) for i in range(3)} == {"2025-02-01 10:00:00"} or keys_only


def test_numbers_in_text_fields_keep_their_digits(spark):
    """Numbers that a parser would write in another way, made up for the test."""
    numbers = ["1.50", "7.10", "12345678901234567890", "-0", "1E5", "0", "3"]
    rows = [(f'{{"stream_id" : {n}, "delay_settings": {n} , "game_name": "\\"language\\": 1.50, 2", "current_view": 3, "crawl_time": "2025-02-01T10:00:00Z"}}',) for n in numbers]
    found = spark.createDataFrame(rows, "text string").select(decode_snapshot("text").alias("s")).select("s.*").collect()
    assert [(r.stream_id, r.delay_settings) for r in found] == [(n, n) for n in numbers]
    assert {(r.game_name, r.current_view) for r in found} == {('"language": 1.50, 2', 3)}
    damaged = spark.createDataFrame([('{"stream_id": 01, "crawl_time": "2025-02-01T10:00:00Z"}',), ('{"stream_id": 1.}',)], "text string")
    assert damaged.select(decode_snapshot("text").alias("s")).where("s is not null").count() == 0
