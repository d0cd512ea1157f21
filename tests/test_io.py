"""Readers and writers: round trips through the raw file formats, snapshot
listing, offsets of bounded log reads and the JDBC column check."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from clickstack import tables
from clickstack.plans import ratings, relevance
from clickstack.sources import files, sinks, stores
from conftest import as_bag


def test_click_log_tsv_round_trip(spark, sf001, workdir):
    log = tables.load(spark, sf001, tables.CLICK_LOG)
    path = os.path.join(workdir, "logs")
    log.write.option("sep", "\t").csv(path)
    back = files.read_click_log_tsv(spark, path)
    assert back.schema == files.CLICK_LOG_SCHEMA
    assert as_bag(back.collect()) == as_bag(
        # The CSV writer stores NULL and '' alike; the reader gives NULL.
        log.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("uid", "ts", "url")]).collect()
    )


def test_relevance_job_over_raw_files_equals_table_report(spark, sf001, workdir):
    segments = os.path.join(workdir, "segments")
    tables.load(spark, sf001, tables.SEGMENTS).write.json(segments)
    log = os.path.join(workdir, "logs")
    tables.load(spark, sf001, tables.CLICK_LOG).write.option("sep", "\t").csv(log)
    out = os.path.join(workdir, "report")
    from_files = relevance.domain_relevance_job(spark, segments, log, out).collect()
    from_tables = relevance.domain_relevance(spark, sf001).collect()
    assert [tuple(r) for r in from_files] == [tuple(r) for r in from_tables]
    assert len(from_files) == min(100, relevance.relevance_scores(spark, sf001).count())


def test_ratings_job_over_tsv(spark, sf001, workdir):
    path = os.path.join(workdir, "ratings")
    tables.load(spark, sf001, tables.RATINGS).write.option("sep", "\t").csv(path)
    counts = ratings.rating_distribution(spark, path)
    want = [r["n"] for r in ratings.rating_histogram(spark, sf001).collect()]
    assert counts == want
    assert ratings.rating_distribution(spark, path, film="no-such-film") == [0, 0, 0, 0, 0]


def test_weblogs_json_round_trip(spark, sf001, workdir):
    logs = tables.load(spark, sf001, tables.WEBLOGS)
    path = os.path.join(workdir, "weblogs")
    logs.write.json(path)
    back = files.read_weblogs_json(spark, path)
    assert back.schema == files.WEBLOGS_SCHEMA
    assert back.count() == logs.count()
    assert back.select(F.sum(F.size("visits"))).first()[0] == logs.select(F.sum(F.size("visits"))).first()[0]


def test_latest_snapshot_is_greatest_date_folder(spark, workdir):
    root = os.path.join(workdir, "matrix")
    for name in ("20200430", "20200429", "20200501", "notes"):
        spark.createDataFrame([("u1", 1)], "uid string, buy_x long").write.parquet(os.path.join(root, name))
    assert files.latest_snapshot_date(spark, root) == "20200501"
    date, df = files.read_latest_snapshot(spark, root)
    assert date == "20200501" and df.columns == ["uid", "buy_x"]


def test_missing_snapshot_root_fails(spark, workdir):
    with pytest.raises(Exception):
        files.latest_snapshot_date(spark, os.path.join(workdir, "nothing-here"))


def test_partitioned_json_overwrite_modes(spark, workdir):
    root = os.path.join(workdir, "tree")
    first = spark.createDataFrame([("a", "20200101"), ("b", "20200102")], "uid string, p_date string")
    sinks.write_partitioned_json(first, root)
    second = spark.createDataFrame([("c", "20200102")], "uid string, p_date string")
    sinks.write_partitioned_json(second, root, replace_only_written_days=True)
    got = spark.read.schema("uid string, p_date string").json(root)
    assert sorted(tuple(r) for r in got.collect()) == [("a", "20200101"), ("c", "20200102")]
    sinks.write_partitioned_json(second, root)
    got = spark.read.schema("uid string, p_date string").json(root)
    assert sorted(tuple(r) for r in got.collect()) == [("c", "20200102")]


def test_kafka_starting_offsets():
    assert stores.kafka_starting_offsets("t", "earliest") == "earliest"
    assert json.loads(stores.kafka_starting_offsets("t", 100)) == {"t": {"0": 100}}
    assert json.loads(stores.kafka_starting_offsets("t", "42")) == {"t": {"0": 42}}
    assert json.loads(stores.kafka_starting_offsets("t", {0: 5, 2: 7})) == {"t": {"0": 5, "2": 7}}
    for bad in ("latest", "1; drop", -3, 1.5, {0: "x"}, True):
        with pytest.raises(ValueError):
            stores.kafka_starting_offsets("t", bad)


def test_slice_from_offsets(spark, sf001):
    log = tables.load(spark, sf001, tables.EVENT_MESSAGES)
    total = log.count()
    assert stores.slice_from_offsets(log, "earliest").count() == total
    skipped = log.where("partition = 0 and offset < 100").count()
    assert stores.slice_from_offsets(log, {0: 100}).count() == total - skipped
    assert stores.slice_from_offsets(log, 100).count() == total - skipped
    with pytest.raises(ValueError):
        stores.slice_from_offsets(log, "yesterday")


def test_jdbc_column_check():
    assert sinks.column_mismatch(["uid", "a"], ["uid", "a"]) is None
    assert "new ['b']" in sinks.column_mismatch(["uid", "a"], ["uid", "a", "b"])
    assert sinks.column_mismatch(["uid", "a", "b"], ["uid", "b", "a"]) is not None


def test_feature_job_over_raw_files_equals_table_query(spark, sf001, workdir):
    from clickstack.plans import features

    logs = os.path.join(workdir, "weblogs")
    tables.load(spark, sf001, tables.WEBLOGS).write.json(logs)
    snapshot = os.path.join(workdir, "matrix", "20260601")
    tables.load(spark, sf001, tables.USER_ITEMS_BASE).write.parquet(snapshot)
    written = features.user_features_job(spark, logs, snapshot, os.path.join(workdir, "features"))
    base_columns = tables.load(spark, sf001, tables.USER_ITEMS_BASE).columns
    assert written.columns[: len(base_columns)] == base_columns
    from_files = features.feature_table_as_maps(written, base_columns)
    assert as_bag(from_files.collect()) == as_bag(features.user_features(spark, sf001).collect())


def test_cluster_settings_name_a_shared_checkpoint_folder():
    from clickstack.session import cluster_settings

    conf = cluster_settings(4000, "hdfs:///shared/ckpt")
    assert conf["spark.checkpoint.dir"] == "hdfs:///shared/ckpt"
    assert conf["spark.sql.shuffle.partitions"] == "4000"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
