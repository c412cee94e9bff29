"""Tests for deployment configuration and Kafka connector options. None of them connects to a broker."""

from __future__ import annotations

import pytest

from milepost.session import borrowed_defaults
from milepost.settings import OFFLINE_DEPLOYMENT, DeploymentConfig
from milepost.sources import scratch
from milepost.sources.bus import KafkaBus, from_kafka, to_kafka
from milepost.streaming.run import StreamRun, run_concurrently
from milepost.streaming.sinks import foreach_batch_sink
from milepost.topics import rename_topics
from tests.compare import assert_same_rows
from tests.tables import after_noon, make_message, make_df


def test_defaults_to_offline_deployment():
    assert (
        DeploymentConfig.parse(
            {"spark.app.name": "any"}, {"KAFKA_BOOTSTRAP_SERVERS": ""}
        )
        == OFFLINE_DEPLOYMENT
    )


def test_spark_conf_overrides_environment_and_repr_hides_secrets():
    # The hostnames and password are dummy values.
    environment = {
        "KAFKA_BOOTSTRAP_SERVERS": "a.test:9092",
        "GPS_TOPIC": "fleet.gps",
        "VEHICLE_TOPIC": "cars",
    }
    conf = {
        "spark.milepost.kafka.bootstrap.servers": "b.test:9092",
        "spark.milepost.kafka.ssl.key.password": "not-a-password",
        "spark.milepost.topic.vehicle": "fleet.vehicle",
        "spark.milepost.batchLimit": "100",
        "spark.milepost.maxLateness": "6 hours",
    }
    deployment = DeploymentConfig.parse(conf, environment)
    assert [topic.name for topic in deployment.topics[:3]] == [
        "fleet.vehicle",
        "fleet.gps",
        "traffic_data",
    ]
    assert (deployment.batch_limit, deployment.max_lateness) == (100, "6 hours")
    assert deployment.broker.servers == "b.test:9092"
    assert (
        deployment.broker.producer_options()["kafka.ssl.key.password"]
        == "not-a-password"
    )
    assert "not-a-password" not in repr(deployment)


@pytest.mark.parametrize("names", [{"boats": "boat_data"}, {"gps": "vehicle_data"}])
def test_rename_topics_rejects_unknown_kinds_and_duplicate_names(names):
    with pytest.raises(ValueError):
        rename_topics(names)


def test_consumers_start_at_earliest_offset_and_tolerate_data_loss():
    expected = {
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "100",
        "kafka.session.timeout.ms": "30000",
        "kafka.request.timeout.ms": "30000",
    }
    bus = KafkaBus("a.test:9092")
    assert expected.items() <= bus.consumer_options(["a", "b"], 100).items()
    assert "maxOffsetsPerTrigger" not in bus.consumer_options(["a"])
    assert bus.producer_options()["kafka.enable.idempotence"] == "true"


def test_converts_between_kafka_rows_and_bus_messages(spark):
    schema = """
        key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"""
    messages_df = from_kafka(
        make_df(spark, schema, [(b"k", b"{}", "gps_data", 0, 7, after_noon(7), 1)])
    )
    assert_same_rows(messages_df, [make_message(7, "{}", msg_key=b"k")])
    assert_same_rows(
        to_kafka(messages_df), [{"topic": "gps_data", "key": b"k", "value": b"{}"}]
    )


def test_borrowed_defaults_preserve_session_conf_and_are_unset_on_exit(spark):
    with borrowed_defaults(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.milepost.lake": "somewhere"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert DeploymentConfig.of(spark).lake == "somewhere"
    assert DeploymentConfig.of(spark).lake is None


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, name, default: settings.get(name, default)
    )
    settings = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
    settings["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.make_scratch_path(spark, "rows").startswith(
        "hdfs:///shared/milepost/"
    )


@pytest.mark.parametrize(
    "name", ["kafka.bootstrap.server", "kafak.bootstrap.servers", "batchlimit"]
)
def test_rejects_misspelled_config_keys(name):
    with pytest.raises(ValueError, match="spark.milepost"):
        DeploymentConfig.parse({f"spark.milepost.{name}": "1"}, {})


def test_message_limit_tracks_max_request_size_and_reads_start_at_timestamp():
    bus = KafkaBus("a.test:9092", client={"max.request.size": "5000000"})
    assert 4_999_000 < bus.max_message_bytes < 5_000_000
    options = bus.options_since(["a"], 1234)
    assert options["startingTimestamp"] == "1234" and "startingOffsets" not in options


def test_running_stream_uses_rocksdb_state_store_and_s3a_settings(spark, sample_dir):
    session, captured_conf = spark.newSession(), {}
    session.conf.set("fs.s3a.retry.limit", "3")
    run = StreamRun.fresh(session)

    def capture_conf(batch_df, _):
        captured_conf.update(batch_df.sparkSession.conf.getAll)

    run_concurrently(
        foreach_batch_sink(
            run.stream_table(session, sample_dir, "geofences"), run, "any", capture_conf
        )
    )
    assert (
        captured_conf["fs.s3a.path.style.access"],
        captured_conf["fs.s3a.retry.limit"],
    ) == ("true", "3")
    assert "RocksDB" in captured_conf["spark.sql.streaming.stateStore.providerClass"]
    assert session.conf.get("fs.s3a.path.style.access", None) is None
