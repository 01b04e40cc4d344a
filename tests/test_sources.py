import gzip
import uuid
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from orderlake.plans.snapshot import ingest_snapshot
from orderlake.schema import EVENT_FILE_SCHEMA
from orderlake.sources.database import JdbcTable
from orderlake.sources.event_files import read_lines, split_lines
from orderlake.sources.subscription import from_kafka, read_event_stream
from orderlake.warehouse.layers import staging_table
from tests.support.rows import assert_same_rows, at, create_df, values


@pytest.fixture(scope="module")
def database(spark) -> JdbcTable:
    """Create an embedded, in-memory Derby database and return its orders table."""
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    timestamps = "'2025-03-01 12:00:00.123456', '2025-03-01 12:00:00'"
    statements = [
        """CREATE TABLE orders (
            order_id VARCHAR(36), customer_id VARCHAR(36), product_id VARCHAR(36), quantity INT,
            unit_price DECIMAL(10, 2), order_status VARCHAR(20), created_at TIMESTAMP,
            updated_at TIMESTAMP, region VARCHAR(20))""",
        f"""INSERT INTO orders VALUES
            ('A', 'C1', 'P1', 2, 9.99, 'PLACED', {timestamps}, ' Véloria '),
            ('A', 'C1', 'P1', 2, 9.99, 'PLACED', {timestamps}, ' Véloria '),
            ('A', 'C1', 'P1', 0, 9.99, 'SHIPPED', NULL, '2025-04-01 12:00:00', ''),
            (NULL, '', 'P1', 1, 1.00, 'PLACED', '1999-01-01 12:00:00', NULL, NULL),
            ('B', NULL, 'P2', 90, 0.00, 'LOST', '2030-01-01 12:00:00', NULL, NULL)""",
        "CREATE TABLE nothing AS SELECT * FROM orders WITH NO DATA",
    ]
    spark._jvm.Class.forName("org.apache.derby.jdbc.EmbeddedDriver")
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()
    return JdbcTable(url, "orders")


@pytest.mark.parametrize(
    "slicing",
    [
        {},
        {"slice_by": "updated_at", "slices": 3},
        {"slice_by": "unit_price", "slices": 4, "cuts": ["0", "1", "9.99"]},
        {"slices": 3, "cuts": ["'2001-01-01 00:00:00'", "'2002-01-01 00:00:00'"]},
    ],
)
def test_partitioned_jdbc_read_does_not_drop_or_duplicate_rows(
    spark, database, slicing
):
    partitioned_table = replace(database, **slicing)
    expected_df = replace(database, slices=1).read(spark)
    assert expected_df.count() == 5
    assert (
        partitioned_table.read(spark).rdd.getNumPartitions() == partitioned_table.slices
    )
    assert_same_rows(partitioned_table.read(spark), expected_df)


def test_jdbc_partitions_are_balanced_despite_skewed_timestamps(spark, database):
    minutes_expr = "IF(id < 5, -1000000 * id, id)"
    timestamps_df = spark.range(8000).selectExpr(
        f"timestamp_seconds(1.75e9 + 60 * {minutes_expr}) CREATED_AT"
    )
    timestamps_df.write.jdbc(database.url, "recent")
    partitioned_df = replace(database, table="recent").read(spark)
    partition_sizes = values(
        partitioned_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 1200


def test_empty_jdbc_table_is_read_without_partition_bounds(spark, database):
    assert replace(database, table="nothing").read(spark).count() == 0


def test_jdbc_table_repr_omits_credentials():
    # Dummy password used only in this test.
    assert "swordfish" not in repr(
        JdbcTable("jdbc:x", "orders", {"password": "swordfish"})
    )


def test_jdbc_snapshot_overwrites_staging_with_new_ingest_timestamp(
    spark, database, tmp_path
):
    staging = staging_table(spark, str(tmp_path))
    for day in (1, 2):
        loaded_df = ingest_snapshot(database, staging, lit(at(days=day)))
        assert values(
            loaded_df, "order_id", "order_status", "region", "ingested_at"
        ) == [
            ("A", "PLACED", "Véloria", at(days=day)),
            ("B", "LOST", None, at(days=day)),
        ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    line_endings = ["\n", "\r\n", "\r", "\n\n"]
    contents = {
        "long.jsonl": "".join(f"line {n}{line_endings[n % 4]}" for n in range(400))
        + "last",
        "deep/short.jsonl": "\none\ntwo",
        "empty.jsonl": "",
        "_b.jsonl": "hidden é",
        "deep/.c": "also hidden\r",
    }
    (tmp_path / "deep").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    contents["packed.gz"] = contents["long.jsonl"]
    (tmp_path / "packed.gz").write_bytes(gzip.compress(contents["packed.gz"].encode()))
    files = [
        {"file_name": f"file:{tmp_path / n}", "content": text}
        for n, text in contents.items()
    ]
    expected_df = split_lines(create_df(spark, files, EVENT_FILE_SCHEMA)).filter(
        "line != ''"
    )
    assert_same_rows(
        read_lines(spark, str(tmp_path), 7).filter("line != ''"), expected_df
    )


def test_kafka_records_map_to_messages_with_unique_ids(spark):
    records_df = spark.createDataFrame(
        [(0, 7, at(), b"{}"), (1, 7, at(), None)],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    assert values(from_kafka(records_df), "message_id", "publish_time", "payload") == [
        (7, at(), b"{}"),
        (2**48 + 7, at(), b""),
    ]


def test_unknown_event_source_raises(spark):
    with pytest.raises(ValueError, match="socket"):
        read_event_stream(spark, "socket", {})
