"""Sinks to external systems: a Kafka topic and a relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.operators.records import as_messages


def publish_to_kafka(records: DataFrame, topic: str, kafka_options: dict) -> None:
    """Publish pin records to ``topic`` as keyless UTF-8 JSON messages (batch write)."""
    as_messages(records, topic).write.format("kafka").options(**kafka_options).save()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a relational table; duplicates in the input stay."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def append_jdbc_batch(df: DataFrame, batch_id: int, url: str, table: str, properties: dict | None = None,
                      batch_column: str = "batch_id") -> None:
    """Append one micro-batch so that a replay of it lands once.

    The rows carry their batch id; rows of this batch left by an earlier attempt are
    deleted first (one statement on the driver's connection), then the batch is appended.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {batch_column} = ?")
        stmt.setLong(1, batch_id)
        stmt.executeUpdate()
        stmt.close()
    finally:
        conn.close()
    from pyspark.sql import functions as F

    df.withColumn(batch_column, F.lit(batch_id).cast("bigint")).write.jdbc(url, table, mode="append", properties=props)
