"""Relational sinks over JDBC.

``jdbc_append`` bulk-appends ticks with Spark's JDBC writer: every task
writes its own rows in batches of ``batchsize`` over at most
``num_partitions`` connections, so rows never gather on one machine.
Duplicates are kept; the table has no key.

Spark's JDBC writer commits per task, so a failure can leave some tasks'
rows behind.  ``atomic_batch_append`` makes one micro-batch visible entirely
or not at all: the rows are first written by the executors to a staging
table created for this batch, then one transaction on the driver records
``(query_id, batch_id)`` in a ledger table (primary key) and copies the
staged rows into the target.  A batch already in the ledger is skipped, so
replays after a restart add nothing; a failed transaction is rolled back
and re-raised.  The staging table, made by this call, is dropped afterwards.

The control statements need a driver-side JDBC connection, taken through
the JVM of a classic (non-Connect) session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickline.schema import TICK_COLUMNS

TICK_TABLE_DDL = (
    "CREATE TABLE {table} (time TIMESTAMP WITH TIME ZONE NOT NULL, symbol TEXT NOT NULL, price DOUBLE PRECISION, "
    "volume DOUBLE PRECISION, high DOUBLE PRECISION, low DOUBLE PRECISION, change_52w DOUBLE PRECISION)"
)
LEDGER_DDL = "CREATE TABLE {table} (query_id VARCHAR(128) NOT NULL, batch_id BIGINT NOT NULL, PRIMARY KEY (query_id, batch_id))"
#: Index serving "ticks of a symbol, newest first"; not unique, since the table is a bag.
TICK_INDEX_DDL = "CREATE INDEX {table}_symbol_time ON {table} (symbol, time DESC)"


def _connect(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _table_exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    for name in {table, table.upper(), table.lower()}:
        rs = meta.getTables(None, None, name, None)
        try:
            if rs.next():
                return True
        finally:
            rs.close()
    return False


def _execute(conn, sql: str) -> None:
    st = conn.createStatement()
    try:
        st.execute(sql)
    finally:
        st.close()


def ensure_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                      ddl: str = TICK_TABLE_DDL, index_ddl: str | None = None) -> None:
    """Create ``table`` (and its index) if it does not exist; an existing table and its rows are left alone.

    Failures are raised to the caller.
    """
    conn = _connect(spark, url, properties or {})
    try:
        if not _table_exists(conn, table):
            _execute(conn, ddl.format(table=table))
            if index_ddl:
                _execute(conn, index_ddl.format(table=table))
    finally:
        conn.close()


def jdbc_append(ticks: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batchsize: int = 10_000, num_partitions: int = 8) -> None:
    """Append tick rows to ``table`` from the executors."""
    (ticks.select(*TICK_COLUMNS).write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(batchsize)).option("numPartitions", str(num_partitions))
     .options(**(properties or {})).save())


def atomic_batch_append(ticks: DataFrame, url: str, table: str, query_id: str, batch_id: int,
                        properties: dict[str, str] | None = None, ledger: str | None = None) -> bool:
    """Publish one batch of ticks atomically; returns False when the ledger already holds it."""
    spark = ticks.sparkSession
    props = properties or {}
    ledger = ledger or f"{table}_ledger"
    ensure_jdbc_table(spark, url, ledger, props, LEDGER_DDL)
    conn = _connect(spark, url, props)
    try:
        check = conn.prepareStatement(f"SELECT 1 FROM {ledger} WHERE query_id = ? AND batch_id = ?")
        check.setString(1, query_id)
        check.setLong(2, batch_id)
        rs = check.executeQuery()
        done = rs.next()
        rs.close()
        check.close()
        if done:
            return False
        staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
        ensure_jdbc_table(spark, url, staging, props)
        jdbc_append(ticks, url, staging, props)
        cols = ", ".join(TICK_COLUMNS)
        conn.setAutoCommit(False)
        try:
            mark = conn.prepareStatement(f"INSERT INTO {ledger} (query_id, batch_id) VALUES (?, ?)")
            mark.setString(1, query_id)
            mark.setLong(2, batch_id)
            mark.executeUpdate()
            mark.close()
            _execute(conn, f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
            _execute(conn, f"DROP TABLE {staging}")
        return True
    finally:
        conn.close()
