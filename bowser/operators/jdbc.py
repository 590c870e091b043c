"""Delivering a keyed table to a relational database by upsert.

Rows are written in parallel to a staging table with Spark's JDBC writer, then
one ``MERGE`` statement, issued once from the Spark driver, folds the staging
table into the target: new keys are inserted, existing keys get their values
replaced, and nothing is deleted.  Re-running with the same rows leaves the
target unchanged.  The target table must already exist with the key as its
primary key; the database must support SQL:2003 ``MERGE`` (PostgreSQL 15+,
Oracle, SQL Server, DB2, Derby, H2).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_statement(target: str, staging: str, keys: list[str], values: list[str]) -> str:
    """The single MERGE that applies a staging table to the target."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    update = ", ".join(f"{v} = s.{v}" for v in values)
    cols = keys + values
    return (
        f"MERGE INTO {target} t USING {staging} s ON ({on}) "
        f"WHEN MATCHED THEN UPDATE SET {update} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
    )


def jdbc_upsert(
    df: DataFrame,
    url: str,
    target: str,
    keys: list[str],
    properties: dict[str, str],
    batch_size: int = 10000,
) -> None:
    """Upsert ``df`` into ``target`` through a staging table and one MERGE; NaN doubles go in as NULL."""
    values = [c for c in df.columns if c not in keys]
    clean = df.select(
        *[F.when(~F.isnan(c), F.col(c)).alias(c) if t in ("double", "float") else F.col(c) for c, t in df.dtypes]
    )
    staging = f"{target}_staging_{uuid.uuid4().hex[:8]}"
    clean.write.option("batchsize", batch_size).jdbc(url, staging, mode="overwrite", properties=properties)
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, keys, values))
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    finally:
        conn.close()
