"""Py4J helpers for JVM features that PySpark does not expose. For file operations, see `sources.files`."""

from collections.abc import Mapping

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes, or very large without statistics."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size-valued session config, such as `64m`, in bytes."""
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(name))


def is_jvm_timezone_utc(spark: SparkSession) -> bool:
    """Check whether the JVM's default time zone is UTC. JDBC uses it regardless of the session time zone."""
    time_zone = spark._jvm.java.util.TimeZone
    return time_zone.getDefault().hasSameRules(time_zone.getTimeZone("UTC"))


def set_system_property(spark: SparkSession, name: str, value: str) -> None:
    spark._jvm.java.lang.System.setProperty(name, value)


def connect_once(spark: SparkSession, url: str) -> None:
    """Open and close a JDBC connection, which is how an embedded database is started and stopped."""
    spark._jvm.java.sql.DriverManager.getConnection(url).close()


def execute(
    spark: SparkSession, url: str, options: Mapping[str, str], *statements: str
) -> None:
    """Execute statements that return no rows in a single transaction on a dedicated JDBC connection."""
    properties = spark._jvm.java.util.Properties()
    for name, value in options.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, properties)
    try:
        connection.setAutoCommit(False)
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
        connection.commit()
    except BaseException:
        # Some drivers commit the open transaction when the connection is closed.
        connection.rollback()
        raise
    finally:
        connection.close()


def get_sql_state(spark: SparkSession, error: Py4JJavaError) -> str | None:
    """Return the SQLSTATE of the database error that caused a JDBC call to fail, if there is one."""
    cause = error.java_exception
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, "java.sql.SQLException"):
            return cause.getSQLState()
        cause = cause.getCause()
    return None
