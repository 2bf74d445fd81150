"""SparkSession defaults for the CLI. The library itself works with any session."""

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    # Split partitions skewed by a hot vehicle or ride key, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "kerbside",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. By default, ``spark-submit`` sets the master, memory and partition counts."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_session_conf(df: DataFrame, conf: dict[str, object]) -> DataFrame:
    """Bind a batch or streaming DataFrame to a cloned session with ``conf`` set. The original session is unchanged."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in conf.items():
        cloned_session.conf.set(key, value)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, df._jdf.logicalPlan()),
        cloned_session,
    )
