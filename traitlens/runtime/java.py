"""Use a small Java class in Spark tasks, without a build step or a JAR to deploy.

The source is compiled by Janino, which is part of every Spark installation.
"""

import io
import zipfile
from functools import cache
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from traitlens.runtime.storage import write_shared_file


@cache
def load_class(spark: SparkSession, source: Path) -> JavaObject:
    """Compile a source file, add its JAR to the session and executors, and return its class."""
    compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(source.read_text(encoding="utf-8"))
    classes = dict(compiler.getBytecodes())
    jar = io.BytesIO()
    with zipfile.ZipFile(jar, "w") as archive:
        for name, bytecode in classes.items():
            archive.writestr(name.replace(".", "/") + ".class", bytecode)
    jar_path = write_shared_file(spark, f"{source.stem}.jar", jar.getvalue())
    spark.sql(f'ADD JAR "{jar_path}"')
    return (
        spark._jsparkSession.sharedState()
        .jarClassLoader()
        .loadClass(min(classes, key=len))
    )


def create_java_object(spark: SparkSession, source: Path, *args: object) -> JavaObject:
    """Instantiate the class defined in a source file, using its only constructor."""
    java_args = spark.sparkContext._gateway.new_array(spark._jvm.Object, len(args))
    java_args[:] = args
    return load_class(spark, source).getConstructors()[0].newInstance(java_args)


def flat_map(df: DataFrame, function: JavaObject, schema: StructType) -> DataFrame:
    """Apply a Java ``FlatMapFunction`` to each row, emitting output rows one at a time."""
    return DataFrame(
        df._jdf.flatMap(function, _create_row_encoder(df, schema)), df.sparkSession
    )


def map_partitions(
    df: DataFrame, function: JavaObject, schema: StructType
) -> DataFrame:
    """Stream each partition's rows through a Java ``MapPartitionsFunction``."""
    return DataFrame(
        df._jdf.mapPartitions(function, _create_row_encoder(df, schema)),
        df.sparkSession,
    )


def _create_row_encoder(df: DataFrame, schema: StructType) -> JavaObject:
    spark = df.sparkSession
    java_schema = spark._jsparkSession.parseDataType(schema.json())
    return getattr(spark._jvm, "org.apache.spark.sql.Encoders").row(java_schema)
