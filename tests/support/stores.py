"""Test file systems that simulate remote storage, accessible only through Hadoop connectors."""

import uuid
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from traitlens.runtime import java


def to_viewfs_path(spark: SparkSession, folder: Path | str) -> str:
    """Mount a local folder in ``viewfs`` and return its URI."""
    mount_table = f"t{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, Path(folder).as_uri())
    return f"viewfs://{mount_table}/data"


def paged_store(spark: SparkSession) -> JavaObject:
    """Make ``paged://store/N`` a flat folder of N files, and return that store."""
    store = java.create_java_object(spark, Path(__file__).with_name("PagedStore.java"))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.setClassLoader(store.getClass().getClassLoader())
    hadoop_conf.set("fs.paged.impl", store.getClass().getName())
    return store
