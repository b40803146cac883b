"""Hadoop settings and HDFS operations that PyArrow lacks. Driver only: tasks have no JVM gateway."""

from collections.abc import Sequence
from xml.etree import ElementTree

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_SCHEMES = ("hdfs://", "webhdfs://", "swebhdfs://")


def get_settings(spark: SparkSession, *prefixes: str) -> dict[str, str]:
    """Return the cluster and session Hadoop settings matching ``prefixes``, excluding defaults."""
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    writer = spark._jvm.java.io.StringWriter()
    conf.writeXml(writer)
    hadoop_settings, spark_settings = {}, {}
    for entry in ElementTree.fromstring(writer.toString()):
        name = entry.findtext("name")
        source = entry.findtext("source") or ""
        key = name.removeprefix("spark.hadoop.")
        if key.startswith(prefixes) and not source.endswith("-default.xml"):
            (hadoop_settings if key == name else spark_settings)[key] = conf.get(name)
    return spark_settings | hadoop_settings


def expand_glob(pattern: str) -> list[str]:
    """Return the paths matching a Hadoop glob pattern."""
    path = _fs_package().Path(pattern)
    matches = path.getFileSystem(_configuration()).globStatus(path)
    return [match.getPath().toString() for match in matches or []]


def is_on_hdfs(location: str) -> bool:
    return location.startswith(_SCHEMES)


def concat_files(parts: Sequence[str], location: str) -> None:
    """Create a file and atomically concatenate same-folder parts into it without copying data."""
    fs_package = _fs_package()
    target = fs_package.Path(location)
    fs = target.getFileSystem(_configuration())
    fs.create(target).close()
    fs.concat(
        target, _java_array(fs_package.Path, [fs_package.Path(part) for part in parts])
    )


def atomic_replace(draft: str, location: str) -> None:
    """Overwrite ``location`` with ``draft`` by atomic rename, so the target is never missing."""
    fs_package = _fs_package()
    target = fs_package.Path(location)
    options = fs_package.Options.Rename
    context = fs_package.FileContext.getFileContext(target.toUri(), _configuration())
    context.rename(
        fs_package.Path(draft), target, _java_array(options, [options.OVERWRITE])
    )


def _fs_package() -> JavaObject:
    return SparkSession.active()._jvm.org.apache.hadoop.fs


def _configuration() -> JavaObject:
    return SparkSession.active()._jsc.hadoopConfiguration()


def _java_array(kind: JavaClass, items: Sequence[JavaObject]) -> JavaObject:
    array = SparkSession.active().sparkContext._gateway.new_array(kind, len(items))
    for i, item in enumerate(items):
        array[i] = item
    return array
