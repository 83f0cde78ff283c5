"""Java UDFs compiled from inline source, for loops that cannot be written as built-in expressions.

Spark's generated code calls these UDFs directly, so rows stay in the JVM and in whole-stage code generation.
The source is compiled on first use by Janino, which is bundled with Spark, so there is nothing to build or install.
Spark distributes the JAR to all executors, including those added later, and removes it when the application ends.
"""

import threading
import uuid
import zipfile
from pathlib import Path
from string import Template
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, SparkSession

_CLASS_TEMPLATE = Template("""
    package keyloom;

    import org.apache.spark.sql.api.java.UDF1;
    import org.apache.spark.sql.types.DataType;

    public final class $name implements UDF1 {
        public Object call(Object argument) { $body }

        public Object asColumnFunction() {
            return org.apache.spark.sql.functions.udf((UDF1) this, DataType.fromDDL("$result_type")).withName("$name");
        }
    }
    """)


class JavaFunction:
    """A single-column UDF. ``body`` is Java source that takes ``Object argument`` and returns a ``result_type``."""

    def __init__(self, name: str, result_type: str, body: str):
        self._name = name
        self._source = _CLASS_TEMPLATE.substitute(
            name=name, result_type=result_type, body=body
        )
        self._loaded: WeakKeyDictionary[SparkContext, JavaObject] = WeakKeyDictionary()
        self._lock = threading.Lock()

    def __call__(self, column: Column) -> Column:
        spark = SparkSession.active()
        sc = spark.sparkContext
        with self._lock:
            if sc not in self._loaded:
                self._loaded[sc] = self._load(spark)
        return Column(
            self._loaded[sc].apply(spark._jvm.PythonUtils.toSeq([column._jc]))
        )

    def _load(self, spark: SparkSession) -> JavaObject:
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(self._source)
        jar_path = Path(
            SparkFiles.getRootDirectory(), uuid.uuid4().hex, f"keyloom-{self._name}.jar"
        )
        jar_path.parent.mkdir()
        with zipfile.ZipFile(jar_path, "w") as jar_file:
            for class_name, bytecode in compiler.getBytecodes().items():
                jar_file.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
        spark.sql(f"ADD JAR '{jar_path.as_uri()}'")
        return (
            compiler.getClassLoader()
            .loadClass(f"keyloom.{self._name}")
            .newInstance()
            .asColumnFunction()
        )
