"""Path helpers for any file system that Spark can read, using the Hadoop FileSystem API."""

from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified (absolute, with a scheme), as the catalog requires."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` and its parents if they do not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob ``pattern``."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_data_files(df: DataFrame) -> list[str]:
    """List the input files of ``df`` from Spark's file index, without opening them."""
    # Fetching the names individually would take one JVM call per file.
    input_files = df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    )
    return [unquote(name) for name in input_files.mkString("\n").split("\n") if name]


def footer_column_count(spark: SparkSession, path: str) -> int:
    """Return the number of top-level columns in the footer schema of the Parquet file ``path``."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    file_system, hadoop_path = resolve_path(spark, path)
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, file_system.getConf()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getFileMetaData().getSchema().getFieldCount()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path``, overwriting any existing file."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))
