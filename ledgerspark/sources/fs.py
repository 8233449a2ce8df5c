"""File-system steps on the cluster's shared storage, through Hadoop's API.

Spark reads and writes data; these helpers do the small metadata steps a
job needs around that: test for a path, list a folder, write a marker file,
and rename a finished folder or file into place.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it is absent)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _rename(spark: SparkSession, src: str, dst: str, option: str) -> None:
    _, p, jvm = _fs(spark, src)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), conf)
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = getattr(kind, option)
    context.rename(p, jvm.org.apache.hadoop.fs.Path(dst), options)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename without replacing; False if the destination exists."""
    try:
        _rename(spark, src, dst, "NONE")
    except Exception:
        if exists(spark, dst):
            return False
        raise
    return True


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file over an existing one in a single step."""
    _rename(spark, src, dst, "OVERWRITE")


def join_files(spark: SparkSession, first: str, parts: list[str], path: str) -> None:
    """Create a file from a text and the contents of other files, in order, a buffer at a time."""
    fs, p, jvm = _fs(spark, path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = fs.create(p, False)
    try:
        out.write(bytearray(first.encode("utf-8")))
        for part in parts:
            source = fs.open(jvm.org.apache.hadoop.fs.Path(part))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, conf, False)
            finally:
                source.close()
    finally:
        out.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging that did not publish)."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)
