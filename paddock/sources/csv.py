"""Headered CSV import and export that round-trips text exactly.

Spark's CSV defaults lose data: the writer trims padding, a quoted empty
field reads back as null, and quotes are escaped with a backslash. The
options here keep nulls distinct from empty text (nulls are empty unquoted
fields, empty text is ``""``), keep padding, double embedded quotes and read
embedded line breaks. Columns are always matched by header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import commit_folder, filesystem, path_exists, staging_path

# Marker the reader treats as null. An empty unquoted field is already read
# as null, so the marker only has to be text that never occurs in the data.
_READ_NULL_MARKER = "\u0000\u0001null\u0001\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _READ_NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "encoding": "UTF-8",
}


def read_csv_text(
    spark: SparkSession, path: str, columns: list[str] | None = None, multiline: bool = True
) -> DataFrame:
    """Read a folder of headered CSV files with every column as text.

    Columns are taken by header name in every file, whatever their order there;
    ``columns`` selects and orders them, and any other column in the files is
    ignored. Files that lack a column of others have nulls there. ``multiline`` reads quoted line
    breaks; it keeps each file in one split, so turn it off for large files
    known to hold none.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    parts = [reader.csv(files) for files in _files_by_header(spark, path)] or [reader.csv(path)]
    df = parts[0]
    for part in parts[1:]:
        df = df.unionByName(part, allowMissingColumns=True)
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return df.select(*columns)


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The data files at ``path``, those with the same first line together."""
    fs, folder = filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration())
    groups: dict[str, list[str]] = {}
    for status in fs.globStatus(folder) or []:
        for file in fs.listStatus(status.getPath()):
            if file.isDirectory() or file.getLen() == 0 or file.getPath().getName().startswith(("_", ".")):
                continue
            stream, codec = fs.open(file.getPath()), codecs.getCodec(file.getPath())
            lines = jvm.java.io.BufferedReader(
                jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            )
            groups.setdefault(lines.readLine() or "", []).append(file.getPath().toString())
            lines.close()
    return list(groups.values())


def cast_by_name(df: DataFrame, schema: T.StructType, null_values: tuple[str, ...] = ()) -> DataFrame:
    """Select the schema's columns by name and convert text to their types.

    Text listed in ``null_values`` becomes null in non-text columns; other
    text that does not convert becomes null rather than failing the job.
    Text columns are passed through unchanged.
    """
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        if not isinstance(field.dataType, T.StringType):
            if null_values:
                c = F.when(~c.isin(*null_values), c)
            c = c.try_cast(field.dataType)
        out.append(c.alias(field.name))
    return df.select(*out)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read a headered CSV folder and type it with ``schema``, by column name."""
    return cast_by_name(read_csv_text(spark, path, [f.name for f in schema.fields], multiline), schema)


def _text(c: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return c
    return c.cast("string")


def write_csv(df: DataFrame, path: str, overwrite: bool = False, order_by: list | None = None) -> None:
    """Write ``df`` as a headered CSV folder, one file per partition.

    The files are written to a staging folder and moved to ``path`` when
    complete, so ``path`` never holds a partial result. An existing folder
    is refused unless ``overwrite`` is set; then it is moved aside to
    ``<path>.replaced-<id>`` rather than deleted. ``order_by`` sorts the
    rows so that reading the files in name order gives them in that order.
    """
    spark = df.sparkSession
    if len(df.columns) == 1 and df.where(F.col(df.columns[0]).isNull()).limit(1).count():
        raise ValueError("a CSV file of one column can't hold nulls: readers skip empty lines")
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
    if order_by:
        df = df.orderBy(*order_by)
    out = df.select(*[_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
    staging = staging_path(path)
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(staging)
    if not commit_folder(spark, staging, path, replace=overwrite):
        raise FileExistsError(f"{path} was written by another job meanwhile; this result is in {staging}")
