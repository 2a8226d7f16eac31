"""Landing, reading and exporting files: CSV, JSON text, Parquet, ORC.

Spark's writers name their own files.  Where a file's name is part of the
data (a landed CSV named ``compras/compras_000_00000.csv``), Spark groups
the rows per file and each task writes its files under their names, so
nothing per file passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.session import shared_root
from strata.sources import fs

# Text written by Spark's CSV writer keeps surrounding spaces only with these.
CSV_WRITE = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
}
CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "recursiveFileLookup": "true",  # files at any depth of a landing folder
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

ROWS_PER_FILE = 500_000  # in files that one task reads whole


def all_text(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


UNNAMED = "unnamed.csv"  # takes the rows without a file name


def land_named_csv(
    df: DataFrame, root: str, name_col: str, columns: Sequence[str], order_by: Sequence[str] = ()
) -> int:
    """Write rows as headered CSV files at ``<root>/<name>``, one per value of ``name_col``.

    Rows are range-partitioned by file name and sorted (file, then
    ``order_by``); each task streams its files batch by batch -- values turned
    into text by Spark, laid out as RFC 4180 CSV by pandas -- under a hidden
    temporary name, renamed into place when complete.  A file is never held
    in memory whole, however many rows it has.  Earlier files in ``root`` are
    kept.  Returns the number of files written.
    """
    base = fs.qualified(df.sparkSession, root).rstrip("/")
    cols = list(columns)
    text = df.select(
        F.coalesce(F.col(name_col).cast("string"), F.lit(UNNAMED)).alias("_name"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
        *[F.col(c).cast("string").alias(c) for c in cols],
    )
    header = ",".join(cols)

    def write(batches):
        import io
        import uuid as _uuid

        from pyarrow import fs as pafs

        state = {"name": None, "out": None, "tmp": None, "final": None, "fs": None, "done": 0}

        def close():
            if state["out"] is not None:
                state["out"].close()
                state["fs"].move(state["tmp"], state["final"])
                state["done"] += 1
                state["out"] = None

        def open_file(name):
            f, final = pafs.FileSystem.from_uri(f"{base}/{name.lstrip('/')}")
            folder, leaf = final.rsplit("/", 1)
            f.create_dir(folder, recursive=True)
            tmp = f"{folder}/.{leaf}.{_uuid.uuid4().hex}.tmp"
            state.update(name=name, fs=f, final=final, tmp=tmp, out=f.open_output_stream(tmp))
            state["out"].write((header + "\n").encode("utf-8"))

        for pdf in batches:
            for name, part in pdf.groupby("_name", sort=False):
                if name != state["name"]:
                    close()
                    open_file(name)
                buf = io.StringIO()
                part[cols].to_csv(buf, index=False, header=False, lineterminator="\n")
                state["out"].write(buf.getvalue().encode("utf-8"))
        close()
        yield pd.DataFrame({"written": [state["done"]]})

    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    keys = ["_name", *[f"_o{i}" for i in range(len(order_by))]]
    ordered = text.repartitionByRange(parts, "_name").sortWithinPartitions(*keys)
    done = ordered.mapInPandas(write, "written long")
    return int(done.agg(F.sum("written")).first()[0] or 0)


def land_named_text(df: DataFrame, root: str, name_col: str, text_col: str, latest_by: str | None = None) -> int:
    """Write one UTF-8 file per distinct ``name_col`` at ``<root>/<name>``, holding exactly ``text_col``.

    A name landed more than once is one file; with ``latest_by`` the text of
    its latest landing wins.  Files are written by Spark tasks (pyarrow file
    system), each first under a hidden temporary name and then renamed, so a
    reader never sees half a file.  Returns the number of files written.
    """
    base = fs.qualified(df.sparkSession, root).rstrip("/")
    if latest_by:
        one = df.groupBy(name_col).agg(F.max_by(text_col, latest_by).alias(text_col))
    else:
        one = df.dropDuplicates([name_col])

    def write(batches):
        import uuid as _uuid

        from pyarrow import fs as pafs

        n = 0
        for pdf in batches:
            for name, text in zip(pdf[name_col], pdf[text_col]):
                if name is None:
                    continue
                f, path = pafs.FileSystem.from_uri(f"{base}/{str(name).lstrip('/')}")
                folder, leaf = path.rsplit("/", 1)
                f.create_dir(folder, recursive=True)
                tmp = f"{folder}/.{leaf}.{_uuid.uuid4().hex}.tmp"
                with f.open_output_stream(tmp) as out:
                    out.write((text or "").encode("utf-8"))
                f.move(tmp, path)
                n += 1
        yield pd.DataFrame({"written": [n]})

    # The per-name aggregate is already hash-partitioned by name: write from its
    # partitions rather than shuffling every text a second time.
    done = one.select(name_col, text_col).mapInPandas(write, "written long")
    return int(done.agg(F.sum("written")).first()[0] or 0)


def land_json_arrays(docs: DataFrame, root: str, file_col: str, doc_col: str) -> int:
    """Write one file ``<root>/<file>.json`` per value of ``file_col``: a single line holding
    the JSON array of that file's ``doc_col`` texts (each already a JSON document).

    Rows are range-partitioned and sorted by file, and each task streams the
    documents of its files straight into their output streams, so a file's
    documents are never gathered in memory, however many there are.
    Returns the number of files written.
    """
    base = fs.qualified(docs.sparkSession, root).rstrip("/")

    def write(batches):
        import uuid as _uuid

        from pyarrow import fs as pafs

        current, out, tmp, final, f = None, None, None, None, None
        files_done = 0

        def close():
            nonlocal out, files_done
            if out is not None:
                out.write(b"]")
                out.close()
                f.move(tmp, final)
                files_done += 1
                out = None

        for pdf in batches:
            for name, doc in zip(pdf[file_col], pdf[doc_col]):
                if name != current:
                    close()
                    current = name
                    f, final = pafs.FileSystem.from_uri(f"{base}/{name}.json")
                    folder, leaf = final.rsplit("/", 1)
                    f.create_dir(folder, recursive=True)
                    tmp = f"{folder}/.{leaf}.{_uuid.uuid4().hex}.tmp"
                    out = f.open_output_stream(tmp)
                    out.write(b"[")
                else:
                    out.write(b",")
                out.write(doc.encode("utf-8"))
        close()
        yield pd.DataFrame({"written": [files_done]})

    parts = max(1, docs.sparkSession.sparkContext.defaultParallelism)
    ordered = docs.select(file_col, doc_col).repartitionByRange(parts, file_col).sortWithinPartitions(file_col)
    done = ordered.mapInPandas(write, "written long")
    return int(done.agg(F.sum("written")).first()[0] or 0)


def read_whole_text(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """Every file under root as one row: its path relative to root and its whole text."""
    base = fs.qualified(spark, root).rstrip("/")
    src = f"{root.rstrip('/')}/{pattern}" if pattern else root
    df = spark.read.text(src, wholetext=True, recursiveFileLookup=not pattern).select(
        F.col("_metadata.file_path").alias("_p"), "value"
    )
    rel = F.expr(f"substring(_p, {len(base) + 1})")
    return df.select(rel.alias("file_path"), "value")


FILES_PER_BATCH = 20_000


def stream_whole_text(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of every file under root as one row: its whole text and its path relative to root.

    Root is made if it is missing. Made before the files land, one such stream serves every run
    without listing them for itself. The driver looks up the files of one micro-batch at a time,
    and those of the last one again when a run resumes, so their number is bounded.
    """
    fs.make_dir(spark, root)
    base = fs.qualified(spark, root).rstrip("/")
    options = {"wholetext": "true", "recursiveFileLookup": "true", "maxFilesPerTrigger": str(files_per_batch)}
    texts = spark.readStream.format("text").options(**options).load(root)
    return texts.select("value", F.expr(f"substring(_metadata.file_path, {len(base) + 1})").alias("input_file_path"))


def read_csv_raw(spark: SparkSession, path_or_glob: str) -> DataFrame:
    """Headered CSV with every column as text, so no value can fail the load."""
    return spark.read.options(**CSV_READ).csv(path_or_glob)


class HeaderMismatchError(ValueError):
    """A CSV file's columns are not the declared ones."""


def first_line(file: str) -> list[str]:
    """The column names of a headered CSV file, read without the rest of it."""
    import csv
    import io

    from pyarrow import fs as pafs

    system, place = pafs.FileSystem.from_uri(file)
    with system.open_input_stream(place) as source, io.TextIOWrapper(source, "utf-8", newline="") as text:
        return next(csv.reader(text), [])


def csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """(file, header) of every CSV file: its first line, read in tasks without the rest."""

    def read(batches):
        for pdf in batches:
            yield pd.DataFrame({"file": pdf["file"], "header": [first_line(f) for f in pdf["file"]]})

    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(F.col("_metadata.file_path").alias("file"))
    return listed.mapInPandas(read, "file string, header array<string>")


def read_csv_checked(spark: SparkSession, path: str, columns: Sequence[str], file_col: str | None = None) -> DataFrame:
    """Headered CSV read as text under declared column names, which each file may have in its own order.

    A file with other, missing or repeated columns fails before any row is read. ``file_col``
    names a column for the path of each row's file.
    """
    file = [F.col("_metadata.file_path").alias(file_col)] if file_col else []
    shared_root(spark)
    headers = csv_headers(spark, path).where(F.size("header") > 0).checkpoint()
    names = F.array_sort(F.array(*map(F.lit, columns)))
    other = headers.where(F.array_sort("header") != names).first()
    if other:
        raise HeaderMismatchError(f"{other['file']} has the columns {other['header']}, not {list(columns)}")
    orders = [r["header"] for r in headers.select("header").distinct().collect()]  # the few orders that occur
    if len(orders) < 2:
        return spark.read.options(**CSV_READ).schema(all_text(orders[0] if orders else columns)).csv(path).select(*columns, *file)
    places = [f"_{i}" for i in range(len(columns))]
    rows = spark.read.options(**CSV_READ).schema(all_text(places)).csv(path).select(F.array(*places).alias("row"), F.col("_metadata.file_path").alias("file")).join(headers, "file")
    by_name = rows.select("file", F.map_from_arrays("header", "row").alias("row"))
    return by_name.select(*(F.element_at("row", F.lit(c)).alias(c) for c in columns), *([F.col("file").alias(file_col)] if file_col else []))


def stream_csv_by_name(spark: SparkSession, path: str, columns: Sequence[str], file_col: str) -> DataFrame:
    """A stream of headered CSV files as text under declared column names, which each file may have in its own order.

    Only the rows' file paths go through Python, which reads every file's header once a task.
    A file with other, missing or repeated columns stops the stream. ``file_col`` has each row's file.
    """
    declared = list(columns)

    @F.pandas_udf("array<int>")
    def places(paths: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, list[int]] = {}
        for batch in paths:
            for file in batch.unique():
                if file not in known:
                    header = first_line(file)
                    if sorted(header) != sorted(declared):
                        raise HeaderMismatchError(f"{file} has the columns {header}, not {declared}")
                    known[file] = [header.index(c) for c in declared]
            yield pd.Series([known[f] for f in batch])

    by_place = [f"_{i}" for i in range(len(declared))]
    rows = spark.readStream.options(**CSV_READ).schema(all_text(by_place)).csv(path)
    rows = rows.select(F.array(*by_place).alias("row"), F.col("_metadata.file_path").alias(file_col))
    rows = rows.withColumn("place", places(file_col))
    return rows.select(*(F.get("row", F.get("place", F.lit(i))).alias(c) for i, c in enumerate(declared)), file_col)


def export_csv(df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE, compression: str = "none") -> None:
    """A headered CSV folder for outside tools, replacing any earlier export.

    Text with line breaks can't be split when it is read, so a file has ``rows_per_file`` rows at most.
    """
    df.write.mode("overwrite").options(**CSV_WRITE, maxRecordsPerFile=rows_per_file, compression=compression).csv(folder)


def read_csv_as(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a headered CSV folder back and cast each column to the given types."""
    raw = read_csv_checked(spark, folder, schema.fieldNames())
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_path(df: DataFrame, folder: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write a table addressed only by its folder (no catalog entry)."""
    df.write.mode(mode).format(fmt).save(folder)


def read_path(spark: SparkSession, folder: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    return r.load(folder)


def roundtrip(df: DataFrame, folder: str, fmt: str) -> DataFrame:
    """Write rows in a format and read them back under the original types; text formats are compressed."""
    spark = df.sparkSession
    schema = df.schema
    if fmt == "csv":
        export_csv(df, folder, compression="gzip")
        return read_csv_as(spark, folder, schema)
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"} if fmt == "json" else {}
    packed = {"compression": "gzip", "maxRecordsPerFile": ROWS_PER_FILE} if fmt == "json" else {}
    df.write.mode("overwrite").options(**opts, **packed).format(fmt).save(folder)
    back = spark.read.options(**opts).schema(schema).format(fmt).load(folder) if fmt == "json" else read_path(spark, folder, fmt)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
