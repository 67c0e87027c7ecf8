"""Host log folders as text: labels, reading folders of log files, writing one folder per host."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.text import host_label

# Order of lines inside a host's output folder.
LINE_ORDER = ("source_id", "file_name", "line_no", "line_id")
# Plain files above this size are split over several tasks.
LARGE_FILE = 64 << 20
# Bytes of a file that a task reads at a time, and lines of small files that it hands on together.
CHUNK_BYTES = 4 << 20
BATCH_LINES = 10_000


def host_labels(sources: DataFrame) -> DataFrame:
    """``source_id, source_path, host, n_folders, has_comma`` per registered folder.

    ``n_folders`` counts the folders sharing the label (a live folder and its backup are one
    host); ``has_comma`` flags labels with a comma, which a comma-joined host list would split.
    """
    labelled = sources.select("source_id", "source_path", host_label("source_path").alias("host"))
    per_host = labelled.groupBy("host").agg(F.count("*").alias("n_folders"))
    return (labelled.join(per_host, "host")
            .select("source_id", "source_path", "host", "n_folders",
                    F.col("host").contains(",").alias("has_comma")))


def read_logs(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False,
              line_end: str | None = "\n") -> DataFrame:
    """One row per text line of the given files, folders or globs: ``line, file_path, ...``.

    Blank lines are rows. By default only LF ends a line, so a CR at the end of a line stays in its
    text; with ``line_end=None`` a line ends at LF, CR or CRLF.
    Gzip files are read transparently; files starting with '_' or '.' are skipped by Spark.
    ``file_block_start`` and ``row_in_block`` together give the line's position in its file.
    """
    reader = spark.read if line_end is None else spark.read.option("lineSep", line_end)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(paths if isinstance(paths, str) else list(paths))
    return df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("file_block_start"),
        F.monotonically_increasing_id().alias("row_in_block"))


def default_host(path: str) -> str:
    """Host label of a path as given: its last non-empty component."""
    parts = [p for p in path.rstrip("/").split("/") if p]
    if not parts:
        raise ValueError(f"cannot derive a host label from {path!r}")
    return parts[-1]


def read_host_logs(spark: SparkSession, sources: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """``host, line, file_name, ...`` for several hosts, one scan per source.

    ``sources`` maps host labels to paths, or lists paths whose last component names the host.
    Two paths with the same default label are refused rather than silently merged.
    """
    if isinstance(sources, Mapping):
        items = list(sources.items())
    else:
        items = [(default_host(p), p) for p in sources]
        labels = [h for h, _ in items]
        dupes = {h for h in labels if labels.count(h) > 1}
        if dupes:
            raise ValueError(f"paths share host labels {sorted(dupes)}; pass a mapping instead")
    frames = [read_logs(spark, path).withColumn("host", F.lit(host)) for host, path in items]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_log_tree(spark: SparkSession, root: str, line_end: str | None = "\n") -> DataFrame:
    """``host, line, file_name, ...`` for every host folder below ``root``, in one scan.

    Expects ``<root>/<host>/<files>``; the host is the name of the folder holding each file, as
    it appears in the file's URI (characters a URI must escape, such as spaces, stay escaped).
    One scan over the whole tree replaces a union of one scan per host, which matters once there
    are thousands of hosts.
    """
    df = read_logs(spark, root.rstrip("/") + "/*", line_end=line_end)
    parent = F.substring_index(F.substring_index(F.col("file_path"), "/", -2), "/", 1)
    return df.withColumn("host", parent)


def _split_lines(file: pa.NativeFile, line_end: str | None) -> Iterator[list[bytes]]:
    """The lines of a file, some at a time; with ``line_end=None`` they end at LF, CR or CRLF."""
    end, rest = (line_end or "\n").encode(), b""
    while chunk := file.read(CHUNK_BYTES):
        data, held = rest + chunk, b""
        if line_end is None:
            # An LF that belongs to a CR at the end may follow in the next chunk.
            held = b"\r" if data.endswith(b"\r") else b""
            data = data.removesuffix(b"\r").replace(b"\r\n", b"\n").replace(b"\r", b"\n")
        *lines, rest = data.split(end)
        rest += held
        yield lines
    if rest:
        yield [rest.removesuffix(b"\r") if line_end is None else rest]


def _folder_files(root: str):
    """A function for ``mapInArrow`` that lists the log files of folders named by their ``source_id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(root)
        for batch in batches:
            found = [(source, host, file.base_name, file.size)
                     for source, host in zip(batch.column("source_id").to_pylist(), batch.column("host").to_pylist())
                     for file in store.get_file_info(fs.FileSelector(f"{path}/{source}", allow_not_found=True))
                     if file.is_file and not file.base_name.startswith(("_", "."))]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("source_id", "host", "file_name", "size"), file)) for file in found],
                pa.schema([("source_id", pa.int64()), ("host", pa.string()), ("file_name", pa.string()),
                           ("size", pa.int64())]))

    return run


def _file_lines(root: str, line_end: str | None):
    """A function for ``mapInArrow`` that reads the listed files, compressed ones too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(root)
        labels, counts, waiting = [], [], []

        def ready() -> pa.RecordBatch:
            rows = pa.array([i for i, n in enumerate(counts) for _ in range(n)], pa.int64())
            columns = [pa.array(values, kind).take(rows)
                       for values, kind in zip(zip(*labels), (pa.int64(), pa.string(), pa.string()))]
            return pa.RecordBatch.from_arrays([*columns, pa.array(waiting, pa.binary())],
                                              ["source_id", "host", "file_name", "line"])

        for batch in batches:
            for source, host, name in zip(*(batch.column(i).to_pylist() for i in range(3))):
                with store.open_input_stream(f"{path}/{source}/{name}") as file:
                    for lines in _split_lines(file, line_end):
                        labels.append((source, host, name))
                        counts.append(len(lines))
                        waiting += lines
                        if len(waiting) >= BATCH_LINES:
                            yield ready()
                            labels, counts, waiting = [], [], []
        if waiting:
            yield ready()

    return run


def _arrow_opens(root: str) -> bool:
    from pyarrow import fs

    try:
        fs.FileSystem.from_uri(root)
    except (pa.ArrowException, OSError):
        return False
    return True


def read_source_folders(spark: SparkSession, root: str, sources: DataFrame,
                        line_end: str | None = None) -> DataFrame:
    """``source_id, host, file_name, line`` for the folders ``<root>/<source_id>``.

    ``sources`` registers the folders (``source_id, source_path``); the last component of the
    registered path names the host. Folders that are not registered are left out.

    Log files can be small and very many. The tasks therefore list the folders and read the files
    themselves. Spark's own reader takes large plain files, which it splits, and stores that only it can open.
    """
    hosts = sources.select("source_id", host_label("source_path").alias("host"))

    def by_spark(lines: DataFrame) -> DataFrame:
        folder = F.substring_index(F.substring_index("file_path", "/", -2), "/", 1)
        return (lines.select(folder.try_cast("bigint").alias("source_id"), "file_name", "line")
                .join(hosts, "source_id").select("source_id", "host", "file_name", "line"))

    if not _arrow_opens(root):
        return by_spark(read_logs(spark, root.rstrip("/") + "/*", line_end=line_end))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = hosts.repartition(tasks).mapInArrow(
        _folder_files(root), "source_id bigint, host string, file_name string, size bigint").persist()
    is_large = (F.col("size") > LARGE_FILE) & ~F.col("file_name").rlike(r"\.(gz|bz2|zst|lz4)$")
    large = [f"{root.rstrip('/')}/{row.source_id}/{row.file_name}" for row in files.where(is_large).collect()]
    small = (files.where(~is_large).repartition(tasks)
             .mapInArrow(_file_lines(root, line_end), "source_id bigint, host string, file_name string, line binary")
             .withColumn("line", F.col("line").cast("string")))
    return small.unionByName(by_spark(read_logs(spark, large, line_end=line_end))) if large else small


def write_host_logs(lines: DataFrame, path: str, order: Sequence[str] = LINE_ORDER,
                    num_partitions: int | None = None, drop_copies: bool = False) -> None:
    """Write ``host, line`` rows as text, one folder ``host=<label>`` per host, in ``order``.

    Rows are range-partitioned on (host, order) and sorted inside each task, so every output
    file holds a contiguous run of one host's lines and file names follow that run's position.
    Dynamic partition overwrite replaces the folders of the hosts being written and leaves the
    folders of other hosts as they were. With ``drop_copies`` rows repeating the whole sort key
    are written once; they share a range, so this needs no further shuffle.
    """
    keys = ["host", *order]
    ranged = lines.repartitionByRange(*([num_partitions] if num_partitions else []), *keys)
    if drop_copies:
        ranged = ranged.dropDuplicates(keys)
    ordered = ranged.sortWithinPartitions(*keys)
    (ordered.select("host", "line").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("lineSep", "\n")
     .partitionBy("host").text(path))


def read_host_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by :func:`write_host_logs`: ``host, position, line``.

    ``position`` numbers each host's lines from 1 in file order. A block of a file is read by one task,
    in order, so a line's place in its block is its distance from the block's first row. Only the small
    table of blocks is sorted, and the lines stay where they were read.
    """
    raw = (spark.read.schema("value string, host string").option("lineSep", "\n")
           .option("basePath", path).text(path)
           .select("host", F.col("value").alias("line"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("row")))
    chunk = ["host", "file_name", "block"]
    before = Window.partitionBy("host").orderBy("file_name", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = raw.groupBy(*chunk).agg(F.count("*").alias("n"), F.min("row").alias("first")).select(
        *chunk, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return raw.join(blocks, chunk).select(
        "host", "file_name", "block", "line", (F.col("row") + F.col("shift")).cast("bigint").alias("position"))
