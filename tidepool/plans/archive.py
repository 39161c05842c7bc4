"""Jobs over the text archive folder: statistics, duplicates, reconciliation
with the topic, reloading and compaction sizes."""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.functions import reports as R
from tidepool.functions.timefmt import hour_bucket
from tidepool.operators import offsets as O
from tidepool.plans.inputs import report_records
from tidepool.session import checkpoint_root, fresh_subdir
from tidepool.sources.archive import list_archive_files, measure_text_files, read_archive_folder, with_archive_entry
from tidepool.sources.folders import LoggedFolder
from tidepool.sources.tables import read_table
from tidepool.sources.text_files import MAX_FILE_BYTES, write_lines

ARCHIVE_TABLE = "report_archive"


def _entries(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """The lines of the archive table or, if named, of an archive folder."""
    if archive_root is None:
        return with_archive_entry(read_table(spark, tables_dir, ARCHIVE_TABLE))
    folders = _archive_folders(spark, archive_root)
    return with_archive_entry(read_archive_folder(spark, archive_root, folders) if folders else _no_lines(spark))


def archive_bucket_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: finished and hidden files and lines, last change."""
    e = _entries(spark, tables_dir)
    fin = F.col("finished")
    return e.groupBy("folder").agg(
        F.count_distinct(F.when(fin, F.col("file"))).alias("finished_files"),
        F.count_distinct(F.when(~fin, F.col("file"))).alias("hidden_files"),
        F.count_if(fin).alias("visible_lines"),
        F.count_if(~fin).alias("hidden_lines"),
        F.max(F.when(fin, F.col("modified"))).alias("last_modified"))


def archive_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines (starting with digits and a tab) stored more than once."""
    e = _entries(spark, tables_dir).where(F.col("value").rlike("\\A[0-9]+\\t"))
    per = e.groupBy("value").agg(F.count_if(F.col("finished")).alias("visible_copies"),
                                 F.count_if(~F.col("finished")).alias("hidden_copies"))
    return per.where(F.col("visible_copies") + F.col("hidden_copies") > 1)


def archive_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of finished archive files as positional fields with the report id."""
    e = _entries(spark, tables_dir).where(F.col("finished"))
    fields = R.split_fields(F.col("value"))
    return e.select("folder", "file", fields.alias("fields"),
                    R.report_id_field(F.get(fields, 0)).alias("report_id"))


def archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and bytes (one LF per line) of each folder's finished files:
    what compaction rewrites into bounded files."""
    e = _entries(spark, tables_dir).where(F.col("finished"))
    return e.groupBy("folder").agg(F.count(F.lit(1)).alias("lines"),
                                   F.sum(F.octet_length("value") + 1).cast("long").alias("bytes"))


def archive_compaction_files(spark: SparkSession, tables_dir: str, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Compact the archive into a new folder below the session's checkpoint
    folder and list the files written, each counted and measured on disk."""
    root = fresh_subdir(checkpoint_root(spark), "compacted-archive")
    write_lines(_entries(spark, tables_dir).where("finished").select("value", F.col("folder").alias("bucket")), root, max_bytes)
    folder = F.when(_written_bucket(1) != "__HIVE_DEFAULT_PARTITION__", _written_bucket(1)).otherwise("")
    return measure_text_files(spark, root).select(folder.alias("folder"), "file", "lines", "bytes")


def archive_reconcile(spark: SparkSession, tables_dir: str, group_id: str = "report-archiver",
                      topic: str = "reports.raw", archive_root: str | None = None) -> DataFrame:
    """Whether each report the stopped archiver committed is in finished files
    of the archive table or, if named, of the folder ``archive_root``.

    A cleaned line with embedded line breaks sits in the archive as several
    lines; the record counts as archived when every piece is present.
    Pieces are matched against the distinct finished lines with one
    equi-join, so no record meets the archive more than once per piece.
    """
    resume = O.resume_offsets(read_table(spark, tables_dir, "offset_commits"), group_id, topic)
    recs = O.from_resume(report_records(spark, tables_dir, ["value"]), resume, before=True)
    lines = recs.select("partition", "offset", R.clean_terminated(F.col("line")).alias("line"))
    parts = F.split(F.col("line"), "\\r\\n|\\r|\\n", -1)
    trimmed = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    pieces = lines.select("partition", "offset", F.explode_outer(trimmed).alias("piece"))
    stored = (_entries(spark, tables_dir, archive_root).where(F.col("finished"))
              .select(F.col("value").alias("piece")).distinct().withColumn("found", F.lit(True)))
    matched = pieces.join(stored, "piece", "left")
    return matched.groupBy("partition", "offset").agg(
        F.coalesce(F.bool_and(F.col("piece").isNull() | F.col("found").isNotNull()), F.lit(True)).alias("archived"))


def archive_repair(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """The archive lines that the stopped archiver committed but that no
    finished file holds, with the folder (arrival hour) that each belongs to.
    ``repair_archive`` adds them to an archive folder.

    A record's arrival is the broker's append time, or its own timestamp
    where the broker's log has none.
    """
    missing = archive_reconcile(spark, tables_dir, archive_root=archive_root).where(~F.col("archived")).select("partition", "offset")
    arrived = (read_table(spark, tables_dir, "record_arrivals").where("topic = 'reports.raw'")
               .groupBy("partition", "offset").agg(F.min("arrived_at").alias("arrived_at")))
    records = report_records(spark, tables_dir, ["value", "timestamp"])
    return (records.join(missing, ["partition", "offset"]).join(arrived, ["partition", "offset"], "left")
            .select("partition", "offset", hour_bucket(F.coalesce("arrived_at", "timestamp"), "+08:00").alias("bucket"),
                    R.clean_terminated(F.col("line")).alias("line")))


def repair_archive(spark: SparkSession, tables_dir: str, archive_root: str, max_bytes: int = MAX_FILE_BYTES) -> int:
    """Add the lines that ``archive_repair`` finds missing in the folder
    ``archive_root`` to it; returns how many reports were added.

    They go to new files in the folders of their buckets; existing files stay
    as they are.  Files are written aside and then moved one by one, so
    readers see whole files only, and a run after a crash adds just what is
    still missing.  One run at a time.
    """
    missing = archive_repair(spark, tables_dir, archive_root).select("bucket", F.col("line").alias("value")).persist()
    try:
        count = missing.count()
        if count:
            _add_lines(missing, archive_root, max_bytes)
        return count
    finally:
        missing.unpersist()


def _add_lines(lines: DataFrame, archive_root: str, max_bytes: int) -> None:
    """Put ``lines`` (value, bucket) into new files of an archive, whose
    folders are named ``<bucket>`` or ``<key>=<bucket>``."""
    home = LoggedFolder(lines.sparkSession, archive_root)
    folders = {_bucket(n): n for n in _archive_folders(lines.sparkSession, archive_root)}
    plain = any("=" not in n for n in folders.values())
    staged = f"{home.root}/_staging/repair-{uuid.uuid4().hex}"
    write_lines(lines, staged, max_bytes)
    for name in (n for n in home.names(staged) if n.startswith("bucket=")):
        folder = f"{home.root}/{folders.get(_bucket(name), _bucket(name) if plain else name)}"
        home.fs.mkdirs(home.path(folder))
        for part in home.names(f"{staged}/{name}"):
            for file in home.names(f"{staged}/{name}/{part}"):
                if not home.fs.rename(home.path(f"{staged}/{name}/{part}/{file}"), home.path(f"{folder}/{part}-{file}")):
                    raise OSError(f"can't move {file} to {folder}")


def _bucket(folder: str) -> str:
    return folder.split("=", 1)[-1]


def _bucket_of(file: Column) -> Column:
    """The bucket that names the top folder of an archive file."""
    return F.regexp_replace(F.split_part(file, F.lit("/"), F.lit(1)), "^[^=]*=", "")


def _written_bucket(level: int) -> Column:
    """The bucket of a file that Spark wrote, from the folder at ``level`` of
    its path; Spark escapes buckets in the names of folders."""
    escaped = F.regexp_replace(F.split_part("file", F.lit("/"), F.lit(level)), "^bucket=", "")
    return F.url_decode(F.regexp_replace(escaped, "\\+", "%2B"))


def _archive_folders(spark: SparkSession, archive_root: str) -> list[str]:
    return [n for n in LoggedFolder(spark, archive_root).names(archive_root) if not n.startswith((".", "_"))]


def _no_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "file string, modified timestamp, value string")


class CompactedArchive:
    """An archive and its compacted copy below ``out_root``.

    The copy's log names the folders that readers take from it, one for each
    bucket, and the tables (below ``covered``) of the archive files whose
    lines they hold.  Those tables are only ever joined with, so there may be
    any number of files.
    """

    def __init__(self, spark: SparkSession, archive_root: str, out_root: str):
        self.spark, self.archive_root, self.home = spark, archive_root, LoggedFolder(spark, out_root)
        state = self.home.state()
        self.folders, self.tables = state.get("folders", []), state.get("covered", [])

    def _covered(self) -> DataFrame:
        paths = [f"{self.home.root}/covered/{t}" for t in self.tables]
        return self.spark.read.schema("file string").parquet(*paths) if paths else self.spark.createDataFrame([], "file string")

    def new_files(self, before: str | None = None) -> DataFrame | None:
        """The finished archive files that no compaction covered yet."""
        names = [n for n in _archive_folders(self.spark, self.archive_root) if before is None or _bucket(n) < before]
        files = list_archive_files(self.spark, self.archive_root, names).where("bytes > 0").select("file") if names else None
        return files.join(self._covered(), "file", "left_anti") if names else None

    def lines_of(self, files: DataFrame) -> DataFrame:
        """The lines of some archive files.  Only folders that have one of
        them are read."""
        top = F.split_part("file", F.lit("/"), F.lit(1))
        names = [r[0] for r in files.select(top).distinct().collect()]
        return read_archive_folder(self.spark, self.archive_root, names).join(files, "file", "left_semi") if names \
            else _no_lines(self.spark)

    def compact(self, before: str | None, max_bytes: int) -> list[str]:
        files = self.new_files(before)
        if files is None:
            return []
        # Written first: what is covered must not change with new arrivals.
        table, tree = uuid.uuid4().hex, f"tree-{uuid.uuid4().hex}"
        files.write.parquet(f"{self.home.root}/covered/{table}")
        files = self.spark.read.schema("file string").parquet(f"{self.home.root}/covered/{table}")
        names = sorted(r[0] for r in files.select(F.split_part("file", F.lit("/"), F.lit(1))).distinct().collect())
        if not names:
            return []
        buckets = set(map(_bucket, names))
        old = [f for f in self.folders if unquote(_bucket(f)) in buckets]
        rows = self.lines_of(files).select("value", _bucket_of(F.col("file")).alias("bucket"))
        if old:
            rows = rows.unionByName(read_archive_folder(self.spark, self.home.root, old).select(
                "value", _written_bucket(2).alias("bucket")))
        write_lines(rows, f"{self.home.root}/{tree}", max_bytes)
        new = [f"{tree}/{n}" for n in self.home.names(f"{self.home.root}/{tree}") if n.startswith("bucket=")]
        self.home.set_state({"folders": [f for f in self.folders if f not in old] + new, "covered": [*self.tables, table]})
        return names

    def read(self) -> DataFrame:
        late = self.new_files()
        parts = [read_archive_folder(self.spark, self.home.root, self.folders)] if self.folders else []
        return reduce(DataFrame.unionByName, parts + ([self.lines_of(late)] if late is not None else []), _no_lines(self.spark))


def compact_archive(spark: SparkSession, archive_root: str, out_root: str, before: str | None = None,
                    max_bytes: int = MAX_FILE_BYTES) -> list[str]:
    """Rewrite folders of an archive into few files of at most ``max_bytes``.

    Takes each folder right below ``archive_root`` that has finished files
    which no compaction covered yet and, with ``before``, whose bucket sorts
    before it.  A folder that got more files since its last compaction is
    rewritten from its compacted lines and the new files, so it has few files
    again.  The files go to a new tree below ``out_root``; the log entry
    written last makes readers (``read_archive``) switch.  Hidden leftovers
    are not carried over, and the old files stay.  Returns the names of the
    folders.
    """
    return CompactedArchive(spark, archive_root, out_root).compact(before, max_bytes)


def read_archive(spark: SparkSession, archive_root: str, out_root: str) -> DataFrame:
    """``file, modified, value``: every line of an archive once, from the
    compacted copy where it has the line's file and from the archive itself
    elsewhere."""
    return CompactedArchive(spark, archive_root, out_root).read()
