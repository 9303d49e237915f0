"""Records in one folder per match, below it by hour, in files that can be loaded as they stand.

There are no leftovers to skip: a folder's files hold exactly its current records.  To change some records, the whole contents of
their folders are staged first, as the files that they will be; then the folders are emptied and the files moved into them.  A run
that stops before the staged files are complete has changed nothing; one that stops later is finished by the next run.  Nothing but
the touched folders is rewritten, and each record of theirs is written once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import groupby
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchmood.sinks import files

#: Tasks that share the rows of one folder when it is written.
WRITERS_PER_FOLDER = 8
#: Folders that are put in place at the same time.
FOLDERS_AT_ONCE = 8
#: Most records in a compressed file, since one task reads it whole.
RECORDS_PER_COMPRESSED_FILE = 250_000
LINES = StructType([StructField("value", StringType())])
NO_HOUR = ""
EMPTIED = "_emptied"


def compressed(writer: DataFrameWriter, compression: str | None) -> DataFrameWriter:
    """The writer with a compression such as gzip; None leaves files as their format has them."""
    return writer.options(compression=compression, maxRecordsPerFile=RECORDS_PER_COMPRESSED_FILE) if compression else writer


class MatchFolders:
    """``data`` are the columns in the files, ``form`` is text or parquet; ``named`` makes a folder's name from that of a match.

    New files get the given ``compression``; files of any compression are read.
    """

    def __init__(self, spark: SparkSession, root: str, data: StructType = LINES, form: str = "text", hourly: bool = True, named: str = "{}",
                 compression: str | None = None):
        self.spark, self.root, self.data, self.form, self.hourly, self.named = spark, root.rstrip("/"), data, form, hourly, named
        self.compression = compression

    def folder(self, match: str, hour: str = NO_HOUR) -> str:
        name = f"{self.root}/{self.named.format(quote(match, safe=' '))}"
        return f"{name}/hour={quote(hour, safe=' ')}" if hour else name

    def folders(self) -> set[tuple[str, str]]:
        """Match and hour of all folders there are."""
        before, after = self.named.split("{}")
        matches = {unquote(n.removeprefix(before).removesuffix(after)) for n in files.names(self.spark, self.root) if n[0] not in "_." and n.startswith(before)}
        if not self.hourly:
            return {(m, NO_HOUR) for m in matches}
        return {(m, unquote(n.removeprefix("hour="))) for m in matches for n in files.names(self.spark, self.folder(m)) if n.startswith("hour=")}

    def read(self, folders: Iterable[tuple[str, str]] | None = None) -> DataFrame:
        """match, hour (as text) and data of all records, or of those in some folders."""
        self.finish()
        wanted = sorted(self.folders() if folders is None else self.folders() & set(folders))
        found = [self.spark.createDataFrame([], self._schema())]
        for match, own in groupby(wanted, key=lambda f: f[0]):
            found.append(self.read_folder(match, [hour for _, hour in own]).select(F.lit(match).alias("match"), "hour", *self.data.names))
        return reduce(DataFrame.unionByName, found)

    def read_folder(self, match: str, hours: list[str]) -> DataFrame:
        """hour and data of some hours of a match."""
        reader = self.spark.read.format(self.form)
        if not self.hourly:
            return reader.schema(self.data).load(self.folder(match)).withColumn("hour", F.lit(NO_HOUR))
        schema = StructType([*self.data, StructField("hour", StringType())])
        return reader.schema(schema).option("basePath", self.folder(match)).load([self.folder(match, hour) for hour in hours])

    def _schema(self) -> StructType:
        return StructType([StructField("match", StringType()), StructField("hour", StringType()), *self.data])

    def replace(self, rows: DataFrame, touched: Iterable[tuple[str, str]], gathered: bool = False) -> None:
        """Make ``rows`` (match, hour and data) the whole contents of the touched folders.

        Rows are shuffled so that few tasks write to a folder.  Those read from such folders are ``gathered`` already.
        """
        self.finish()
        touched = sorted(set(touched))
        if not touched:
            return
        if not gathered:
            rows = rows.repartition("match", "hour", F.pmod(F.xxhash64(*self.data.names), F.lit(WRITERS_PER_FOLDER)))
        self._write(rows, f"{self.root}/_staged/files")
        files.write_text(self.spark, f"{self.root}/_staged/complete", json.dumps([uuid.uuid4().hex, touched]))
        self.finish()

    def _write(self, rows: DataFrame, path: str) -> None:
        """Make ``rows`` all there is under ``path``, in folders by match and hour."""
        levels = ["match", "hour"] if self.hourly else ["match"]
        write = compressed(rows.select(*levels, *self.data.names).write, self.compression)
        write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*levels).format(self.form).save(path)

    def _staged(self) -> dict[tuple[str, str], str]:
        """Folders of staged files by match and hour."""
        def below(folder: str, level: str) -> dict[str, str]:
            return {unquote(n.removeprefix(level)): f"{folder}/{n}" for n in files.names(self.spark, folder) if n.startswith(level)}

        matches = below(f"{self.root}/_staged/files", "match=")
        if not self.hourly:
            return {(match, NO_HOUR): folder for match, folder in matches.items()}
        return {(match, hour): path for match, folder in matches.items() for hour, path in below(folder, "hour=").items()}

    def finish(self) -> None:
        """Put staged files in place, unless that is done."""
        ready = files.read_text(self.spark, f"{self.root}/_staged/complete")
        if ready is None or ready == files.read_text(self.spark, f"{self.root}/_staged/applied"):
            return
        staged = self._staged()
        nothing = self.spark.createDataFrame([], self._schema())

        def put(place: tuple[str, str]) -> None:
            folder, source = self.folder(*place), staged.get(place)
            if source is None:  # an empty file keeps the folder readable
                self.spark.createDataFrame([], self.data).write.mode("overwrite").format(self.form).save(folder)
                return
            names = files.names(self.spark, source)
            if EMPTIED not in names:  # else files of a stopped run may be in place
                if files.names(self.spark, folder):
                    self._write(nothing, folder)
                files.write_text(self.spark, f"{source}/{EMPTIED}", "")
            for name in names:
                if name[0] not in "_.":
                    files.move(self.spark, f"{source}/{name}", f"{folder}/{name}")

        with ThreadPoolExecutor(FOLDERS_AT_ONCE) as pool:
            list(pool.map(put, sorted({tuple(f) for f in json.loads(ready)[1]} | staged.keys())))
        files.write_text(self.spark, f"{self.root}/_staged/applied", ready)
