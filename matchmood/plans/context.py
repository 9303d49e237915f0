"""Shared inputs of the named jobs: tables, reference data and models.

A ``JobContext`` reads each landed table lazily.  The small reference tables
and the fitted models are built once per version of their input files and
reused by later jobs of the same process: the cache key holds each input's
path, size and modification time, so a changed file is read again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchmood.operators.bayes import NaiveBayesModel, train_char_model, train_word_model
from matchmood.operators.enrich import ENRICH_INPUT, enrich_records
from matchmood.operators.keywords import explode_match_ids, matched_posts
from matchmood.operators.posts import distinct_posts
from matchmood.sources.reference import References, load_references
from matchmood.sources.tables import read_table, table_path

_BUILT: dict[tuple, object] = {}


def file_version(spark: SparkSession, path: str) -> tuple:
    """(length, file count, latest modification time) of a file or folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    latest = 0
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        latest = max(latest, files.next().getModificationTime())
    return summary.getLength(), summary.getFileCount(), latest


class JobContext:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def _built(self, kind: str, tables: list[str], build):
        paths = [table_path(self.tables_dir, t) for t in tables]
        key = (kind, *[(p, file_version(self.spark, p)) for p in paths])
        if key not in _BUILT:
            _BUILT[key] = build()
        return _BUILT[key]

    @property
    def posts(self) -> DataFrame:
        return self.table("posts")

    def distinct_posts(self, columns: list[str] | None = None) -> DataFrame:
        return distinct_posts(self.posts, columns)

    @cached_property
    def refs(self) -> References:
        return self._built("references", ["lexicon", "team_aliases", "matches"],
                           lambda: load_references(self.spark, self.tables_dir))

    @cached_property
    def char_model(self) -> NaiveBayesModel:
        return self._built("char-model", ["corpus_lines"], lambda: train_char_model(self.table("corpus_lines")))

    @cached_property
    def word_model(self) -> NaiveBayesModel:
        return self._built("word-model", ["corpus_lines"], lambda: train_word_model(self.table("corpus_lines")))

    def matched_posts(self, columns: list[str] | None = None) -> DataFrame:
        """Matched post ids (filtered before the shuffle) with ``match_ids``."""
        return matched_posts(self.posts, self.refs.matches, columns or [])

    def matched(self, columns: list[str] | None = None) -> DataFrame:
        """Keyword-matching posts, one row per (post, match)."""
        return explode_match_ids(self.matched_posts(columns), self.refs.matches)

    def records(self) -> DataFrame:
        """Enriched records with internal columns (match_id, teams, created_at)."""
        return enrich_records(self.matched_posts(ENRICH_INPUT), self.refs, self.char_model, keep_internal=True)
