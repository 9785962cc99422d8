"""Versioned Parquet tables with retry-safe appends, upserts and overwrites.

A commit writes its tables to new directories and then creates an empty marker file. Readers see
only committed directories, so a commit that fails partway has no effect. Files are never
overwritten or deleted. A store supports a single writer at a time.

A table with ``cluster_by`` is sorted by that key, so a batch can skip data outside the key ranges it needs.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsieve.sources.filesystem import exists, list_names_descending, touch
from starsieve.sources.key_ranges import (
    SMALL_READ_OPTIONS,
    KeyRanges,
    get_file_key_ranges,
    write_sorted,
)

# Number of commits in one tier that are compacted into a single commit of the next tier.
COMMITS_PER_TIER = 10


class Table(NamedTuple):
    """Definition of a table in a store. If ``keys`` is set, writes are upserts on those columns.

    ``cluster_by`` names a non-null long column, which must have the same value for all rows with the same keys.
    """

    schema: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    cluster_by: str | None = None

    @property
    def is_compacted(self) -> bool:
        return bool(self.keys or self.cluster_by)

    @property
    def stored_schema(self) -> str:
        return f"{self.schema}, version long"


class _Commit(NamedTuple):
    version: int
    # A "base" is a full snapshot of the tables, and a "delta" adds to the preceding commits. A "merged"
    # commit supersedes versions ``since`` through ``version``, for compacted tables only.
    kind: str
    attempt: str
    since: int

    @classmethod
    def parse(cls, name: str) -> "_Commit":
        version, kind, attempt, *since = name.split("-")
        return cls(
            int(version),
            kind,
            attempt,
            int(version) if kind == "delta" else int(*since),
        )

    @property
    def name(self) -> str:
        since_suffix = f"-{self.since}" if self.kind == "merged" and self.since else ""
        return f"{self.version:010d}-{self.kind}-{self.attempt}{since_suffix}"


class Store:
    """A group of tables under one directory that are committed atomically as numbered versions."""

    def __init__(self, spark: SparkSession, path: str, tables: Mapping[str, Table]):
        self.spark = spark
        self.path = path
        self.tables = tables

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if the store is empty."""
        return next((commit.version for commit in self._commits_last_first()), -1)

    def commit(
        self, table_dfs: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        """Append or upsert rows as a new version, by default the next. Already committed versions are skipped."""
        latest_version = self.version
        if version is None or version > latest_version:
            self._write_new(
                table_dfs, latest_version + 1 if version is None else version, "delta"
            )

    def replace(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Replace the full contents of the tables in a single new version."""
        self._write_new(table_dfs, self.version + 1, "base")

    def compact(self, since: int = 0) -> None:
        """Merge the versions from ``since`` onward into a single sorted run, dropping superseded rows."""
        table_names = [
            name for name, table in self.tables.items() if table.is_compacted
        ]
        commits = [
            commit
            for commit in self._live_commits(is_compacted=True)
            if commit.version >= since
        ]
        if table_names and len(commits) > 1:
            table_dfs = {name: self._read(name, commits) for name in table_names}
            self._write(table_dfs, commits[0].version, "merged", commits[-1].since)

    def compact_in_tiers(self, commits_per_tier: int = COMMITS_PER_TIER) -> None:
        """Run tiered compaction: by default, the last 10 versions at every 10th, 100 at every 100th, and so on.

        Call this after each commit. It keeps read and write amplification logarithmic in the number of versions.
        """
        n_versions, tier_size = self.version + 1, 1
        while n_versions and n_versions % (tier_size * commits_per_tier) == 0:
            tier_size *= commits_per_tier
        if tier_size > 1:
            self.compact(n_versions - tier_size)

    def read(
        self,
        name: str,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        touching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows of a table, each with the ``version`` that wrote it.

        ``touching`` is a single-column DataFrame of ``cluster_by`` values to look up. All matching rows are
        returned. Most other rows are skipped during the scan, but some may be included.

        ``prefilter`` is applied before deduplicating by version, so the rows it drops are not shuffled.
        It must keep or drop all rows of a key together. Filtering on a partition column enables partition pruning.
        """
        commits = self._live_commits(self.tables[name].is_compacted)
        return self._read(
            name,
            commits,
            prefilter,
            KeyRanges.of(touching) if commits and touching is not None else None,
        )

    def _read(
        self,
        name: str,
        commits: list[_Commit],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        ranges: KeyRanges | None = None,
    ) -> DataFrame:
        table = self.tables[name]
        indexed_commits = [
            commit
            for commit in commits
            if ranges and exists(self.spark, self._folder(f"files/{name}", commit))
        ]
        paths = [
            self._folder(name, commit)
            for commit in commits
            if commit not in indexed_commits
        ]
        paths += (
            self._files_within(name, indexed_commits, ranges) if indexed_commits else []
        )
        if not paths:
            return self.spark.createDataFrame([], table.stored_schema).limit(0)
        schema = StructType.fromDDL(table.stored_schema)
        reader = (
            self.spark.read.options(**SMALL_READ_OPTIONS) if ranges else self.spark.read
        )
        df = reader.load(
            paths, "parquet", schema, basePath=f"{self.path}/{name}"
        ).select(*schema.names)
        if ranges:
            df = df.filter(ranges.filter(table.cluster_by))
        if indexed_commits and table.keys:
            # Rows outside the ranges may be stale, since their latest version could be in a pruned file.
            df = df.filter(ranges.overlaps(table.cluster_by, table.cluster_by))
        if prefilter:
            df = prefilter(df)
        if not table.keys or len(commits) == 1:
            return df
        version_rank = F.row_number().over(
            Window.partitionBy(*table.keys).orderBy(F.desc("version"))
        )
        return (
            df.withColumn("_recency", version_rank)
            .filter("_recency = 1")
            .drop("_recency")
        )

    def _files_within(
        self, name: str, commits: list[_Commit], ranges: KeyRanges
    ) -> list[str]:
        index_paths = [self._folder(f"files/{name}", commit) for commit in commits]
        schema = "file string, lowest long, highest long, commit string"
        file_index = self.spark.read.load(
            index_paths, "parquet", schema, basePath=f"{self.path}/files/{name}"
        )
        matching_files = file_index.filter(ranges.overlaps("lowest", "highest")).select(
            "commit", "file"
        )
        return [
            f"{self.path}/{name}/commit={commit}/{file}"
            for commit, file in matching_files.collect()
        ]

    def _write_new(
        self, table_dfs: Mapping[str, DataFrame], version: int, kind: str
    ) -> None:
        versioned_dfs = {
            name: table_dfs[name].withColumn("version", F.lit(version))
            for name in self.tables
        }
        self._write(
            versioned_dfs, version, kind, since=version if kind == "delta" else 0
        )

    def _write(
        self, table_dfs: Mapping[str, DataFrame], version: int, kind: str, since: int
    ) -> None:
        commit = _Commit(version, kind, uuid.uuid4().hex, since)
        for name, df in table_dfs.items():
            table = self.tables[name]
            commit_dir = self._folder(name, commit)
            df = df.to(StructType.fromDDL(table.stored_schema))
            if table.cluster_by:
                write_sorted(df, commit_dir, table.cluster_by)
                written_df = self.spark.read.schema(df.schema).parquet(commit_dir)
                if len(written_df.inputFiles()) > 1:
                    get_file_key_ranges(written_df, table.cluster_by).write.parquet(
                        self._folder(f"files/{name}", commit)
                    )
            elif table.partition_by:
                # Rebalancing avoids many small files per partition and still splits skewed partitions across tasks.
                df.hint("rebalance", *table.partition_by).write.partitionBy(
                    *table.partition_by
                ).parquet(commit_dir)
            else:
                df.write.parquet(commit_dir)
        touch(self.spark, f"{self.path}/commits/{commit.name}")

    def _folder(self, name: str, commit: _Commit) -> str:
        return f"{self.path}/{name}/commit={commit.name}"

    def _live_commits(self, is_compacted: bool) -> list[_Commit]:
        """Return the commits that together cover each version exactly once, newest first."""
        live_commits = []
        for commit in self._commits_last_first():
            if (is_compacted or commit.kind != "merged") and (
                not live_commits or commit.version < live_commits[-1].since
            ):
                live_commits.append(commit)
                if commit.since == 0:
                    break
        return live_commits

    def _commits_last_first(self) -> Iterator[_Commit]:
        return map(
            _Commit.parse, list_names_descending(self.spark, f"{self.path}/commits")
        )
