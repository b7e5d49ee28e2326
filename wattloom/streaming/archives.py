"""Extract archives incrementally as they are downloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.sql import aggregate, assign, listed
from wattloom.operators.changes import compute_changes
from wattloom.session import spread
from wattloom.sources.archives import (
    ARCHIVE_KEYS,
    DOWNLOAD_ORDER,
    MEMBER_KEYS,
    validate_downloads,
    retire_members,
    write_members,
)
from wattloom.sources.scratch import materialize, resolve_output_folder
from wattloom.sources.store import AppendOnlyTable, KeyedTable
from wattloom.streaming.replay import DEFAULT_NUM_BATCHES, replay
from wattloom.streaming.upkeep import TableMaintainer, append_idempotently


def member_catalog(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the catalog of current archive members, each with its ``location`` under ``<out_dir>/files``."""
    return KeyedTable(spark, f"{out_dir}/archive_members", MEMBER_KEYS)


def _summarize_downloads(validated_df: DataFrame, archives: KeyedTable) -> DataFrame:
    """Return cumulative download counts and the latest readable download for each archive in a batch.

    ``is_new`` is true if that download came from this batch.
    """
    downloads_df = validated_df.selectExpr(
        *ARCHIVE_KEYS,
        "1L AS downloads",
        "bigint(fault IS NOT NULL) AS unreadable",
        "if(fault IS NULL, archive_id, NULL) AS archive_id",
        "landed_at",
        "true AS is_new",
    )
    if archives.exists():
        existing_df = assign(
            archives.read(among=validated_df.select(*ARCHIVE_KEYS)), is_new="false"
        )
        downloads_df = downloads_df.unionByName(
            existing_df.select(*downloads_df.columns)
        )
    latest_expr = f"max(struct({listed(DOWNLOAD_ORDER)}, is_new)) FILTER (WHERE archive_id IS NOT NULL)"
    summary_df = aggregate(
        downloads_df,
        ARCHIVE_KEYS,
        downloads="sum(downloads)",
        unreadable="sum(unreadable)",
        _newest=latest_expr,
    )
    return summary_df.select("*", "_newest.*").drop("_newest")


def maintain_archives(downloads: DataFrame, out_dir: str) -> TableMaintainer:
    """Maintain download counts per market and path, and extract and catalog the latest readable download.

    Members of a superseded download are removed from the catalog, then moved from ``files`` to ``retired``, where
    they are retained. Unreadable downloads are quarantined.
    """
    spark = downloads.sparkSession
    out_dir = resolve_output_folder(spark, out_dir)
    archives = KeyedTable(spark, f"{out_dir}/archives", ARCHIVE_KEYS)
    catalog = member_catalog(spark, out_dir)
    quarantine = AppendOnlyTable(spark, f"{out_dir}/quarantine/landed_archives")

    def extract_and_diff_members(
        batch_df: DataFrame, new_downloads_df: DataFrame
    ) -> DataFrame:
        members_df = write_members(
            batch_df.join(
                new_downloads_df.select("archive_id"), "archive_id", "left_semi"
            ),
            f"{out_dir}/files",
        )
        if not catalog.exists():
            return members_df
        return compute_changes(
            members_df,
            catalog.read(among=new_downloads_df.select(*ARCHIVE_KEYS)),
            MEMBER_KEYS,
        )

    def process_batch(batch_df: DataFrame, tag: str) -> DataFrame:
        batch_df = spread(batch_df, "archive_id")
        validated_df = materialize(validate_downloads(batch_df), "downloads")
        append_idempotently(
            quarantine, tag, lambda: validated_df.filter("fault IS NOT NULL")
        )
        summary_df = materialize(_summarize_downloads(validated_df, archives), "tally")
        append_idempotently(
            catalog,
            tag,
            lambda: extract_and_diff_members(batch_df, summary_df.filter("is_new")),
        )
        if archives.exists():
            superseded_df = archives.read(
                among=summary_df.filter("is_new").select(*ARCHIVE_KEYS)
            )
            retire_members(superseded_df.dropna(subset="archive_id"), out_dir)
        sizes_df = aggregate(
            catalog.read(among=summary_df.select(*ARCHIVE_KEYS)),
            ARCHIVE_KEYS,
            files="count(*)",
            total_bytes="sum(size_bytes)",
        )
        return (
            summary_df.drop("is_new")
            .join(sizes_df, list(ARCHIVE_KEYS), "left")
            .fillna({"files": 0, "total_bytes": 0})
        )

    return TableMaintainer(downloads, archives, process_batch)


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Extract archives as they land, replacing a month's files when a newer readable download arrives."""
    out_dir = resolve_output_folder(spark, out_dir)
    downloads = replay(spark, data_dir, "feed_archives", out_dir, batches)
    return maintain_archives(downloads, out_dir).catch_up().drop("landed_at")
