"""Run the preparation stages in order, each reading the stored tables of its upstream stages.

Each stage's table is tagged with a digest of its inputs and the settings. A stage whose current table has a matching
tag is skipped, so an interrupted run resumes where it stopped, and changed inputs rerun only the dependent stages.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattloom.errors import raise_on_invalid_rows
from wattloom.feeds import (
    ALL_FEEDS,
    MARKET_KEYS,
    SOURCE_ORDER,
    WEATHER,
    Feed,
    all_features,
)
from wattloom.functions.sql import aggregate, assign, literal
from wattloom.operators.reshape import union_by_name
from wattloom.plans.archives import (
    ARCHIVE_FEEDS,
    UNPACK_STAGE,
    ZONAL,
    list_expected_archives,
    archive_feed_predicate,
    unpack_and_catalog,
    parse_feed_lines,
    read_unpacked_files,
)
from wattloom.plans.consolidation import write_consolidated
from wattloom.plans.features import FEATURE_STAGE, read_feeds, store_feature_table
from wattloom.plans.supervised import (
    build_supervised_from_table,
    find_all_null_features,
    unfilled_report_table,
)
from wattloom.plans.training import (
    TRAINING_STAGE,
    TrainingSet,
    scaler_table,
    write_training_table,
)
from wattloom.plans.weather import station_file_sql, store_clean_weather
from wattloom.session import run_concurrently
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.feed_files import get_feed_layout, parse_files
from wattloom.sources.landing import FeedFolders
from wattloom.sources.scratch import materialize, resolve_output_folder, working_tables
from wattloom.sources.store import StoredTable
from wattloom.sources.tables import digest, read_table, get_table_fingerprint

log = logging.getLogger(__name__)

FEED_STAGES = tuple(feed.stage for feed in ALL_FEEDS)
STAGES = (*FEED_STAGES, FEATURE_STAGE, TRAINING_STAGE)


@dataclass(frozen=True)
class Workspace:
    """An output folder with a stored table per stage."""

    spark: SparkSession
    out_dir: str
    settings: Settings

    def table(self, stage: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.out_dir}/{stage}")

    def versions(self, *stages: str) -> list[str]:
        """Return the path of each stage's current table version, which changes whenever the stage is rerun."""
        return [self.table(stage).current()[0].path for stage in stages]

    def ensure(
        self, stage: str, inputs: object, write_stage: Callable[[str], object]
    ) -> None:
        """Call ``write_stage`` with the tag for these inputs, unless the stage's table already has that tag."""
        tag = digest(inputs, self.settings)
        if self.table(stage).is_at(tag):
            log.info("stage %s is up to date", stage)
            return
        log.info("running stage %s", stage)
        with working_tables():
            write_stage(tag)

    def consolidate(
        self, feed: Feed, lines: DataFrame, inputs: object, strict: bool = False
    ) -> None:
        def write_stage(tag: str) -> DataFrame:
            if feed == WEATHER:
                return store_clean_weather(lines, self.out_dir, self.settings, tag)
            return write_consolidated(
                lines, feed, self.out_dir, self.settings, strict=strict, tag=tag
            )

        self.ensure(feed.stage, inputs, write_stage)

    def align(self) -> None:
        def write_stage(tag: str) -> DataFrame:
            tables = {feed: self.table(feed.stage).read() for feed in ALL_FEEDS}
            return store_feature_table(
                self.spark, tables.get, self.out_dir, self.settings, tag
            )

        self.ensure(FEATURE_STAGE, self.versions(*FEED_STAGES), write_stage)

    def prepare_training(self) -> None:
        def write_stage(tag: str) -> DataFrame:
            features = self.table(FEATURE_STAGE).read()
            unfilled_report_table(self.spark, self.out_dir, TRAINING_STAGE).replace(
                find_all_null_features(features)
            )
            supervised_df = build_supervised_from_table(features, self.settings)
            scalers = scaler_table(self.spark, self.out_dir, TRAINING_STAGE)
            dataset = TrainingSet.from_rows(
                materialize(supervised_df, "supervised"),
                all_features(self.settings),
                scalers,
            )
            return write_training_table(dataset, self.out_dir, tag)

        self.ensure(TRAINING_STAGE, self.versions(FEATURE_STAGE), write_stage)


def _summarize_stages(tables: Mapping[str, DataFrame]) -> DataFrame:
    timestamps = union_by_name(
        df.selectExpr(f"{literal(stage)} AS stage", *MARKET_KEYS, "ts")
        for stage, df in tables.items()
    )
    return aggregate(
        timestamps,
        ["stage", *MARKET_KEYS],
        row_count="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stages: Sequence[str] = STAGES,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the stages from raw lines to training rows, resuming any interrupted run, and summarize each stage's output.

    An omitted stage must have been run earlier if a selected stage reads its table.
    """
    if not stages or set(stages) - set(STAGES):
        raise ValueError(f"stages must be some of {STAGES}, not {list(stages)}")
    lines = read_feeds(
        spark,
        data_dir,
        settings,
        tuple(feed for feed in ALL_FEEDS if feed.stage in stages),
    )
    workspace = Workspace(spark, resolve_output_folder(spark, out_dir), settings)

    def consolidate(feed: Feed) -> None:
        workspace.consolidate(
            feed,
            lines[feed],
            (get_table_fingerprint(spark, data_dir, feed.table), strict),
            strict,
        )

    run_concurrently(spark, *(partial(consolidate, feed) for feed in lines))
    if FEATURE_STAGE in stages:
        workspace.align()
    if TRAINING_STAGE in stages:
        workspace.prepare_training()
    return _summarize_stages(
        {stage: workspace.table(stage).read() for stage in STAGES if stage in stages}
    )


def archives_to_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the stored feature table end to end from landed ZIP archives, resuming any interrupted run."""
    downloads = read_table(spark, data_dir, "feed_archives").filter(
        archive_feed_predicate(ALL_FEEDS, settings, ZONAL)
    )
    workspace = Workspace(spark, resolve_output_folder(spark, out_dir), settings)
    fingerprint = get_table_fingerprint(spark, data_dir, "feed_archives")
    workspace.ensure(
        UNPACK_STAGE,
        fingerprint,
        lambda tag: unpack_and_catalog(downloads, workspace.out_dir, tag=tag),
    )

    def write_lines(feed: Feed, tag: str) -> None:
        catalog = (
            workspace.table(UNPACK_STAGE)
            .read()
            .filter(archive_feed_predicate([feed], settings))
        )
        quarantine_path = f"{workspace.out_dir}/quarantine/{feed.archive}_files"
        lines = parse_feed_lines(
            read_unpacked_files(catalog, feed, workspace.out_dir),
            feed,
            quarantine_path,
            settings,
        )
        file_path_expr = (
            station_file_sql("station")
            if feed == WEATHER
            else "concat(archive_path, '/', member)"
        )
        workspace.table(feed.table).replace(
            assign(lines, file_path=file_path_expr).drop("archive_path", "member"),
            tag=tag,
        )

    def read_and_consolidate(feed: Feed) -> None:
        workspace.ensure(
            feed.table, workspace.versions(UNPACK_STAGE), partial(write_lines, feed)
        )
        workspace.consolidate(
            feed, workspace.table(feed.table).read(), workspace.versions(feed.table)
        )

    run_concurrently(
        spark, *(partial(read_and_consolidate, feed) for feed in ALL_FEEDS)
    )
    workspace.align()
    return workspace.table(FEATURE_STAGE).read()


def _find_missing_month_folders(folders: FeedFolders, settings: Settings) -> DataFrame:
    """Return the months in the configured years with no files for a feed, for each market with at least one file."""
    files = union_by_name(
        assign(folders.catalog(feed), feed=literal(feed.archive)) for feed in ALL_FEEDS
    )
    existing_months = materialize(
        files.selectExpr(
            "market_id", "feed", "left(file_path, 8) AS month_key"
        ).distinct(),
        "months",
    )
    return (
        list_expected_archives(
            existing_months, ARCHIVE_FEEDS, settings.years, range(1, 13)
        )
        .drop("archive_path")
        .subtract(existing_months)
    )


@working_tables()
def feature_table_from_folders(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the stored feature table from folders of daily CSV files, laid out as described in :class:`FeedFolders`.

    Every run rescans the folders and rebuilds every table, so manually copied files are picked up. Invalid lines
    are quarantined with their file and line number. Missing or empty month folders are reported; in strict mode they
    fail the job.
    """
    folders = FeedFolders(spark, root, settings.years)
    missing_months = _find_missing_month_folders(folders, settings)
    if strict:
        raise_on_invalid_rows(missing_months, "month folders are missing")
    workspace = Workspace(spark, resolve_output_folder(spark, out_dir), settings)

    def read_and_consolidate(feed: Feed) -> None:
        lines = materialize(
            parse_files(folders.pieces(feed), get_feed_layout(feed, settings)), "lines"
        )
        invalid_lines = lines.filter("reason IS NOT NULL").select(
            *MARKET_KEYS, *SOURCE_ORDER, "reason", "line"
        )
        workspace.table(f"quarantine/{feed.archive}_files").replace(invalid_lines)
        workspace.consolidate(
            feed, lines.filter("reason IS NULL").drop("reason", "line"), inputs=uuid4()
        )

    write_report = partial(
        workspace.table("reports/missing_month_folders").replace, missing_months
    )
    run_concurrently(
        spark,
        write_report,
        *(partial(read_and_consolidate, feed) for feed in ALL_FEEDS),
    )
    workspace.align()
    return workspace.table(FEATURE_STAGE).read()
