"""Build gap-filled features and supervised learning rows.

The label is the target zone's real-time price. Real-time features are lagged by one day because later values are not
available at forecast time. Weather is not lagged and gap filling uses future values, so evaluation scores are
somewhat optimistic compared with live forecasting.

Raw feeds are gap-filled, lagged and sampled directly onto the time grid without building the feature table first.
:func:`build_supervised_from_table` produces the same rows from a stored feature table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import (
    ALL_FEEDS,
    HOURLY_FEEDS,
    MARKET_KEYS,
    MARKET_TIME_KEYS,
    REALTIME_FEEDS,
    REALTIME_PREFIX,
    REALTIME_PRICES,
    WEATHER,
    Feed,
    all_features,
    check_features,
    price_features,
    target_feature,
)
from wattloom.functions.sql import (
    aggregate,
    assign,
    listed,
    literal,
    select_columns,
    quoted,
)
from wattloom.functions.times import in_years, year_start_utc, step_number
from wattloom.operators.fill import fill, linear_to_edges
from wattloom.operators.grid import Track, sample_on_grid
from wattloom.operators.quality import count_nulls
from wattloom.operators.reshape import union_by_name
from wattloom.operators.series import lag_rows, time_axis
from wattloom.operators.windows import validation_tail
from wattloom.plans.features import (
    Anchors,
    build_consolidated_table,
    read_feeds,
    get_value_columns,
)
from wattloom.plans.lines import market_clock, read_feed
from wattloom.settings import DAY, DEFAULTS, WEEK, Settings
from wattloom.sources.csv_export import read_flat_csv
from wattloom.sources.scratch import materialize, resolve_output_folder
from wattloom.sources.store import StoredTable

SPLIT_KEYS = ("market_id", "split")
BASE_COLUMNS = (*MARKET_TIME_KEYS, "split", "label")
POSITION_COLUMNS = ("position", "row_count")

# Per-feed filters for the rows that contribute to the feature table. Only these rows may be used to fill its gaps.
_IN_SPAN_PREDICATES = {
    **dict.fromkeys(REALTIME_FEEDS, "ts BETWEEN span_start AND span_end"),
    **dict.fromkeys(HOURLY_FEEDS, "ts <= span_end"),
    WEATHER: "true",
}


def load_anchors(
    spark: SparkSession, data_dir: str, features: Sequence[str], settings: Settings
) -> Anchors:
    """Load anchors for the given features and the target zone's prices, reading only the feeds and columns needed."""
    check_features(features, settings)
    required = {*features, *price_features(settings)}
    columns = {
        feed: [c for name, c in feed.features(settings).items() if name in required]
        for feed in ALL_FEEDS
    }

    def load_feed_table(feed: Feed) -> DataFrame:
        return build_consolidated_table(
            read_feed(spark, data_dir, feed, settings), feed, settings, columns[feed]
        )

    return Anchors.build(
        spark, [feed for feed in ALL_FEEDS if columns[feed]], load_feed_table, settings
    )


def _build_filled_track(rows: DataFrame, feed: Feed) -> Track:
    return Track(
        rows,
        "forward" if feed in HOURLY_FEEDS else "linear",
        leading=True,
        trailing=True,
    )


def _span_step_count_sql(settings: Settings) -> str:
    return f"(span_end - span_start) div {literal(settings.step)} + 1"


@dataclass(frozen=True)
class GapFilledAnchors:
    """Anchors plus one row per market holding its span and each feature's first non-null value in the feature table.

    The first value backfills the feature's leading gap. A feature without one stays null for the entire market.
    """

    anchors: Anchors
    firsts: DataFrame

    @classmethod
    def of(cls, anchors: Anchors) -> GapFilledAnchors:
        """Compute the first values, aggregating each feed to one row per market before pivoting to a wide table."""
        features = [
            column
            for rows in anchors.rows.values()
            for column in get_value_columns(rows)
        ]
        span_columns = anchors.spans.columns

        def get_first_values(feed: Feed, rows: DataFrame) -> DataFrame:
            columns = get_value_columns(rows)
            in_span = _IN_SPAN_PREDICATES[feed]
            first_exprs = {
                c: f"min_by({quoted(c)}, if({quoted(c)} IS NOT NULL AND _reaches, ts, NULL))"
                for c in columns
            }
            flagged = assign(
                rows.join(anchors.spans, list(MARKET_KEYS)), _reaches=in_span
            )
            per_market = aggregate(
                flagged,
                span_columns,
                _overlaps="min(ts) <= span_end AND max(ts) >= span_start",
                **first_exprs,
            )
            long_df = per_market.selectExpr(
                *span_columns,
                "_overlaps",
                f"posexplode(array({listed(columns)})) AS (feature, value)",
            )
            return assign(
                long_df,
                feature=f"feature + {features.index(columns[0])}",
                value="if(_overlaps, value, NULL)",
            )

        first_values = union_by_name(starmap(get_first_values, anchors.rows.items()))
        pivot_exprs = {
            name: f"max(value) FILTER (WHERE feature = {index})"
            for index, name in enumerate(features)
        }
        return cls(
            anchors,
            materialize(
                aggregate(first_values, span_columns, **pivot_exprs), "first-values"
            ),
        )

    @property
    def features(self) -> list[str]:
        return [
            column
            for rows in self.anchors.rows.values()
            for column in get_value_columns(rows)
        ]

    def _completed(self, feed: Feed) -> DataFrame:
        """Return the feed's anchors used in the feature table, filling nulls with each feature's first value, if any."""
        rows = self.anchors.rows[feed]
        first_exprs = {
            column: f"_firsts[{self.features.index(column)}]"
            for column in get_value_columns(rows)
        }
        # Join the same projection for every feed so that Spark can reuse the exchange.
        first_values = self.firsts.selectExpr(
            *self.anchors.spans.columns, f"array({listed(self.features)}) AS _firsts"
        )
        fill_exprs = {
            c: f"if({first} IS NULL, NULL, coalesce({quoted(c)}, {first}))"
            for c, first in first_exprs.items()
        }
        return select_columns(
            assign(
                rows.join(first_values, list(MARKET_KEYS)).filter(
                    _IN_SPAN_PREDICATES[feed]
                ),
                **fill_exprs,
            ),
            *rows.columns,
        )

    def table(self) -> DataFrame:
        """Build the gap-filled feature table, extending the first and last values to the ends of the span.

        Hourly feeds are forward-filled; all others are linearly interpolated.
        """
        tracks = [
            _build_filled_track(self._completed(feed), feed)
            for feed in self.anchors.rows
        ]
        grid = sample_on_grid(
            self.anchors.spans, tracks, MARKET_KEYS, self.anchors.settings.step
        )
        return grid.drop("span_start", "span_end")

    def supervised_rows(
        self, features: Sequence[str], lag: timedelta = DAY
    ) -> DataFrame:
        """Build unscaled rows with ``split``, ``label``, per-split ``position`` and ``row_count``, and the features."""
        settings = self.anchors.settings
        filled_by_feed = {feed: self._completed(feed) for feed in self.anchors.rows}
        labels = filled_by_feed[REALTIME_PRICES].selectExpr(
            *MARKET_TIME_KEYS, f"{quoted(target_feature(settings))} AS label"
        )
        tracks = [_build_filled_track(labels, REALTIME_PRICES)]
        for feed, rows in filled_by_feed.items():
            if columns := [
                column for column in get_value_columns(rows) if column in features
            ]:
                shifted = (
                    assign(rows, ts=f"ts + {literal(lag)}")
                    if feed in REALTIME_FEEDS
                    else rows
                )
                tracks.append(
                    _build_filled_track(
                        select_columns(shifted, *MARKET_TIME_KEYS, *columns), feed
                    )
                )
        grid = sample_on_grid(
            _compute_split_spans(self.anchors, lag), tracks, MARKET_KEYS, settings.step
        ).filter("label IS NOT NULL")
        return select_columns(
            assign(grid, position=f"(ts - span_start) div {literal(settings.step)}"),
            *BASE_COLUMNS,
            *POSITION_COLUMNS,
            *features,
        )

    def markets(self) -> DataFrame:
        """Return ``grid_rows`` and the sorted, unfillable ``null_features`` for each market that has a grid."""
        null_names_sql = ", ".join(
            f"if({quoted(name)} IS NULL, {literal(name)}, NULL)"
            for name in sorted(self.features)
        )
        grid_rows_sql = f"{_span_step_count_sql(self.anchors.settings)} AS grid_rows"
        return self.firsts.selectExpr(
            *MARKET_KEYS,
            grid_rows_sql,
            f"array_compact(array({null_names_sql})) AS null_features",
        )

    def unfilled(self) -> DataFrame:
        """Return the same report as :func:`find_all_null_features` without building the feature table."""
        return self.markets().selectExpr(
            *MARKET_KEYS,
            "grid_rows AS row_count",
            "explode(null_features) AS feature",
            "grid_rows AS nulls",
        )


def find_all_null_features(table: DataFrame) -> DataFrame:
    """Find features that are entirely null within a market and therefore cannot be filled."""
    return count_nulls(table, MARKET_KEYS, get_value_columns(table)).filter(
        "nulls = row_count"
    )


def unfilled_report_table(
    spark: SparkSession, out_dir: str, job_name: str
) -> StoredTable:
    """Return a job's report table for all-null features. Counts are taken before any rows are dropped."""
    return StoredTable(spark, f"{out_dir}/reports/unfilled_features/{job_name}")


def load_gap_filled_anchors(
    spark: SparkSession, data_dir: str, features: Sequence[str], settings: Settings
) -> GapFilledAnchors:
    return GapFilledAnchors.of(load_anchors(spark, data_dir, features, settings))


def build_filled_rows(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Build the gap-filled feature table from the raw feeds. All-null columns stay null."""
    return load_gap_filled_anchors(
        spark, data_dir, all_features(settings), settings
    ).table()


def _compute_split_spans(anchors: Anchors, lag: timedelta) -> DataFrame:
    """Compute the span and ``row_count`` of the time steps that have a lagged value, per market and split."""
    settings = anchors.settings
    year_starts = [
        year_start_utc(y, settings.time_zone)
        for y in (settings.first_year, settings.test_year, settings.years.stop)
    ]
    bounds_sql = ", ".join(
        f"'{split}', greatest(span_start + {literal(lag)}, {literal(start)}), "
        f"least(span_end, {literal(end - settings.step)})"
        for split, start, end in zip(("train", "test"), year_starts, year_starts[1:])
    )
    spans = anchors.spans.selectExpr(
        *MARKET_KEYS, f"stack(2, {bounds_sql}) AS (split, span_start, span_end)"
    )
    return assign(
        spans.filter("span_start <= span_end"), row_count=_span_step_count_sql(settings)
    )


def compute_split_sizes(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Compute ``first_ts``, ``last_ts`` and ``row_count`` per market and non-empty split without building the grid."""
    anchors = load_anchors(spark, data_dir, [], settings)
    prices = (
        anchors.rows[REALTIME_PRICES].dropna().join(anchors.spans, list(MARKET_KEYS))
    )
    labelled_markets = (
        prices.filter(_IN_SPAN_PREDICATES[REALTIME_PRICES])
        .select(*MARKET_KEYS)
        .distinct()
    )
    sizes = _compute_split_spans(anchors, DAY).join(
        labelled_markets, list(MARKET_KEYS), "left_semi"
    )
    return sizes.withColumnsRenamed({"span_start": "first_ts", "span_end": "last_ts"})


def supervised_rows(
    spark: SparkSession, data_dir: str, features: Sequence[str], settings: Settings
) -> DataFrame:
    """Build supervised rows from the raw feeds. See :meth:`GapFilledAnchors.supervised_rows`."""
    return load_gap_filled_anchors(spark, data_dir, features, settings).supervised_rows(
        features
    )


def with_split(rows: DataFrame, settings: Settings) -> DataFrame:
    """Add a train/test ``split`` column based on the local calendar year, dropping rows outside the study years."""
    test_start = literal(year_start_utc(settings.test_year, settings.time_zone))
    study_rows = rows.filter(in_years("ts", settings.years, settings.time_zone))
    return assign(study_rows, split=f"if(ts < {test_start}, 'train', 'test')")


def build_supervised_from_table(table: DataFrame, settings: Settings) -> DataFrame:
    """Fill, label, lag and split a feature table."""
    features = get_value_columns(table)
    filled = fill(table, MARKET_KEYS, features, linear_to_edges, time_axis(chunk=WEEK))
    labelled = assign(filled, label=quoted(target_feature(settings))).dropna(
        subset=["label"]
    )
    realtime_features = [
        feature for feature in features if feature.startswith(REALTIME_PREFIX)
    ]
    lagged = lag_rows(
        labelled,
        MARKET_KEYS,
        realtime_features,
        settings.day_steps,
        step_number("ts", settings.step),
    )
    return select_columns(with_split(lagged, settings), *BASE_COLUMNS, *features)


def supervised_rows_from_files(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fill, label, lag and split externally produced flat feature files at ``<folder>/<market_id>.csv``.

    Each file is parsed using its own header, and any missing features are reported as unfilled.
    """
    table = materialize(
        read_flat_csv(spark, folder, {name: name for name in all_features(settings)}),
        "features",
    )
    report_table = unfilled_report_table(
        spark, resolve_output_folder(spark, out_dir), "supervised_rows_from_files"
    )
    report_table.replace(find_all_null_features(table))
    return build_supervised_from_table(table, settings)


def filled_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill the gaps left in the feature table after alignment and add the local timestamp."""
    with_local_ts = assign(
        build_filled_rows(spark, data_dir, settings),
        local_ts=market_clock(settings).to_local("ts"),
    )
    return select_columns(
        with_local_ts, *MARKET_TIME_KEYS, "local_ts", *all_features(settings)
    )


def lagged_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build unscaled supervised rows with the current price as the label and real-time features lagged by one day."""
    return supervised_rows(spark, data_dir, all_features(settings), settings).drop(
        *POSITION_COLUMNS
    )


def complete_supervised_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return supervised rows with no missing features, for models that accept neither nulls nor imputed values.

    An all-null feature causes every row of its market to be dropped, so such markets are reported along with their
    missing features.
    """
    filled = load_gap_filled_anchors(spark, data_dir, all_features(settings), settings)
    unfilled_report_table(
        spark, resolve_output_folder(spark, out_dir), "complete_supervised_rows"
    ).replace(filled.unfilled())
    return filled.supervised_rows(filled.features).drop(*POSITION_COLUMNS).dropna()


def training_row_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each market's row counts from features to training, showing which markets are excluded and why.

    Counts are derived from each market's span and first values, so the grid is not built.
    """
    filled = load_gap_filled_anchors(spark, data_dir, all_features(settings), settings)
    count_exprs = {
        f"{split}_rows": f"sum(if(split = '{split}', row_count, 0))"
        for split in ("train", "test")
    }
    grid_stats = filled.markets().join(
        aggregate(
            _compute_split_spans(filled.anchors, DAY), MARKET_KEYS, **count_exprs
        ),
        list(MARKET_KEYS),
        "left",
    )
    all_markets = union_by_name(
        lines.select(*MARKET_KEYS)
        for lines in read_feeds(spark, data_dir, settings).values()
    ).distinct()
    market_stats = assign(
        all_markets.join(grid_stats, list(MARKET_KEYS), "left").fillna(0),
        warmup_rows=f"least(grid_rows, {settings.day_steps})",
        null_features=f"coalesce(null_features, array({', '.join(map(literal, sorted(filled.features)))}))",
    )
    is_unlabelled = (
        f"array_contains(null_features, {literal(target_feature(settings))})"
    )
    return market_stats.selectExpr(
        *MARKET_KEYS,
        "grid_rows",
        "warmup_rows",
        f"if({is_unlabelled}, grid_rows - warmup_rows, 0) AS unlabelled_rows",
        *(f"if({is_unlabelled}, 0, {column}) AS {column}" for column in count_exprs),
        "if(size(null_features) = 0, grid_rows - warmup_rows, 0) AS complete_rows",
        "null_features",
        f"""CASE WHEN grid_rows = 0 THEN 'no_grid' WHEN grid_rows = warmup_rows THEN 'too_short'
            WHEN {is_unlabelled} THEN 'no_label' WHEN size(null_features) > 0 THEN 'incomplete'
            ELSE 'complete' END AS status""",
    )


def lag_preview(
    spark: SparkSession, data_dir: str, *, rows: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview each market's first supervised rows to compare the label with the lagged price."""
    target = target_feature(settings)
    first_rows = supervised_rows(spark, data_dir, [target], settings).filter(
        f"position < {rows}"
    )
    return first_rows.selectExpr(
        "market_id",
        "bigint(row_number() OVER (PARTITION BY market_id ORDER BY ts) - 1) AS position",
        "ts",
        f"{market_clock(settings).to_local('ts')} AS local_ts",
        "label",
        f"{quoted(target)} AS lagged_price",
    ).filter(f"position < {rows}")


def validation_tail_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hold out the last 20% of each market's training rows for validation, without shuffling."""
    train_rows = supervised_rows(spark, data_dir, [], settings).filter(
        "split = 'train'"
    )
    role_sql = f"if({validation_tail(*POSITION_COLUMNS)}, 'validation', 'fit') AS role"
    return train_rows.selectExpr(*MARKET_TIME_KEYS, "position", role_sql, "label")
