"""Serve a dashboard page for user-selected places from any readings table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.jobs.kept_reports import KeptReports
from crowdgauge.jobs.levels import stored_levels
from crowdgauge.operators import charts
from crowdgauge.operators.filters import find_places_by_name
from crowdgauge.operators.logs import to_registered_readings
from crowdgauge.plans import live, statistics
from crowdgauge.sources.commits import Store
from crowdgauge.sources.store import open_table
from crowdgauge.sources.tables import read_table

Tables = dict[str, DataFrame]

# Options supported by each page, in addition to the centre and place filters.
PAGE_OPTIONS = {
    "live": ("as_of", "lookback", "weekdays"),
    "comparison": ("years", "picked_months"),
    "annual": ("years", "since", "periods"),
    "seasons": ("years",),
    "calendar": ("years",),
    "trends": ("as_of",),
}

_MEAN_REPORTS_BY_PAGE = {
    "comparison": statistics.COMPARISON_REPORTS,
    "seasons": statistics.SEASON_REPORTS,
}


@dataclass(frozen=True)
class PageRequest:
    """A page name and its options. Options that the page does not support raise `ValueError`.

    `places` are exact names, matched across all centres unless `centre_id` is set. `as_of` is the
    reference time, `lookback` is in weeks, and `picked_months` cross-filters by the `month_picks`
    table.
    """

    page: str
    places: Collection[str] | None = None
    as_of: datetime | None = None
    lookback: int | None = None
    weekdays: Collection[int] | None = None
    years: Collection[int] | None = None
    since: int | None = None
    periods: Collection[str] | None = None
    picked_months: bool | None = None
    centre_id: int | None = None

    def __post_init__(self) -> None:
        if self.page not in PAGE_OPTIONS:
            raise ValueError(
                f"page must be one of {tuple(PAGE_OPTIONS)}, not {self.page!r}"
            )
        if isinstance(self.places, str):
            raise ValueError(
                f"places must be a collection of names, not {self.places!r}"
            )
        supported = PAGE_OPTIONS[self.page]
        for name, value in asdict(self).items():
            if value is not None and name not in (
                "page",
                "places",
                "centre_id",
                *supported,
            ):
                raise ValueError(f"the {self.page} page offers no choice of {name}")
        if "as_of" in supported and self.as_of is None:
            raise ValueError(f"the {self.page} page needs as_of")

    @property
    def shows_whole_history(self) -> bool:
        return all(getattr(self, name) is None for name in PAGE_OPTIONS[self.page])

    def chosen(self, places: DataFrame) -> DataFrame | None:
        """Return the selected places, or None for all places, including unregistered ones."""
        if self.places is None and self.centre_id is None:
            return None
        return find_places_by_name(places, self.places, self.centre_id)


class PageReader:
    """Serves pages from a snapshot of a job's output directory, ignoring later commits.

    `tables_dir` contains the `places` table. Each request skips files that cannot contain its
    selected places.
    """

    def __init__(self, spark: SparkSession, store_dir: str, tables_dir: str) -> None:
        self._store = Store(spark, store_dir)
        self._tables_dir = tables_dir
        self._history = open_table(self._store)
        self._kept = (
            KeptReports(self._store) if KeptReports.are_in(self._store) else None
        )
        self._places = read_table(spark, tables_dir, "places")

    def readings(self, selected: DataFrame | None = None) -> DataFrame:
        """Return a superset of the `selected` places' readings, in a schema every page accepts.

        Partition columns are retained so that time range filters can prune weeks. Log tables
        identify places by name, so those names are looked up in `places`.
        """
        stored = self._history.of_places(selected)
        if self._kept:
            return self._kept.history.resolve(stored).drop("seq", "streamed")
        return (
            stored
            if "place_id" in stored.columns
            else to_registered_readings(stored, self._places)
        )

    def page(self, request: PageRequest) -> Tables:
        """Return a page's tables by name, from precomputed reports or else from the history."""
        selected = request.chosen(self._places)
        if request.page == "live":
            return self._live_page(request, selected)
        # Year and period filters affect outlier detection, so they require the raw readings.
        if self._kept and request.shows_whole_history:
            if tables := _get_precomputed_page(self._kept, request.page, selected):
                return tables
        return _build_statistics_page(
            self.readings(selected), self._tables_dir, request, selected
        )

    def _live_page(self, request: PageRequest, selected: DataFrame | None) -> Tables:
        places = self._places
        levels = stored_levels(self._store, self._places, selected)
        ceilings = None if levels is None else charts.ceiling_of_levels(levels)
        centre_places = (
            None
            if selected is None
            else places.join(selected, "centre_id", "left_semi")
        )
        return _live_page(
            self.readings(centre_places), places, request, selected, ceilings
        )


def serve_page(
    spark: SparkSession, store_dir: str, tables_dir: str, request: PageRequest
) -> Tables:
    """Return a page's tables from a job's current output. `tables_dir` contains `places`."""
    return PageReader(spark, store_dir, tables_dir).page(request)


def build_page_tables(
    readings: DataFrame, tables_dir: str, request: PageRequest
) -> Tables:
    """Build a page's tables by name, applying the place filter before any computation."""
    places = read_table(readings.sparkSession, tables_dir, "places")
    if request.page == "live":
        return _live_page(readings, places, request, request.chosen(places))
    return _build_statistics_page(readings, tables_dir, request, request.chosen(places))


def _live_page(
    readings: DataFrame,
    places: DataFrame,
    request: PageRequest,
    selected: DataFrame | None,
    ceilings: DataFrame | None = None,
) -> Tables:
    weeks = live.LOOKBACK_WEEKS if request.lookback is None else request.lookback
    as_of, weekdays = request.as_of, request.weekdays
    return live.build_live_page(
        readings, places, as_of, weeks, weekdays, selected, ceilings
    )


def _build_statistics_page(
    readings: DataFrame,
    tables_dir: str,
    request: PageRequest,
    selected: DataFrame | None,
) -> Tables:
    spark = readings.sparkSession
    years = request.years
    match request.page:
        case "comparison":
            picks = (
                read_table(spark, tables_dir, "month_picks")
                if request.picked_months
                else None
            )
            page = statistics.build_temporal_comparison(
                readings, years, picks, chosen=selected
            )
        case "annual":
            since, periods = request.since, request.periods
            page = statistics.build_annual_overview(
                readings, years, since, periods, chosen=selected
            )
        case "seasons":
            page = statistics.build_season_overview(readings, years, selected)
        case "calendar":
            page = statistics.calendar_overview(readings, years, selected)
        case _:
            trend = statistics.build_trends_overview(
                readings, request.as_of, chosen=selected
            )
            return {"monthly_trend": trend}
    return page.tables()


def _get_precomputed_page(
    precomputed: KeptReports, page: str, selected: DataFrame | None
) -> Tables | None:
    """Return a full-history page from precomputed reports, or None if any are missing."""
    if page == "annual":
        axes = charts.padded_peak(precomputed.levels.of_places(selected))
        return statistics.build_annual_page(precomputed.daily(selected), axes).tables()
    report_names = {tuple(groups): name for name, groups in precomputed.reports.items()}
    required = _MEAN_REPORTS_BY_PAGE.get(page)
    if not required or not set(required.values()) <= set(report_names):
        return None
    means = precomputed.means(selected)
    tables = {
        name: means[report_names[groups]].drop("n_readings")
        for name, groups in required.items()
    }
    return statistics.with_slot_matrix(tables) if page == "comparison" else tables
