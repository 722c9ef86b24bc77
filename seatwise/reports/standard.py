"""Reports persisted as warehouse tables: eleven on seats, and six on provinces and their universities."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from seatwise.operators.ranking import largest_first, smallest_first
from seatwise.reports import provinces, seats
from seatwise.schemas import LIBERAL_ARTS, SCIENCE

_ORIGIN_GRAIN = _TRACK = ("city", "subject")
_MAJOR_GRAIN = ("major_code", "profess")
_UNIVERSITY_GRAIN = ("uniname",)


@dataclass(frozen=True)
class Report:
    """Definition of a persisted report.

    `grain` lists the fact columns the report reads besides `seats`, so it can run on data pre-aggregated to that
    grain. A report with an empty grain takes no plans. `lists` names the lookup tables passed as the remaining
    arguments to `define`. `order` gives the sort order for rankings. `define_on_sums` returns the same rows as
    `define`, but is cheaper when the plans are pre-aggregated to the report's grain.
    """

    name: str
    comment: str
    grain: tuple[str, ...]
    define: Callable[..., DataFrame]
    lists: tuple[str, ...] = ()
    order: Callable[[], list[Column]] | None = None
    define_on_sums: Callable[..., DataFrame] | None = None

    def compute(
        self,
        plans: DataFrame | None,
        tables: Mapping[str, DataFrame],
        summed: bool = False,
    ) -> DataFrame:
        """Build the report DataFrame. Set `summed` if `plans` is pre-aggregated to the report's grain."""
        build_report = (
            self.define_on_sums if summed and self.define_on_sums else self.define
        )
        lookups = [tables[name] for name in self.lists]
        return build_report(plans, *lookups) if self.grain else build_report(*lookups)


SEATS_BY_ORIGIN = Report(
    "seats_by_origin",
    "Seats per province of origin",
    _ORIGIN_GRAIN,
    seats.seats_by_origin,
)
CANONICAL_MAJOR_NAMES = Report(
    "canonical_major_names",
    "One display name per major code",
    _MAJOR_GRAIN,
    seats.canonical_major_names,
)
TOP_MAJORS = Report(
    "top_majors",
    "The ten majors with the most seats",
    _MAJOR_GRAIN,
    seats.top_majors,
    order=partial(largest_first, "profess_cnt", "m_code"),
    define_on_sums=partial(seats.top_majors, summed=True),
)
BOTTOM_MAJORS = Report(
    "bottom_majors",
    "The ten majors with the fewest seats",
    _MAJOR_GRAIN,
    seats.bottom_majors,
    order=partial(smallest_first, "profess_cnt", "m_code"),
    define_on_sums=partial(seats.bottom_majors, summed=True),
)
SEATS_BY_PROVINCE = Report(
    "seats_by_province",
    "Seats of every listed region",
    _ORIGIN_GRAIN,
    seats.seats_by_province,
    ("province_name",),
)
TOP_UNIVERSITIES = Report(
    "top_universities",
    "The ten universities with the most seats",
    _UNIVERSITY_GRAIN,
    seats.top_universities,
    order=partial(largest_first, "plan_sum", "uniname"),
)
LIBERAL_ARTS_SEATS = Report(
    "liberal_arts_seats",
    "Seats of the liberal-arts track",
    _TRACK,
    partial(seats.track_seats, track=LIBERAL_ARTS, name="la_sum"),
)
SCIENCE_SEATS = Report(
    "science_seats",
    "Seats of the science track",
    _TRACK,
    partial(seats.track_seats, track=SCIENCE, name="s_sum"),
)
NATIONAL_TOTAL = Report(
    "national_total", "All planned seats", _TRACK, seats.national_total
)
SHARE_985 = Report(
    "share_985",
    "Seats and national share of each 985 university",
    _UNIVERSITY_GRAIN,
    seats.cohort_share,
    ("name_985",),
)
SHARE_211 = Report(
    "share_211",
    "Seats and national share of each 211 university",
    _UNIVERSITY_GRAIN,
    seats.cohort_share,
    ("name_211",),
)

ALL_REPORTS = (
    SEATS_BY_ORIGIN,
    CANONICAL_MAJOR_NAMES,
    TOP_MAJORS,
    BOTTOM_MAJORS,
    SEATS_BY_PROVINCE,
    TOP_UNIVERSITIES,
    LIBERAL_ARTS_SEATS,
    SCIENCE_SEATS,
    NATIONAL_TOTAL,
    SHARE_985,
    SHARE_211,
)


def province_reports(
    university: str | None = None, discipline: str | None = None
) -> tuple[Report, ...]:
    """Return report definitions for universities per province, seats per candidate and first-class disciplines."""

    def make_count_report(name: str, category: str, table: str) -> Report:
        comment = f"The number of {category} universities in each province"
        return Report(name, comment, (), provinces.universities_per_province, (table,))

    return (
        make_count_report("province_985_counts", "985", "province_985"),
        make_count_report("province_211_counts", "211", "province_211"),
        make_count_report("province_first_class_counts", "first-class", "first_class"),
        Report(
            "first_class_disciplines",
            f"First-class disciplines for university {university or '(none)'} or discipline {discipline or '(none)'}",
            (),
            partial(
                provinces.find_disciplines, university=university, discipline=discipline
            ),
            ("first_class",),
        ),
        make_count_report("universities_by_province", "registered", "universities"),
        Report(
            "admission_ratio",
            "Seats per exam candidate",
            _ORIGIN_GRAIN,
            provinces.admission_ratio,
            ("exam_candidates",),
        ),
    )


def get_required_lookups(reports: Iterable[Report]) -> tuple[str, ...]:
    """Return the distinct names of the lookup tables required by `reports`."""
    return tuple(dict.fromkeys(name for report in reports for name in report.lists))


# Lookup tables required by the seat reports.
REPORT_LOOKUPS = get_required_lookups(ALL_REPORTS)
