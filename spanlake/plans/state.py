"""The current state (Silver) of versioned records, computed from raw versions and periods."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from spanlake import schema as S
from spanlake.operators import versions as V
from spanlake.operators.extracts import without_resent
from spanlake.operators.intervals import coverage_frame
from spanlake.session import RunSettings


@dataclass(frozen=True)
class CurrentState:
    """Silver masters (current versions), every period classified, and the two sides of it."""

    masters: DataFrame
    classified: DataFrame
    period_columns: tuple[str, ...]

    @property
    def periods(self) -> DataFrame:
        """Silver periods: valid periods of current versions, cleaned, ``layer = SILVER``."""
        return V.silver_children(self.classified, list(self.period_columns))

    @property
    def quarantine(self) -> DataFrame:
        """Every other period with raw text, flags, reason and ``layer = QUARANTINE``."""
        return V.quarantine_children(self.classified, list(self.period_columns))

    @property
    def silver_masters(self) -> DataFrame:
        return V.relabel_layer(self.masters, S.SILVER)


# Version columns that linking and reporting read. The version order starts with them, so the
# current version chosen from these columns alone agrees with the full choice on all of them.
LINK_COLUMNS = [S.ID, S.OWNER, S.ENTITY_KEY, S.VERSION_TIME]


def refine(
    versions: DataFrame, periods: DataFrame, settings: RunSettings = RunSettings(), *, link_only: bool = False
) -> CurrentState:
    """Current version per person, and every period classified against it.

    With ``link_only`` the masters carry only id, worker id, key and time, so the scan of the
    versions skips every other column (payloads included); use it when no full master row is
    written or returned.
    """
    if link_only:
        versions = versions.select(*LINK_COLUMNS)
    masters = V.latest_per_key(versions)
    classified = V.classify_children(periods, masters, settings.reporting_year, carry=LINK_COLUMNS)
    return CurrentState(masters=masters, classified=classified, period_columns=tuple(periods.columns))


def report_rows(state: CurrentState, extra: dict[str, str] | None = None) -> DataFrame:
    """Silver periods with the person key of their current version: the rows reports count.

    ``state`` comes from :func:`refine`, whose one join has brought the key along; ``extra`` adds
    other ``LINK_COLUMNS`` under new names.
    """
    return V.silver_with_parents(state.classified, state.period_columns, {S.ENTITY_KEY: S.ENTITY_KEY, **(extra or {})})


def coverage(silver_periods: DataFrame, silver_masters: DataFrame) -> DataFrame:
    """The coverage frame (person, unit, amount, month range) of stored Silver tables."""
    return coverage_frame(V.with_entity_key(silver_periods, silver_masters))


def state_coverage(state: CurrentState) -> DataFrame:
    """The coverage frame of a state made by :func:`refine`."""
    return coverage_frame(report_rows(state))


def union_extracts(first: DataFrame, later: DataFrame) -> DataFrame:
    """The first extract plus the later rows that do not repeat a first-extract row unchanged.

    Rows of the first extract keep their multiplicity; a later row identical (NULLs equal) to
    some first-extract row is not added again, while repeats inside the later extract stay.
    """
    return first.unionByName(without_resent(later.select(*first.columns), first))
