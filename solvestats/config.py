"""Site parameters and the fixed vocabularies the jobs share."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteConfig:
    """Where pages come from and how the site words things.

    ``base_url`` prefixes relative profile links and builds listing URLs;
    ``site_name`` is the site's name inside signup sentences; ``page_size``
    is the number of members per listing page.
    """

    base_url: str = "https://www.exerciseur.example"
    site_name: str = "Exerciseur"
    page_size: int = 50

    @property
    def users_url(self) -> str:
        return self.base_url + "/users"


DEFAULT_SITE = SiteConfig()

# Year settings of a report: running totals extend to ``AS_OF_YEAR``; charts and
# per-member series stop at ``MAX_YEAR`` (the last complete year).
AS_OF_YEAR = 2026
MAX_YEAR = 2025

# French month names, in calendar order (January first), as they appear in
# signup sentences; matching ignores case but needs the accents.
FRENCH_MONTHS = [
    "janvier", "février", "mars", "avril", "mai", "juin",
    "juillet", "août", "septembre", "octobre", "novembre", "décembre",
]

# The eight yearly metrics, in output column order: four per-year values, each
# followed by its running total at the end of the year.
PER_YEAR_METRICS = [
    "signups_per_year",
    "points_gained_per_year",
    "exercises_completed_per_year",
    "problems_solved_per_year",
]
RUNNING_METRICS = [
    "cumulative_accounts_eoy",
    "cumulative_points_eoy",
    "cumulative_exercises_eoy",
    "cumulative_problems_eoy",
]
METRIC_COLUMNS = [m for pair in zip(PER_YEAR_METRICS, RUNNING_METRICS) for m in pair]

# Placeholder shown in side-by-side podiums where a place is empty.
EMPTY_PLACE = "—"
