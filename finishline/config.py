"""Constants shared by the jobs: canonical distances, pace limits and formats."""

from __future__ import annotations

import datetime as dt

# Default day of reckoning for "last 12 months" and discovery look-back.
DEFAULT_AS_OF = dt.date(2026, 12, 31)

# Results site base URL used when building event and race URLs.
DEFAULT_BASE_URL = "https://tulemused.example.ee"

# The four canonical race distances in metres and their display labels.
CANONICAL_DISTANCES = (5000, 10000, 21100, 42195)
CANONICAL_LABELS = {5000: "5 km", 10000: "10 km", 21100: "21.1 km", 42195: "42.2 km"}

# Stated distances read as a canonical one: 21000 is a half marathon,
# 42000 and 42200 are marathons.
DISTANCE_MERGES = {21000: 21100, 42000: 42195, 42200: 42195}

# Fastest plausible pace in seconds per km, by canonical distance from which it applies.
MIN_PACE_DEFAULT = 150
MIN_PACE_FROM = ((42195, 170), (21100, 165), (10000, 155))

# A race is implausible when its median pace or 5th-percentile pace is under these (s/km).
IMPLAUSIBLE_MEDIAN_PACE = 210
IMPLAUSIBLE_P5_PACE = 150

# A best time under this share of the next time is treated as an outlier.
OUTLIER_RATIO_NUM = 7
OUTLIER_RATIO_DEN = 10

# Label fragments of races that are not standard running races:
# virtual, combined and relay races.
NONSTANDARD_LABEL_WORDS = ("virtuaal", "kombo", "teate")

# Riegel's fatigue exponent for predicted finish times.
RIEGEL_EXPONENT = 1.06

# Spurious tail rule: a rank jump beyond this or a time under this share of the slowest so far.
TAIL_RANK_JUMP = 10
TAIL_TIME_SHARE = 0.5

# Result table headers (Estonian) and the field each maps to.
HEADER_FIELDS = {
    "Koht": "rank_overall",
    "N. koht": "rank_category",
    "Nr.": "bib",
    "Nimi": "name",
    "VKL": "category",
    "Aeg": "time_raw",
}

# Rule list names in rule_lines.
NAME_MERGES = "name_merges"
EXCLUDED_RUNNERS = "excluded_runners"
EXCLUDED_EVENTS = "excluded_events"
EXCLUDED_RESULTS = "excluded_results"
EXCLUSION_LISTS = (EXCLUDED_RUNNERS, EXCLUDED_EVENTS, EXCLUDED_RESULTS)

# Listing scan limits.
LISTING_MAX_PAGE = 500
LISTING_MAX_EMPTY_RUNS = 3
RUNNING_SPORT = "Jooksmine"

# Link texts that are not race tabs on an event results page.
NON_TAB_LINK_TEXTS = ("Tulemused", "Üldinfo", "")

# Leaderboard and report sizes.
LEADERBOARD_SIZE = 50
FREQUENT_RUNNERS_SIZE = 30
FREQUENT_MIN_FINISHES = 3
POPULAR_DISTANCES_SIZE = 15
