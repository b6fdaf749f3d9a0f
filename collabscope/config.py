"""Parameters that shape the analysis.

Everything that a study of two collaborating countries hard-codes lives here as
a value that callers may replace: the country pair, the document types kept,
the year cut, the keyword periods and the broad-category flag names.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CountryPair:
    """The two countries whose joint papers are studied.

    ``*_country`` are canonical country names as produced by country
    resolution, ``*_code`` are two-letter codes used by nested work records,
    ``*_pattern`` are the lower-case substrings used to scope export records,
    and ``*_label`` are the labels given to authors and records.
    """

    first_country: str = "Switzerland"
    second_country: str = "India"
    first_code: str = "CH"
    second_code: str = "IN"
    first_pattern: str = "switzerland"
    second_pattern: str = "india"
    first_label: str = "Swiss"
    second_label: str = "India"
    both_label: str = "Both"
    none_label: str = "None"


DEFAULT_PAIR = CountryPair()

# Document types kept by the analysis besides any type containing "Article";
# matching is exact and case-sensitive, and any type containing "Retract" goes.
KEPT_DOCUMENT_TYPES = (
    "Book",
    "Book chapter",
    "Conference paper",
    "Data paper",
    "Editorial Material; Book Chapter",
    "Proceedings Paper",
    "Review",
    "Short survey",
)
ARTICLE_MARKER = "Article"
RETRACTION_MARKER = "Retract"

# Inclusive publication-year window of the merged table.
YEAR_START = 2000
YEAR_END = 2024

# Scopus text that stands for a missing abstract.
NO_ABSTRACT_MARKER = "[No abstract available]"

# Broad research categories of the area taxonomy and their flag column names.
CATEGORY_FLAGS = (
    ("Life Sciences & Biomedicine", "life_sci_biomedicine"),
    ("Social Sciences", "soc_sci"),
    ("Technology", "tech"),
    ("Physical Sciences", "phy_sci"),
    ("Arts & Humanities", "arts_hum"),
)

# WoS appends this to address text that was cut short.
TRUNCATION_MARKER = " (data truncated to fit)"

DOI_LINK_PREFIX = "https://doi.org/"
WORK_ID_PREFIX = "https://works.example.org/"

SEARCH_PAGE_SIZE = 100
DISPLAY_TRUNCATE = 100


@dataclass(frozen=True)
class KeywordPeriod:
    """A keyword-analysis period and the clean-up applied only within it."""

    label: str
    start: int
    end: int
    rewrite_humans: bool = False
    drop_words: tuple[str, ...] = ()
    cap_top: bool = False


DEFAULT_PERIODS = (
    KeywordPeriod("2000-2004", 2000, 2004),
    KeywordPeriod("2020-2024", 2020, 2024, rewrite_humans=True, drop_words=("article",), cap_top=True),
)


# Lowest token-overlap score at which the institution matcher still offers a
# guess; below it the status is "none".
GUESS_THRESHOLD = 0.5
