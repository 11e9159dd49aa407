"""Scalar column expressions: points rounding, dates, names, id lists, urls.

All are built from Spark's own functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

POINTS = "decimal(18,2)"

# Allowed characters of a submitted team name: Latin letters, Russian letters
# (including Ё and ё), ASCII digits, space, underscore, hyphen and comma.
TEAM_NAME_PATTERN = r"\A[a-zA-Zа-яА-ЯёЁ0-9 _\-,]+\z"

# One or more ASCII digits, nothing else (``\z``: no trailing newline).
DIGITS_PATTERN = r"\A[0-9]+\z"

# Listing dates: day.month.year with a 1 or 2 digit day and month.
LISTING_DATE_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"

# Display titles of the fixed standings columns.  The two totals start with
# a Latin capital C, as the public table prints them.
TEAM_TITLE = "Команда"
SUM_TITLE = "Cумма"
SUM_MINUS_TITLE = "Cум(-2)"

# Label of the two season totals in the long standings.
SUM_LABEL = "_sum_"
SUM_MINUS_LABEL = "_sum_minus_2"

# The only game type result entry stores.
DEFAULT_GAME_TYPE = "ЧГК"

# Public rating API that serves players' tournament histories.
DEFAULT_API_BASE = "https://api.rating.chgk.net"

# Player and tournament links are site-relative unless a site is given.
DEFAULT_SITE = ""


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is worked out once, however often the function uses it."""
    return F.transform(F.array(value), function)[0]


def mean_points(points_sum: str | Column, tie_size: str | Column) -> Column:
    """Mean of a tie group's ladder points, rounded to hundredths, halves up.

    Exact integer arithmetic: hundredths = (200*S + n) div (2*n) for the
    non-negative sum S over n places; doubles would round 23/40 wrongly.
    """
    s, n = col(points_sum).cast("bigint"), col(tie_size).cast("bigint")
    hundredths = F.floor((F.lit(200) * s + n) / (F.lit(2) * n).cast("decimal(38,0)")).cast("bigint")
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast(POINTS)


def as_points(c: str | Column) -> Column:
    return col(c).cast(POINTS)


def date_key(c: str | Column) -> Column:
    """ISO text of a date, as used for standings labels and column names."""
    return F.date_format(col(c), "yyyy-MM-dd")


def date_title(c: str | Column) -> Column:
    """Short display title of a game date (day.month)."""
    return F.date_format(col(c), "dd.MM")


def default_game_date(submitted_on: str | Column) -> Column:
    """A submitted game is dated the day before its submission."""
    return F.date_sub(col(submitted_on), 1)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def parse_listing_date(text: str | Column) -> Column:
    """day.month.year text to a date; null when malformed or not a real day."""
    t = col(text)
    return F.when(t.rlike(LISTING_DATE_PATTERN), F.try_to_date(t, "d.M.yyyy"))


def team_name_ok(name: str | Column) -> Column:
    """True when a submitted team name passes the form's character rule."""
    return F.coalesce(col(name).rlike(TEAM_NAME_PATTERN), F.lit(False))


def split_history(text: str | Column) -> Column:
    """Comma-joined history text to a list: null stays null, '' is empty."""
    t = col(text)
    return F.when(t.isNull(), F.lit(None)).when(t == "", F.array().cast("array<string>")) \
        .otherwise(F.split(t, ",", -1))


def history_tokens(text: str | Column) -> Column:
    """Tokens of a history; null and '' hold none."""
    t = col(text)
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")).otherwise(F.split(t, ",", -1))


def join_ids(ids: str | Column, sep: str) -> Column:
    """Ordered ids joined by a separator (',' for histories, ';' for rosters)."""
    return F.array_join(col(ids), sep)


def href_id(href: str | Column) -> Column:
    """Second-to-last '/' piece of a link; null when it has no '/'."""
    h = col(href)
    return F.when(h.contains("/"), F.try_element_at(F.split(h, "/", -1), F.lit(-2)))


def history_api_url(base: str, player_id: str | Column) -> Column:
    """API path that returns a player's tournament history."""
    return F.concat(F.lit(base), F.lit("/players/"), col(player_id), F.lit("/tournaments"))


def entity_url(base: str, kind: str, entity_id: str | Column) -> Column:
    """Site link of a player or tournament page."""
    return F.concat(F.lit(base.rstrip("/")), F.lit(f"/b/{kind}/"), col(entity_id).cast("string"), F.lit("/"))
