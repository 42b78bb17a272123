"""Column expressions over passenger text fields: titles, codes and tickets.

All are built-in Spark expressions, so they run inside whole-stage code
generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title is the first run of ASCII letters preceded by a space and followed by a period.
TITLE_PATTERN = r" ([A-Za-z]+)\."

# Title regrouping used by the ordinal features and the survival-by-title table.
RARE_TITLES = ["Lady", "Countess", "Capt", "Col", "Don", "Dr", "Major", "Rev", "Sir",
               "Jonkheer", "Dona"]
MISS_ALIASES = ["Mlle", "Ms"]
MRS_ALIASES = ["Mme"]
TITLE_GROUPS = (dict.fromkeys(RARE_TITLES, "Rare") | dict.fromkeys(MISS_ALIASES, "Miss")
                | dict.fromkeys(MRS_ALIASES, "Mrs"))

# Ordinal codes of the regrouped titles; anything else (or no title) is 0.
TITLE_CODES = {"Mr": 1, "Miss": 2, "Mrs": 3, "Master": 4, "Rare": 5}

# Five-group titles of the eighteen-feature table (taken between comma and period).
FIVE_GROUP_MISS = ["Mlle"]
FIVE_GROUP_MRS = ["Mme", "Lady", "Ms"]
FIVE_GROUP_KEEP = ["Master", "Miss", "Mr", "Mrs"]

# Ticket initials merged into group '4'.
RARE_TICKET_INITIALS = ["A", "W", "F", "L", "5", "6", "7", "8", "9"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_title(name: str | Column) -> Column:
    """First title in the name, or null when there is none."""
    return F.nullif(F.regexp_extract(_col(name), TITLE_PATTERN, 1), F.lit(""))


def _looked_up(value: Column, table: dict) -> Column:
    """``table[value]`` or null. Unlike a chain of comparisons, it works out ``value`` once."""
    return F.create_map(*[F.lit(x) for pair in table.items() for x in pair])[value]


def normalise_title(title: str | Column) -> Column:
    """Rare titles to 'Rare', Mlle and Ms to 'Miss', Mme to 'Mrs'; others unchanged."""
    t = _col(title)
    return F.coalesce(_looked_up(t, TITLE_GROUPS), t)


def title_code(title: str | Column) -> Column:
    """Ordinal code of a regrouped title; 0 for anything else or null."""
    return F.coalesce(_looked_up(_col(title), TITLE_CODES), F.lit(0))


def name_code(name: str | Column) -> Column:
    """Ordinal code of the regrouped title in a name; 0 for anything else or null."""
    codes = {title: TITLE_CODES[group] for title, group in TITLE_GROUPS.items()}
    return F.coalesce(_looked_up(F.regexp_extract(_col(name), TITLE_PATTERN, 1), TITLE_CODES | codes), F.lit(0))


def title_between(name: str | Column) -> Column:
    """Text after the first comma up to the next period, trimmed; null without a comma."""
    n = _col(name)
    pos = F.instr(n, ",")
    tail = F.when(pos > 0, n.substr(pos + 1, F.length(n)))
    return F.trim(F.substring_index(tail, ".", 1))


def five_group_title(raw_title: str | Column) -> Column:
    t = _col(raw_title)
    mapped = (F.when(t.isin(FIVE_GROUP_MISS), F.lit("Miss"))
              .when(t.isin(FIVE_GROUP_MRS), F.lit("Mrs"))
              .otherwise(t))
    return F.when(mapped.isin(FIVE_GROUP_KEEP), mapped).otherwise(F.lit("Others"))


def norm_sex(sex: str | Column) -> Column:
    return F.lower(F.trim(_col(sex)))


def norm_port(port: str | Column) -> Column:
    return F.upper(F.trim(_col(port)))


def ticket_initial(ticket: str | Column) -> Column:
    """First character of the trimmed ticket; null when that is empty."""
    t = F.trim(_col(ticket))
    return F.when(F.length(t) > 0, t.substr(1, 1))


def ticket_group(initial: str | Column) -> Column:
    i = _col(initial)
    return F.when(i.isin(RARE_TICKET_INITIALS), F.lit("4")).otherwise(i)
