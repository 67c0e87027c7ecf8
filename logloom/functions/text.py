"""Column expressions over raw syslog text.

Every function here returns a ``Column`` built only from Spark's built-in functions, so the
expressions stay inside whole-stage code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Marker of a login-session start as systemd writes it; the trailing space is part of it.
SESSION_MARKER = "systemd: Starting Session "
# The same marker compared against lower-cased text.
SESSION_MARKER_LOWER = "systemd: starting session "
# The user name of a session start: the non-space run after the final "of user ",
# without one final period, before trailing white space. Case-insensitive "of user".
SESSION_USER_PATTERN = r"(?i)of user (\S+?)\.?\s*$"
# Text whose lower-cased form contains this is an error line.
ERROR_WORD = "error"
# Syslog prefix: English three-letter month, space-padded day, HH:MM:SS.
SYSLOG_TIME_PATTERN = (
    r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"( [1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])")
# Month abbreviations in calendar order; the position of a month in this text gives its number.
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
# Syslog lines carry no year; the logs all belong to this one.
LOG_YEAR = 2026
# Python's str.strip() white space: space, tab, LF, CR, vertical tab, form feed.
_STRIP_CHARS = " \t\n\r\x0b\x0c"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_label(path: ColumnOrName) -> Column:
    """Host of a log folder: the last non-empty '/'-separated component of its path.

    Trailing slashes are removed first; the label keeps its text exactly (commas included).
    """
    trimmed = F.regexp_replace(_col(path), "/+$", "")
    return F.substring_index(trimmed, "/", -1)


def contains_all(text: ColumnOrName, literals: list[str], case_sensitive: bool = False) -> Column:
    """True when ``text`` contains every literal as a plain substring (an empty list is true)."""
    t = _col(text) if case_sensitive else F.lower(_col(text))
    cond = F.lit(True)
    for lit in literals:
        cond = cond & t.contains(lit if case_sensitive else lit.lower())
    return cond


def is_session_start(line: ColumnOrName, case_sensitive: bool = False) -> Column:
    """A line carrying the systemd session-start marker.

    Case-insensitive by default; ``case_sensitive=True`` requires 'systemd: Starting Session '.
    'Started Session' lines never match.
    """
    if case_sensitive:
        return _col(line).contains(SESSION_MARKER)
    return F.lower(_col(line)).contains(SESSION_MARKER_LOWER)


def session_user(line: ColumnOrName) -> Column:
    """User name of a session-start line by the 'of user <name>.' ending; null when absent."""
    name = F.regexp_extract(_col(line), SESSION_USER_PATTERN, 1)
    return F.when(_col(line).rlike(SESSION_USER_PATTERN), name)


def python_strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing white space the way Python's ``str.strip()`` does."""
    return F.trim(_col(text), F.lit(_STRIP_CHARS))


def session_user_split_rule(line: ColumnOrName) -> Column:
    """User name by the split rule: text after the last 'user', stripped, minus its last character.

    'user7.' gives '7', 'ec2-user.' gives '', a name without a final period loses its last letter.
    """
    tail = python_strip(F.substring_index(_col(line), "user", -1))
    return F.substring(tail, F.lit(1), F.greatest(F.length(tail) - 1, F.lit(0)))


def is_error_line(line: ColumnOrName) -> Column:
    """A line whose lower-cased text contains 'error' anywhere."""
    return F.lower(_col(line)).contains(ERROR_WORD)


def error_message(line: ColumnOrName, host: ColumnOrName) -> Column:
    """Text between the first and second occurrence of the host label, or to the end.

    Kept verbatim (leading space, program and PID included); null when the label is absent.
    """
    return F.when(F.instr(_col(line), _col(host)) > 0,
                  F.split_part(_col(line), _col(host), F.lit(2)))


def program_name(line: ColumnOrName, host: ColumnOrName) -> Column:
    """Logging program: text after the first 'host ' up to the first '[' or ':' after it.

    Null when the line lacks 'host ' or nothing after it contains '[' or ':'.
    """
    sep = F.concat(_col(host), F.lit(" "))
    rest = F.substring(_col(line), F.instr(_col(line), sep) + F.char_length(sep),
                       F.char_length(_col(line)))
    return F.when((F.instr(_col(line), sep) > 0) & rest.rlike(r"[\[:]"),
                  F.regexp_extract(rest, r"^([^\[:]*)", 1))


def mask_digits(text: ColumnOrName) -> Column:
    """Replace every maximal run of ASCII digits by one '#'."""
    return F.regexp_replace(_col(text), "[0-9]+", "#")


def event_time(line: ColumnOrName) -> Column:
    """Event time from the syslog prefix (first 15 characters), in ``LOG_YEAR``, UTC.

    Null when the prefix is not 'Mon dd HH:MM:SS' with a space-padded day, or names a date that
    does not exist (such as Feb 30). One anchored pattern test validates the prefix; its fields
    then sit at fixed positions.
    """
    c = _col(line)

    def field(start: int, length: int) -> Column:
        return F.substring(c, start, length)

    month = ((F.instr(F.lit(MONTHS), field(1, 3)) + 2) / 3).cast("int")
    ts = F.try_make_timestamp(
        F.lit(LOG_YEAR), month, F.trim(field(5, 2)).cast("int"), field(8, 2).cast("int"),
        field(11, 2).cast("int"), field(14, 2).cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(c.rlike(SYSLOG_TIME_PATTERN), ts)


def utc_day(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def floor_time(ts: ColumnOrName, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts``, counted from the Unix epoch (UTC)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / seconds) * seconds)
