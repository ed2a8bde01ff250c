"""Free-text datetime cleaning and encoding, as Spark column expressions.

Ticketing exports carry datetimes as text in several encodings (plain, U+00A0 as the
separator, ISO with ``Z`` or an offset, day-first, no seconds, the zero-date ...). Cleaning is a
fixed cascade on a scrubbed value ``d``:

1. ``d`` starts ``dddd-dd-dd`` and a space: read ``d`` as it is (an offset is applied);
2. ``d`` has a ``T`` and ends in ``Z``: ``T`` becomes a space, ``Z`` is removed, then read;
3. ``d`` has a ``T`` and later a ``+``: the text before the first ``+`` is read with ``T`` made a
   space, so the offset is discarded, not applied;
4. ``d`` starts ``dd/dd/dddd``: day-first is reordered to ``yyyy-MM-dd`` and read;
5. ``d`` has 16 characters: ``:00`` is appended and the result read.

The first branch whose text reads as a valid time wins. Reading accepts ``yyyy-MM-dd``, then
optionally a space or ``T`` and ``HH:mm``, ``HH:mm:ss`` or ``HH:mm:ss.fraction`` (midnight when
absent), then optionally, after any spaces, ``Z`` or ``+HH:MM``/``-HH:MM``, which is subtracted to give UTC; the
fraction is dropped and trailing spaces are ignored. The result is a zone-less
``TIMESTAMP_NTZ`` built with date and interval arithmetic only, so it never depends on the session
time zone, and it never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NBSP = "\u00a0"
ZERO_DATE_PREFIX = "0000-00-00"

_YEAR = r"(?!0000)\d{4}"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
_ZONE = r"(?:Z|[+-]\d{2}:\d{2})"
_DATE_AND_CLOCK = r"\A" + _YEAR + "-" + _MONTH + "-" + _DAY + "(?:[ T]" + _CLOCK + ")?"

#: Whole-text grammar of a valid datetime value, ranges included: what a plain date cast accepts.
CASTABLE_PATTERN = _DATE_AND_CLOCK + _ZONE + r"?\z"

#: What cleaning reads: the same, with spaces allowed before the zone.
READABLE_PATTERN = _DATE_AND_CLOCK + "(?: *" + _ZONE + r")?\z"

#: Cleaning branches in cascade order, with the names reports use for them.
BRANCH_NAMES = ("space_form", "iso_z", "iso_offset", "day_first", "no_seconds")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _readable(text: Column) -> Column:
    """Text with trailing spaces removed, when the rest follows the grammar; else NULL."""
    return F.nullif(F.regexp_extract(F.rtrim(text, F.lit(" ")), "(" + READABLE_PATTERN + ")", 1), F.lit(""))


def _build(t: Column) -> Column:
    """The UTC time of a text already known to follow the grammar.

    Every part sits at a known place: the date at 1-10, a time at 12-16 when character 11 is a
    space or ``T`` and character 14 a colon, seconds at 18-19 when character 17 is ``:``, and an offset as the last six
    characters when they read ``+HH:MM`` or ``-HH:MM``. The offset is folded into the minutes,
    so the timestamp is assembled once.
    """
    has_time = F.substring(t, 11, 1).isin(" ", "T") & (F.substring(t, 14, 1) == ":")
    has_sec = has_time & (F.substring(t, 17, 1) == ":")
    tail = F.substring(t, -6, 6)
    offset = _num(tail, 2, 2) * 60 + _num(tail, 5, 2)
    shift = (
        F.when(F.substring(tail, 4, 1) != ":", F.lit(0))
        .when(F.substring(tail, 1, 1) == "+", -offset)
        .when(F.substring(tail, 1, 1) == "-", offset)
        .otherwise(F.lit(0))
    )
    hour = F.when(has_time, _num(t, 12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, _num(t, 15, 2)).otherwise(F.lit(0))
    second = F.when(has_sec, _num(t, 18, 2)).otherwise(F.lit(0))
    # Day 31 of a 30-day month rolls into the next month, as date arithmetic does.
    midnight = F.date_add(F.make_date(_num(t, 1, 4), _num(t, 6, 2), F.lit(1)), _num(t, 9, 2) - 1).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), hour, minute + shift, second)


def read_datetime(text: Column | str) -> Column:
    """Read one text value by the grammar above (trailing spaces ignored); NULL when it does not read."""
    t = _readable(_col(text))
    return F.when(t.isNotNull(), _build(t))


def is_castable_datetime(raw: Column | str) -> Column:
    """True when the whole raw text is a valid ``yyyy-MM-dd[( |T)time][zone]`` value.

    This is what a plain date cast accepts: NULL, blanks, U+00A0 separators, day-first or
    month-first text, the zero-date and words are all uncastable (False, never NULL).
    """
    return F.coalesce(_col(raw).rlike(CASTABLE_PATTERN), F.lit(False))


def scrub_datetime(raw: Column | str) -> Column:
    """First cleaning step: U+00A0 becomes a space and outer U+0020 spaces are trimmed.

    NULL when the raw value is NULL, when nothing is left, or when the raw value begins with
    the zero-date ``0000-00-00``. Tabs, other Unicode spaces, case and inner spaces are kept.
    """
    raw = _col(raw)
    d = F.trim(F.replace(raw, F.lit(NBSP), F.lit(" ")), F.lit(" "))
    return F.when(raw.isNull() | raw.startswith(ZERO_DATE_PREFIX) | (d == ""), F.lit(None)).otherwise(d)


def _candidates(d: Column) -> list[Column]:
    """Text each branch would read, or NULL where its guard does not hold.

    Guards 1 and 4 test only their separators: a candidate is used only when its text also
    reads, and reading requires the digits the full guard asks for, so the outcome is the same
    while most rows skip two regular expressions.
    """
    return [
        F.when(F.substring(d, 11, 1) == " ", d),
        F.when(d.contains("T") & d.endswith("Z"), F.replace(F.replace(d, F.lit("T"), F.lit(" ")), F.lit("Z"), F.lit(""))),
        F.when(d.rlike(r"T.*\+"), F.replace(F.substring_index(d, "+", 1), F.lit("T"), F.lit(" "))),
        F.when(
            (F.substring(d, 3, 1) == "/") & (F.substring(d, 6, 1) == "/"),
            F.concat(
                F.substring(d, 7, 4),
                F.lit("-"),
                F.substring(d, 4, 2),
                F.lit("-"),
                F.substring(d, 1, 2),
                F.lit(" "),
                F.substring(d, 12, 1 << 30),
            ),
        ),
        F.when(F.length(d) == 16, F.concat(d, F.lit(":00"))),
    ]


def _first_readable(d: Column) -> tuple[Column, Column]:
    """(text, branch index) of the first branch whose text reads, both NULL when none does."""
    texts = [_readable(c) for c in _candidates(d)]
    return F.coalesce(*texts), _first_index(texts)


def _first_index(texts: list[Column]) -> Column:
    chain = None
    for i, t in enumerate(texts):
        chain = F.when(t.isNotNull(), F.lit(i)) if chain is None else chain.when(t.isNotNull(), F.lit(i))
    return chain


def _branch_label(raw: Column, index: Column) -> Column:
    chain = None
    for i, name in enumerate(BRANCH_NAMES):
        chain = F.when(index == i, F.lit(name)) if chain is None else chain.when(index == i, F.lit(name))
    zero = F.coalesce(raw.startswith(ZERO_DATE_PREFIX), F.lit(False))
    return chain.when(zero, F.lit("zero_date")).otherwise(F.lit("unparsed"))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` refers to it."""
    return F.transform(F.array(value), body).getItem(0)


def clean_datetime(raw: Column | str) -> Column:
    """Scrub, then the five-branch cascade: a zone-less TIMESTAMP_NTZ or NULL.

    A single column expression for ad-hoc use; the scrubbed and winning texts are bound once
    per row. Over large tables prefer :func:`with_clean_datetime`, which keeps every step in
    generated code.
    """

    def from_text(t: Column) -> Column:
        return F.when(t.isNotNull(), _build(t))

    return _let(scrub_datetime(raw), lambda d: _let(_first_readable(d)[0], from_text))


def cleaning_branch(raw: Column | str) -> Column:
    """Name of the branch that cleaned ``raw``, ``zero_date`` or ``unparsed`` (column form)."""
    raw = _col(raw)
    return _branch_label(raw, _let(scrub_datetime(raw), lambda d: _first_readable(d)[1]))


def with_clean_datetime(df: DataFrame, raw_col: str, out_col: str, branch_col: str | None = None) -> DataFrame:
    """Add ``out_col``, the clean time of ``raw_col``, and optionally ``branch_col``, its branch.

    The scrubbed text, the five candidate texts and the winning text are computed in stacked
    projections, so each is evaluated once per row: every branch costs one anchored regex
    match, and only the winning text is turned into a timestamp.
    """
    base = df.columns
    tag = f"_dt_{out_col}"
    d, text, index = f"{tag}_d", f"{tag}_t", f"{tag}_i"
    cands = [f"{tag}_c{i}" for i in range(5)]
    step = df.select("*", scrub_datetime(raw_col).alias(d))
    step = step.select("*", *[_readable(c).alias(n) for c, n in zip(_candidates(F.col(d)), cands)])
    step = step.select("*", F.coalesce(*[F.col(c) for c in cands]).alias(text), _first_index([F.col(c) for c in cands]).alias(index))
    out = [F.when(F.col(text).isNotNull(), _build(F.col(text))).alias(out_col)]
    if branch_col:
        out.append(_branch_label(F.col(raw_col), F.col(index)).alias(branch_col))
    return step.select(*base, *out)


def encode_timestamp(ts: Column | str, mode: Column) -> Column:
    """Encode a clean timestamp as export text in one of seven encodings.

    With ``t`` the time as ``yyyy-MM-dd HH:mm:ss``, ``mode`` 0 gives ``t``; 1 ``t`` with U+00A0 as
    the separator; 2 ``dateTtimeZ``; 3 ``dateTtime+02:00`` (clock time unshifted); 4
    ``dd/MM/yyyy HH:mm:ss``; 5 ``yyyy-MM-dd HH:mm``; 6 the zero-date ``0000-00-00 00:00:00``. A NULL
    time stays NULL. Only string operations are used, so no time zone applies.
    """
    ts = _col(ts)
    t = F.substring(ts.cast("string"), 1, 19)
    date = F.substring(t, 1, 10)
    time = F.substring(t, 12, 8)
    encoded = (
        F.when(mode == 0, t)
        .when(mode == 1, F.concat(date, F.lit(NBSP), time))
        .when(mode == 2, F.concat(date, F.lit("T"), time, F.lit("Z")))
        .when(mode == 3, F.concat(date, F.lit("T"), time, F.lit("+02:00")))
        .when(
            mode == 4,
            F.concat(F.substring(t, 9, 2), F.lit("/"), F.substring(t, 6, 2), F.lit("/"), F.substring(t, 1, 4), F.lit(" "), time),
        )
        .when(mode == 5, F.substring(t, 1, 16))
        .when(mode == 6, F.lit(ZERO_DATE_PREFIX + " 00:00:00"))
    )
    return F.when(ts.isNotNull(), encoded)
