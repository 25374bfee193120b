"""Column expressions that turn raw listing text into typed values.

Every function here takes and returns ``Column`` objects built only from
built-in Spark SQL functions, so cleaning stays inside the JVM and
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional fraction. No thousands
# separators, no exponent, no surrounding spaces.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_RE = r"^[+-]?[0-9]+\z"

# Full English month names, January to December, used by availability text.
MONTH_NAMES = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]
# Days per month in a year without February 29 (availability text is read
# as a day of a non-leap year, so "February 29" is never a date).
MONTH_DAYS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]

# Seconds from 0001-01-01 to 1970-01-01, for 100 ns tick counters.
TICKS_EPOCH_OFFSET_MICROS = 62135596800 * 1_000_000

# Square metres to square feet.
SQFT_PER_M2 = 10.7639


def is_decimal(c: Column) -> Column:
    """True when ``c`` is plain decimal text; NULL input gives NULL."""
    return c.rlike(DECIMAL_RE)


def is_integer(c: Column) -> Column:
    return c.rlike(INTEGER_RE)


def to_double(c: Column) -> Column:
    """Plain decimal text to double; anything else is NULL."""
    return F.when(is_decimal(c), c.try_cast("double"))


def to_int(c: Column) -> Column:
    return F.when(is_integer(c), c.try_cast("int"))


def to_long(c: Column) -> Column:
    return F.when(is_integer(c), c.try_cast("bigint"))


def blank_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


# --- for-sale fields -------------------------------------------------------


def bedroom_parts(text: Column) -> tuple[Column, Column, Column]:
    """Split ``"a + b"`` into (above, below, total) grade bedrooms.

    A lone integer is all above grade; any other text gives zeros; NULL gives
    three NULLs. A malformed ``"a + b"`` is rejected before this runs.
    """
    plus = F.regexp_extract(text, r"^([0-9]+) \+ ([0-9]+)\z", 0) != F.lit("")
    a = F.regexp_extract(text, r"^([0-9]+) \+ ([0-9]+)\z", 1).try_cast("int")
    b = F.regexp_extract(text, r"^([0-9]+) \+ ([0-9]+)\z", 2).try_cast("int")
    lone = text.rlike(r"^[0-9]+\z")
    n = text.try_cast("int")
    above = F.when(text.isNull(), F.lit(None)).when(plus, a).when(lone, n).otherwise(F.lit(0))
    below = F.when(text.isNull(), F.lit(None)).when(plus, b).when(lone, F.lit(0)).otherwise(F.lit(0))
    total = F.when(text.isNull(), F.lit(None)).when(plus, a + b).when(lone, n).otherwise(F.lit(0))
    return above.cast("int"), below.cast("int"), total.cast("int")


def bad_bedrooms(text: Column) -> Column:
    """Text written as ``x + y`` whose sides are not both integers."""
    return text.contains(" + ") & ~text.rlike(r"^[0-9]+ \+ [0-9]+\z")


def size_number_text(text: Column) -> Column:
    """The numeric part of an interior size, once its unit is removed."""
    return F.when(
        text.contains("m2"), F.trim(F.replace(text, F.lit("m2"), F.lit("")))
    ).otherwise(F.trim(F.replace(text, F.lit(" sqft"), F.lit(""))))


def size_sqft(text: Column) -> Column:
    """Interior size in square feet: ``m2`` values are converted."""
    n = to_double(size_number_text(text))
    return F.when(text.contains("m2"), n * F.lit(SQFT_PER_M2)).otherwise(n)


def price_change_ts(text: Column, twelve_hour: bool = False) -> Column:
    """Read ``YYYY-MM-DD H:MM:SS AM|PM`` as a wall-clock timestamp.

    By default the written hour is kept and the AM/PM marker ignored, which is
    how the listing source's own loader reads the field. ``twelve_hour=True``
    honours the marker instead.
    """
    day, clock = F.substring_index(text, " ", 1), F.regexp_replace(text, r"^[^ ]* ", "")
    if twelve_hour:
        return clock_ts(day, clock)
    return _wall_clock(day, F.regexp_replace(clock, r"\s*[AaPp][Mm]\s*\z", ""))


def clock_ts(day: Column, clock: Column) -> Column:
    """A ``YYYY-MM-DD`` day and a 12-hour clock text such as ``7:30am`` as a wall-clock timestamp."""
    pattern = r"^([0-9]{1,2})(:[0-9]{2}(?::[0-9]{2})?)\s*([AaPp])[Mm]\z"
    hour = F.regexp_extract(clock, pattern, 1).try_cast("int")
    noon = F.when(F.lower(F.regexp_extract(clock, pattern, 3)) == "p", 12).otherwise(0)
    written = F.concat((hour % 12 + noon).cast("string"), F.regexp_extract(clock, pattern, 2))
    return F.when(hour.between(1, 12), _wall_clock(day, written))


def _wall_clock(day: Column, time: Column) -> Column:
    """Read straight into a type without a time zone, so no clock change can move the hour."""
    whole = day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & time.rlike(r"^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?\z")
    return F.when(whole, F.concat(day, F.lit(" "), time).try_cast("timestamp_ntz"))


def ticks_ts(ticks_text: Column) -> Column:
    """100 ns ticks since 0001-01-01 00:00 UTC, as a UTC wall-clock timestamp."""
    ticks = to_long(ticks_text)
    micros = F.call_function("div", ticks, F.lit(10)) - F.lit(TICKS_EPOCH_OFFSET_MICROS)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, epoch)


# --- rental fields ---------------------------------------------------------


def link_last_segment(link: Column) -> Column:
    return F.substring_index(link, "/", -1)


def bad_rental_link(link: Column) -> Column:
    seg = link_last_segment(link)
    return ~seg.rlike(r"^[0-9_]*\z") | (F.length(seg) - F.length(F.replace(seg, F.lit("_"), F.lit(""))) > 1)


def rental_unit_id(listing_id: Column, link: Column) -> Column:
    """``{id}_{unit}`` from the link's last segment, or ``{id}_0``."""
    seg = link_last_segment(link)
    one_underscore = F.length(seg) - F.length(F.replace(seg, F.lit("_"), F.lit(""))) == 1
    return F.when(one_underscore, seg).otherwise(F.concat(listing_id.cast("string"), F.lit("_0")))


def rental_bedroom_text(text: Column) -> Column:
    """Bedroom text with ``" + Den"`` removed and bachelor/none read as 0."""
    stripped = F.replace(text, F.lit(" + Den"), F.lit(""))
    return F.when(stripped.isin("bachelor", "none"), F.lit("0")).otherwise(stripped)


def rental_den(den: Column, bedrooms: Column) -> Column:
    base = F.when(den == "Yes", F.lit(True)).when(den.isin("No", ""), F.lit(False))
    return F.when(F.coalesce(bedrooms.contains(" + Den"), F.lit(False)), F.lit(True)).otherwise(base)


def rental_baths_text(text: Column) -> Column:
    return F.when(text == "none", F.lit(None)).otherwise(text)


def rental_area_sqft(text: Column) -> Column:
    """Rental area: drop commentary, keep an integer, else NULL.

    Deleting letters and punctuation fuses digit groups ("750 to 900" reads
    750900); the raw text is kept beside the value for that reason.
    """
    cleaned = F.regexp_replace(text, r"[A-Za-z ~.<>,]", "")
    ok = ~F.lower(text).contains("plus") & cleaned.rlike(r"^[0-9]+\z") & (cleaned != "0")
    return F.when(ok, cleaned.try_cast("bigint"))


def available_date(text: Column, as_of: Column) -> Column:
    """Date a unit becomes available, as of the scrape day.

    ``Immediate`` is the scrape day; a full month name and day is its next
    occurrence on or after the scrape day; anything else is NULL.
    """
    m = F.regexp_extract(text, r"^([A-Za-z]+) ([0-9]{1,2})\z", 1)
    d = F.regexp_extract(text, r"^([A-Za-z]+) ([0-9]{1,2})\z", 2).try_cast("int")
    month_no = F.array_position(F.array(*[F.lit(x) for x in MONTH_NAMES]), F.lower(m)).cast("int")
    max_day = F.get(F.array(*[F.lit(x) for x in MONTH_DAYS]), month_no - 1)
    valid = (month_no > 0) & (d >= 1) & (d <= max_day)
    this_year = F.make_date(F.year(as_of), month_no, d)
    next_year = F.make_date(F.year(as_of) + 1, month_no, d)
    dated = F.when(valid, F.when(this_year >= as_of, this_year).otherwise(next_year))
    return F.when(text == "Immediate", as_of).otherwise(dated)


def contains_flag(text: Column, word: str) -> Column:
    return F.coalesce(text.contains(word), F.lit(False))


def whole_json(text: Column) -> Column:
    """``text`` if it is one JSON value with nothing after it, else NULL.

    ``from_json`` alone stops reading at the end of the first value. Set as a
    member of an object, a value with more text behind it breaks the object.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"complete":true}'))
    return F.when(F.from_json(wrapped, "struct<complete:boolean>")["complete"], text)
