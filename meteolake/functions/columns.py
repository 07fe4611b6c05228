"""Column expressions shared by every feed.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A JSON number, as text: optional minus, digits, optional fraction and exponent.
JSON_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A wall-clock minute as the service sends it: yyyy-MM-ddTHH:mm.
MINUTE_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
# An ISO calendar date: yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(text: Column, schema: str) -> Column:
    """``text`` parsed as exactly one JSON object, else NULL.

    The text is read as the only element of a list. Text behind the object, a
    second object, single quotes and bare ``NaN`` then make it malformed; as
    a text of its own, the parser would accept them.
    """
    listed = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))


def json_number(c) -> Column:
    """Text holding a number (``65`` or ``"65"`` in the message) as a double.

    Any other text, ``"n/a"`` included, gives NULL for that cell only.
    """
    c = _col(c)
    return F.when(c.rlike(JSON_NUMBER_PATTERN), c.try_cast("double"))


def strict_number(c) -> Column:
    """As :func:`json_number`, but a non-number raises instead of giving NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(
            c.rlike(JSON_NUMBER_PATTERN), c.cast("double")
        ).otherwise(F.raise_error(F.concat(F.lit("not a number: "), c)).cast("double"))
    )


def percent_to_fraction(c) -> Column:
    """Percent to fraction, without rounding or clamping (150 gives 1.5)."""
    return _col(c) / F.lit(100.0)


def minute_timestamp(c) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` as a wall-clock ``timestamp_ntz``.

    Any other text (seconds added, a space instead of ``T``, February 30,
    empty) gives NULL. No zone is applied, so a time inside a daylight-saving
    gap keeps its wall-clock value.
    """
    c = _col(c)
    return F.when(
        c.rlike(MINUTE_TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(
            F.substring(c, 1, 4).cast("int"),
            F.substring(c, 6, 2).cast("int"),
            F.substring(c, 9, 2).cast("int"),
            F.substring(c, 12, 2).cast("int"),
            F.substring(c, 15, 2).cast("int"),
            F.lit(0),
        ),
    )


def iso_date(c) -> Column:
    """Parse exactly ``yyyy-MM-dd`` as a date; anything else (2025-02-29) is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def day_label(ts) -> Column:
    """The day of a timestamp as ``dd/MM/yyyy`` (no hour)."""
    return F.date_format(_col(ts), "dd/MM/yyyy")


def clock_time(ts) -> Column:
    """Time of day as ``HH:mm:ss``."""
    return F.date_format(_col(ts), "HH:mm:ss")


def duration_hms(seconds, null_text: str | None = None) -> Column:
    """Seconds as zero-padded ``h:mm:ss``; hours do not wrap at 24.

    The fraction is dropped (59.99 gives ``00:00:59``) and negative input
    keeps the floor arithmetic (-1 gives ``-1:59:59``). NULL, NaN and
    infinite input give NULL, or ``null_text`` when that is given.
    """
    s = _col(seconds)
    hours = F.floor(s / F.lit(3600.0))
    minutes = F.floor(F.pmod(s, F.lit(3600.0)) / F.lit(60.0))
    secs = F.floor(F.pmod(s, F.lit(60.0)))
    finite = s.isNotNull() & ~F.isnan(s) & (F.abs(s) != F.lit(math.inf))
    text = F.format_string("%02d:%02d:%02d", hours, minutes, secs)
    fallback = F.lit(null_text).cast("string")
    return F.when(finite, text).otherwise(fallback)


def iso_instant_text(ts) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss`` followed by a literal ``Z``.

    A ``timestamp_ntz`` keeps its wall-clock value; an instant is rendered
    in the session zone, which job entry points pin to UTC.
    """
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def iso_date_text(d) -> Column:
    """A date as ``yyyy-MM-dd``."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_hour_start(ts) -> Column:
    """An instant truncated to the start of its UTC hour."""
    micros_per_hour = 3_600_000_000
    return F.timestamp_micros(
        F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_hour)) * F.lit(micros_per_hour)
    )


def natural_id(feed: str, latitude, longitude, slot) -> Column:
    """Deterministic record id: md5 of ``feed|lat|lon|slot``.

    Coordinates are rendered as ``decimal(9,5)`` and a NULL part becomes the
    empty string, so a refetched slot gets the same id.
    """

    def part(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    return F.md5(
        F.concat_ws(
            "|",
            F.lit(feed),
            part(_col(latitude).try_cast("decimal(9,5)")),
            part(_col(longitude).try_cast("decimal(9,5)")),
            part(_col(slot)),
        )
    )


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere of ``radius_km``."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def known_zone(zone) -> Column:
    """True when ``zone`` is an IANA zone name the JVM knows, matched exactly.

    The JVM's list of about 600 names is read once, when the plan is built;
    raw offsets such as ``Z`` or ``UTC+1`` are not on it.
    """
    names = SparkSession.active()._jvm.java.time.ZoneId.getAvailableZoneIds()
    return _col(zone).isin(sorted(n for n in names if not n.startswith("SystemV/")))


def wall_clock_to_instant(ts, zone) -> Column:
    """The instant at which the wall clock of ``zone`` shows ``ts`` (a timestamp_ntz).

    A time skipped by a clock change is read with the offset in force before
    the change; a time that occurs twice takes the earlier instant. NULL
    input or an unknown zone gives NULL. The result does not depend on the
    session zone.
    """
    t, z = _col(ts), _col(zone)
    utc_wall = F.convert_timezone(z, F.lit("UTC"), t)
    instant = F.make_timestamp(
        F.year(utc_wall),
        F.month(utc_wall),
        F.dayofmonth(utc_wall),
        F.hour(utc_wall),
        F.minute(utc_wall),
        F.date_part(F.lit("SECOND"), utc_wall),
        F.lit("UTC"),
    )
    return F.when(t.isNotNull() & z.isNotNull() & known_zone(z), instant)
