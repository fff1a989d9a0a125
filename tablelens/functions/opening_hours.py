"""Opening hours written as text, turned into the hours of a week.

A text has parts separated by ';'. Each names days, then times: 'ежедневно'
(every day) or a list of days and ranges of days ('пн-чт,сб'), followed by
'круглосуточно' (all day) or a span ('10:00–22:00'), and perhaps by a break
('перерыв 13:00–14:00'). Case and white space don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Monday to Sunday.
DAYS = ("пн", "вт", "ср", "чт", "пт", "сб", "вс")
HOURS_OF_WEEK = 7 * 24
_DAY_MINUTES = 24 * 60

_DAY = f"(?:{'|'.join(DAYS)})"
_SPAN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]–(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_LIST = f"{_DAY}(?:-{_DAY})?(?:,{_DAY}(?:-{_DAY})?)*"
_PART = f"(ежедневно|{_LIST}),?(круглосуточно|{_SPAN})(?:,перерыв({_SPAN}))?"


def _minute(span: Column, start: int) -> Column:
    """The minute of the day written as HH:MM from position ``start`` of ``span``."""
    return F.substring(span, start, 2).cast("int") * 60 + F.substring(span, start + 3, 2).cast("int")


def _day(name: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.array_position(F.array(*map(F.lit, DAYS)), name).cast("int") - 1


def _words(part: Column) -> Column:
    """The days, times and pause of one part as written, the last empty if there is none."""
    return F.struct(*(F.regexp_extract(part, _PART, i).alias(name) for i, name in enumerate(("days", "times", "pause"), 1)))


def _part(words: Column) -> Column:
    """One part as days, start, end, pause_start and pause_end, in minutes from the day's start.

    Ends and pauses that pass midnight lie beyond the day's last minute. A
    range of days that runs backward gives a null day.
    """
    days, times, pause = words["days"], words["times"], words["pause"]

    def listed(item: Column) -> Column:
        first, last = _day(F.left(item, F.lit(2))), _day(F.right(item, F.lit(2)))
        return F.when(F.char_length(item) == 2, F.array(first)).when(first < last, F.sequence(first, last)).otherwise(F.array(F.lit(None).cast("int")))

    every_day = F.sequence(F.lit(0), F.lit(6))
    all_day = times == "круглосуточно"
    start = F.when(all_day, 0).otherwise(_minute(F.when(~all_day, times), 1))
    end = F.when(all_day, _DAY_MINUTES).otherwise(_minute(F.when(~all_day, times), 7))
    pause = F.when(pause != "", pause)
    pause_start = _minute(pause, 1) + F.when(_minute(pause, 1) < start, _DAY_MINUTES).otherwise(0)
    pause_length = F.pmod(_minute(pause, 7) - _minute(pause, 1), F.lit(_DAY_MINUTES))
    return F.struct(
        F.when(days == "ежедневно", every_day).otherwise(F.flatten(F.transform(F.split(days, ","), listed))).alias("days"),
        start.alias("start"),
        (end + F.when(end <= start, _DAY_MINUTES).otherwise(0)).alias("end"),
        pause_start.alias("pause_start"),
        (pause_start + pause_length).alias("pause_end"),
    )


def open_hours(text: Column) -> Column:
    """The hours of the week at whose first minute ``text`` says open: an array of 0 (Monday, 0:00) to 167.

    Null if the text is null or can't be read as a whole: other words, times
    beyond 23:59, ranges of days that run backward, or a break outside the
    opening hours.
    """
    bare = F.lower(F.regexp_replace(text, r"(?U)\s+", ""))
    parts = F.transform(F.transform(F.split(F.when(bare.rlike(f"^{_PART}(?:;{_PART})*$"), bare), ";"), _words), _part)

    def hours(part: Column) -> Column:
        """The hours of one part, null if it makes no sense."""
        def is_open(hour: Column) -> Column:
            minute = hour * 60
            paused = F.coalesce((minute >= part["pause_start"]) & (minute < part["pause_end"]), F.lit(False))
            return (minute >= part["start"]) & (minute < part["end"]) & ~paused

        sound = F.forall(part["days"], lambda day: day.isNotNull()) & F.coalesce(part["pause_end"] <= part["end"], F.lit(True))
        of_day = F.filter(F.sequence(F.lit(0), F.lit(47)), is_open)
        return F.when(sound, F.flatten(F.transform(of_day, lambda hour: F.transform(part["days"], lambda day: (day * 24 + hour) % HOURS_OF_WEEK))))

    return F.array_sort(F.array_distinct(F.flatten(F.transform(parts, hours))))  # null if one part is
